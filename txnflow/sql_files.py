"""Load reference SQL implementations of the queries from each package's `sql` directory.

The statements target DuckDB, use views named after the tables in a data directory, and share no
code with the Spark jobs. The tests compare the results of the two implementations.
"""

import re
from importlib.resources import files

_SHARED_PACKAGE = "txnflow.operators"
_INCLUDE_PATTERN = re.compile(r"\$\{(?:([\w.]+)\.)?(\w+)\}")


def load_sql(package: str, name: str) -> str:
    """Load `<name>.sql`, recursively expanding each `${other}` include with that file's contents.

    Falls back to the operators package if `package` has no such file. Use `${package.other}` to
    include a file from any other package.
    """
    candidates = (
        files(pkg) / "sql" / f"{name}.sql" for pkg in (package, _SHARED_PACKAGE)
    )
    file = next((candidate for candidate in candidates if candidate.is_file()), None)
    if file is None:
        raise FileNotFoundError(f"{package} has no {name}.sql")
    sql = file.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda include: load_sql(include[1] or package, include[2]), sql
    )


def list_sql_names(package: str) -> set[str]:
    """Return the names of the package's own SQL files, without the extension."""
    sql_dir = files(package) / "sql"
    sql_files = sql_dir.iterdir() if sql_dir.is_dir() else ()
    return {file.name.removesuffix(".sql") for file in sql_files}
