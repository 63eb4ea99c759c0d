"""The commands and their options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from txnflow.cli import commands
from txnflow.cli.streams import STREAMS
from txnflow.operators.ledger import DEFAULT_LISTED_JOBS, MAX_LISTED_JOBS
from txnflow.operators.slices import DEFAULT_LIMIT
from txnflow.plans.snapshot import DEFAULT_WRITE_MODE, WRITE_MODES
from txnflow.warehouse import Warehouse


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """The parsed command line, with the command's function as `handler`."""
    parser = ArgumentParser(
        prog="txnflow",
        description="Load, validate, publish and analyse payment transactions.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(handler, *shared: ArgumentParser) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        command = subparsers.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        command.add_argument(
            "--master", help="Spark master; default: the one Spark is set up with"
        )
        command.set_defaults(handler=handler)
        return command

    warehouse = _warehouse_options()
    mark = _watermark_options()
    append = _append_option()

    command = add(commands.ingest, warehouse, append)
    command.add_argument("path", help="a CSV file, or a folder of them")
    command.add_argument("--offset", type=int, default=0, help="records to skip")
    command.add_argument(
        "--limit", type=int, default=DEFAULT_LIMIT, help="default: %(default)s"
    )

    add(commands.ingest_folder, warehouse, append).add_argument("folder")
    add(commands.publish_folder, warehouse).add_argument("folder")

    command = add(commands.run, warehouse, mark)
    command.add_argument("job_type", choices=("full", "incremental"))
    command.add_argument(
        "--lookback", type=int, help="how far below an integer mark to read again"
    )
    command.add_argument(
        "--write-mode",
        choices=WRITE_MODES,
        default=DEFAULT_WRITE_MODE,
        help="of a full snapshot",
    )

    add(commands.status, warehouse).add_argument("job_id")
    add(commands.history, warehouse).add_argument(
        "--limit",
        type=int,
        default=DEFAULT_LISTED_JOBS,
        help=f"from 1 to {MAX_LISTED_JOBS}",
    )
    add(commands.close_stale, warehouse).add_argument("--hours", type=float, default=24)
    add(commands.counts, warehouse)
    add(commands.marks, warehouse)
    add(commands.reset_mark, warehouse, mark).add_argument(
        "value", nargs="?", help="the new value; without one the mark is cleared"
    )
    add(commands.backfill, warehouse)
    add(commands.quarantine, warehouse)
    add(commands.compact, warehouse)

    command = add(commands.stream, warehouse)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("inbox", help="the folder in which files arrive")

    command = add(commands.query)
    command.add_argument(
        "name", choices=sorted(commands.discover_queries()), metavar="NAME"
    )
    command.add_argument(
        "data_dir", help="a warehouse, or a folder of <table>.parquet files"
    )
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser.parse_args(argv)


def _warehouse_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    group = options.add_argument_group("where the tables are")
    group.add_argument(
        "--warehouse", required=True, help="a folder that all executors can reach"
    )
    group.add_argument(
        "--jdbc-url", help="keep the transaction tables in this database"
    )
    group.add_argument(
        "--jdbc-user", help=f"with the password in ${commands.PASSWORD_ENV_VAR}"
    )
    for table in ("staged", "snapshot", "incremental", "quarantine"):
        default = getattr(Warehouse, f"{table}_name")
        group.add_argument(
            f"--{table}", default=default, metavar="TABLE", help=f"({default})"
        )
    return options


def _watermark_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--mark-column", default="step", choices=("step", "id", "loaded_at")
    )
    options.add_argument("--mark-name", help="default: <mark column>_mark")
    return options


def _append_option() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--append", action="store_true", help="keep the rows already staged"
    )
    return options
