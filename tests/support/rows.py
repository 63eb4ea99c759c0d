"""Helpers for building test rows and inspecting results. All names and amounts are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from txnflow.schemas import BUSINESS_COLUMNS, MONEY_COLUMNS, RAW_SCHEMA, STAGED_SCHEMA
from txnflow.sources.literal import create_literal_df

HEADER = ",".join(BUSINESS_COLUMNS)

_VALID_CELLS = dict(
    zip(
        BUSINESS_COLUMNS, "1,PAYMENT,10.00,C1,100.00,90.00,M1,0.00,10.00,0,0".split(",")
    )
)


def at(minutes=0.0):
    """Return a timestamp `minutes` after a base time that falls in New York's DST gap."""
    return datetime(2025, 3, 9, 2, 30, 0, 123456) + timedelta(minutes=minutes)


def transaction(row_id, **overrides):
    """Build a staged row from valid defaults and the given overrides."""
    row = {
        "id": row_id,
        **_VALID_CELLS,
        "batch_id": "batch",
        "loaded_at": at(),
        **overrides,
    }
    for column in MONEY_COLUMNS:
        row[column] = None if row[column] is None else Decimal(str(row[column]))
    for column in ("step", "isfraud", "isflaggedfraud"):
        row[column] = None if row[column] is None else int(row[column])
    return row


def staged(spark, *row_overrides, first_id=1):
    """Create a staged DataFrame with consecutive IDs and one row per dict of overrides."""
    rows = [
        transaction(i, **overrides)
        for i, overrides in enumerate(row_overrides, first_id)
    ]
    return create_literal_df(spark, STAGED_SCHEMA, rows)


def staged_at_steps(spark, *steps, first_id=1):
    return staged(spark, *({"step": step} for step in steps), first_id=first_id)


def make_transfer(src, dst, **overrides):
    return {"type": "TRANSFER", "nameorig": src, "namedest": dst, **overrides}


def make_raw_row(row_id, **overrides):
    return {"row_id": row_id, "export_id": 1, **_VALID_CELLS, **overrides}


def raw(spark, *row_overrides):
    """Create a raw DataFrame with consecutive row IDs and one row per dict of overrides."""
    return create_literal_df(
        spark,
        RAW_SCHEMA,
        [make_raw_row(i, **overrides) for i, overrides in enumerate(row_overrides, 1)],
    )


def make_csv_line(**overrides):
    """Build a CSV line that matches `HEADER`."""
    return ",".join(map(str, {**_VALID_CELLS, **overrides}.values()))


def write_file(path: Path, *lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())


def values(df, *columns, by=None):
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = df.orderBy(by or list(columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator incremented on every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read():
        read_counter.add(1)
        return True

    return df.filter(count_read.asNondeterministic()()), read_counter


def get_parquet_mtimes(directory: Path):
    """Map each Parquet file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


class Stopped(Exception):
    """Simulates process termination."""


def stop(*_):
    raise Stopped


class SimulatedCrash(BaseException):
    """Simulates a hard crash that gives the process no chance to clean up."""


def simulate_crash(*_):
    raise SimulatedCrash
