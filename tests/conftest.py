import os
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.support.datasets import empty_tables, edge_case_tables, write_dataset
from txnflow.scaling.sizing import MIN_SPLIT_ROWS_SETTING
from txnflow.session import start_session
from txnflow.sources.database import Database
from txnflow.sources.scratch import ScratchDir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A zone with daylight saving exposes accidental conversions through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    session = start_session("txnflow tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """A session that treats every table as large: split windows, salted joins, no broadcasts."""
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), empty_tables())


@pytest.fixture(scope="session", params=["sample", "odd and split", "empty"])
def session_and_data(request, spark, splitting_spark, odd_dir, empty_dir):
    if request.param == "sample":
        return spark, str(request.getfixturevalue("data_root") / "sf0.001")
    return (
        (spark, empty_dir) if request.param == "empty" else (splitting_spark, odd_dir)
    )


@pytest.fixture
def database(spark):
    """A fresh in-memory Derby database, embedded in the test JVM."""
    properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return Database(
        f"jdbc:derby:memory:{uuid4().hex};create=true", properties, connections=3
    )


@pytest.fixture
def writes(monkeypatch):
    """A list that records the row count of each intermediate table written during the test."""
    row_counts, original_store = [], ScratchDir.store

    def counting_store(scratch, df):
        stored_df = original_store(scratch, df)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in stored_df.inputFiles())
        )
        return stored_df

    monkeypatch.setattr(ScratchDir, "store", counting_store)
    return row_counts
