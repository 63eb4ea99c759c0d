"""Small DataFrames built on the driver, such as a watermark record or a job event."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with null.

    Passing the rows as Arrow avoids starting a Python worker and gives the optimizer their size.
    """
    nullable_schema = schema.toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(nullable_schema)), nullable_schema
    )
