"""Size estimates and thresholds that decide whether to split or broadcast a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

MIN_SPLIT_ROWS_SETTING = "spark.txnflow.minPieceRows"
DEFAULT_MIN_SPLIT_ROWS = 20_000

# Several splits per shuffle partition smooth out uneven hash distribution.
SPLITS_PER_PARTITION = 4
STORED_ROW_BYTES = 50


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting is not worth the overhead."""
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jconf.filesMaxPartitionBytes()


def get_split_count(spark: SparkSession) -> int:
    """Return how many splits a large table needs to keep every shuffle partition busy."""
    return SPLITS_PER_PARTITION * get_shuffle_partitions(spark)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and ignores filters."""
    return _get_plan_size_bytes(_get_optimized_plan(df))


def fits_single_split(df: DataFrame) -> bool:
    """Return whether `df` and each of its unfiltered inputs are too small to split.

    The threshold is about 1 MB by default. Does not trigger a Spark job.
    """
    plan = _get_optimized_plan(df)
    max_bytes = get_min_split_rows(df.sparkSession) * STORED_ROW_BYTES
    leaves = plan.collectLeaves()
    nodes = [plan, *(leaves.apply(i) for i in range(leaves.size()))]
    return all(_get_plan_size_bytes(node) <= max_bytes for node in nodes)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`. Runs no job."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
