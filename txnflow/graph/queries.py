"""Entry points that run the graph algorithms on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txnflow.data_folder import read_staged
from txnflow.graph import communities, components, cycles, rank, trace


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the transfer graph, with their confirmed fraud counts."""
    return components.transfer_components(read_staged(spark, data_dir))


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of accounts in the transfer graph."""
    return communities.transfer_communities(read_staged(spark, data_dir))


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directed three-account cycles in the transfer graph."""
    return cycles.transfer_cycles(read_staged(spark, data_dir))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank, weighted by transfer amount."""
    return rank.account_flow_rank(read_staged(spark, data_dir))


def fraud_money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account that fraudulent funds could have reached."""
    return trace.fraud_money_trace(read_staged(spark, data_dir))
