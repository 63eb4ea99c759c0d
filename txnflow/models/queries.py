"""Entry points that fit each model on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from txnflow.data_folder import read_staged
from txnflow.models import anomalies, forecast, fraud, segments
from txnflow.sources.scratch import ScratchDir


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud probability of every transaction after the first 24 days."""
    model_path = ScratchDir(spark).path("fraud_model")
    return fraud.train_and_score(read_staged(spark, data_dir), model_path).scores


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into four segments by their transaction type distribution."""
    return segments.account_segments(read_staged(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly volume for the week after the first 24 days."""
    return forecast.hourly_volume_forecast(read_staged(spark, data_dir))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its account, type and hour."""
    return anomalies.transaction_anomaly_scores(read_staged(spark, data_dir))
