"""Fraud classifier that trains on labelled historical transactions and scores later ones."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.expressions import aliased_columns, text
from txnflow.functions.transactions import (
    AMOUNT_LABELS,
    STEPS_PER_DAY,
    TRANSACTION_TYPES,
    bucketize_amount,
    step_to_hour,
)
from txnflow.operators.validate import filter_valid_staged
from txnflow.scaling.running import running_sum, with_running_aggregates
from txnflow.sources.scratch import materialize

log = logging.getLogger(__name__)

FIRST_SCORED_STEP = 24 * STEPS_PER_DAY
MAX_ITERATIONS = 100

# The upstream fraud flag is deliberately excluded, so the model is an independent check on it.
INDICATOR_FEATURES = {
    "magnitude": "floor(log2(amount))",
    "takes_whole_balance": "amount = oldbalanceorg",
    "exceeds_balance": "amount > oldbalanceorg",
    "empties_origin": "newbalanceorig = 0",
    "destination_was_empty": "oldbalancedest = 0",
    "destination_unmoved": "oldbalancedest = newbalancedest",
    "at_night": f"{step_to_hour()} < 6",
}

# The model's only inputs. They form under 80,000 distinct patterns, regardless of the row count.
PATTERN_COLUMNS = ("type", "band", *INDICATOR_FEATURES)

FEATURES = (
    *INDICATOR_FEATURES,
    *(
        f"type = {text(txn_type)} AND band = {text(band)}"
        for txn_type, band in product(TRANSACTION_TYPES, AMOUNT_LABELS)
    ),
)

# Each iteration runs a job over the pattern counts, which are too small to benefit from more tasks.
TRAINING_TASKS = 2


@dataclass(frozen=True)
class FraudScores:
    """A `score` for each transaction after the training period, and the ROC AUC if it is defined."""

    scores: DataFrame
    area_under_roc: float | None


def train_and_score(
    staged_df: DataFrame, model_path: str, first_scored_step: int = FIRST_SCORED_STEP
) -> FraudScores:
    """Train on the steps before `first_scored_step`, save the model, and score the rest with it."""
    train_model(staged_df.filter(f"step < {first_scored_step:d}")).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    scores = score_transactions(
        staged_df.filter(f"step >= {first_scored_step:d}"), model
    )
    auc = area_under_roc(scores)
    log.info("area under the ROC curve from step %d on: %s", first_scored_step, auc)
    return FraudScores(scores, auc)


def train_model(staged_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the valid rows that are labelled 0 or 1.

    A single scan counts the rows by pattern and label. Training uses those counts as sample
    weights, which gives the same model as training on the individual rows.
    """
    labelled_df = _with_pattern_columns(staged_df.filter("isfraud IN (0, 1)"))
    pattern_counts = materialize(
        labelled_df.groupBy("isfraud", *PATTERN_COLUMNS).count()
    )
    pattern_counts = pattern_counts.withColumn(
        "features", _build_feature_vector(FEATURES)
    )
    # Add one all-zero example per label so the fit is defined even when a label is absent.
    prior_df = staged_df.sparkSession.sql(
        "SELECT explode(array(0, 1)) AS isfraud, 1L AS count"
    )
    prior_df = prior_df.withColumn(
        "features", _build_feature_vector(["0"] * len(FEATURES))
    )
    # Fix the partitioning and sort order so the same rows always produce an identical model.
    training_df = (
        pattern_counts.unionByName(prior_df, allowMissingColumns=True)
        .repartition(TRAINING_TASKS, *PATTERN_COLUMNS)
        .sortWithinPartitions("isfraud", *PATTERN_COLUMNS)
    )
    estimator = LogisticRegression(
        labelCol="isfraud",
        weightCol="count",
        regParam=1e-3,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(training_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "the fraud model had not converged after %d iterations", MAX_ITERATIONS
        )
    return model


def score_transactions(
    staged_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Return the id, label and predicted fraud probability of each valid row.

    The model's weights are inlined into a SQL expression to avoid building a feature vector per row.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}D * double({feature})" for weight, feature in zip(weights, FEATURES)
    )
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    probability = f"1 / (1 + exp(-({log_odds})))"
    return _with_pattern_columns(staged_df).select(
        "id", "isfraud", *aliased_columns(score=probability)
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or None if either class is missing."""
    count_columns = aliased_columns(
        frauds="count_if(isfraud = 1)", clean="double(count_if(isfraud = 0))"
    )
    counts_by_score = materialize(scores.groupBy("score").agg(*count_columns))
    cumulative_counts = with_running_aggregates(
        counts_by_score, [], ["score"], clean_up_to=running_sum("clean")
    )
    auc_expr = (
        "try_divide(sum(frauds * (clean_up_to - clean / 2)), sum(frauds) * sum(clean))"
    )
    return cumulative_counts.selectExpr(auc_expr).collect()[0][0]


def _with_pattern_columns(staged_df: DataFrame) -> DataFrame:
    return filter_valid_staged(staged_df).select(
        "*", *aliased_columns(band=bucketize_amount(), **INDICATOR_FEATURES)
    )


def _build_feature_vector(exprs: Iterable[str]) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({expr})' for expr in exprs)})")
    )
