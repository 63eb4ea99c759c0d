"""Tests that compare the models with simple baselines on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.rows import staged_at_steps, staged, values
from txnflow.data_folder import read_staged
from txnflow.models.anomalies import transaction_anomaly_scores
from txnflow.models.forecast import FIRST_FORECAST_STEP, hourly_volume_forecast
from txnflow.models.fraud import FIRST_SCORED_STEP, train_and_score
from txnflow.models.segments import (
    SHARE_COLUMNS,
    INITIAL_CENTROID_COLUMNS,
    account_segments,
)
from txnflow.operators.enrich import validate_and_enrich


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_staged(spark, str(data_root / "sf0.01"))


def pairwise_auc(labels, scores):
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def test_fraud_model_beats_fraud_rate_by_type_and_amount_category(sample, tmp_path):
    result = train_and_score(sample, str(tmp_path / "model"))

    pdf = (
        validate_and_enrich(sample)
        .select("id", "step", "type", "amount_category", "isfraud")
        .toPandas()
    )
    train_pdf = pdf[(pdf.step < FIRST_SCORED_STEP) & pdf.isfraud.isin([0, 1])]
    fraud_rates = (
        train_pdf.groupby(["type", "amount_category"])
        .isfraud.mean()
        .rename("share")
        .reset_index()
    )
    test_pdf = (
        pdf[pdf.step >= FIRST_SCORED_STEP]
        .merge(fraud_rates, how="left")
        .fillna({"share": 0})
    )
    scored_pdf = test_pdf.merge(result.scores.toPandas(), how="outer", validate="1:1")
    auc = pairwise_auc(scored_pdf.isfraud, scored_pdf.score)
    assert len(scored_pdf) == len(test_pdf) and scored_pdf.score.between(0, 1).all()
    assert auc > pairwise_auc(scored_pdf.isfraud, scored_pdf.share)
    assert result.area_under_roc == pytest.approx(auc, abs=0.002)


def test_fraud_scores_ignore_upstream_flag_and_holdout_labels(spark, odd_dir, tmp_path):
    df = read_staged(spark, odd_dir)
    altered_labels = F.expr(f"IF(step < {FIRST_SCORED_STEP}, isfraud, 1)")
    relabelled_df = df.withColumns(
        {"isflaggedfraud": F.col("isfraud"), "isfraud": altered_labels}
    )
    original = train_and_score(df, str(tmp_path / "first"))
    relabelled = train_and_score(relabelled_df, str(tmp_path / "second"))
    assert values(relabelled.scores, "score", by="id") == values(
        original.scores, "score", by="id"
    )
    assert relabelled.area_under_roc is None


def test_segments_converge_and_are_tighter_than_grouping_by_largest_share(sample):
    accounts_pdf = account_segments(sample).toPandas()
    features = accounts_pdf[list(SHARE_COLUMNS)]

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(accounts_pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == accounts_pdf.segment) > 0.97
    assert compute_inertia(accounts_pdf.segment) <= compute_inertia(
        accounts_pdf[list(INITIAL_CENTROID_COLUMNS)].idxmax(axis=1)
    )


@pytest.mark.parametrize("profiles", [2, 4])
def test_similar_profiles_get_separate_segments(spark, profiles):
    rows = [
        {"nameorig": f"{prefix}{debit_count}", "type": txn_type}
        for prefix in "ab"
        for debit_count in range(profiles)
        for txn_type in ["PAYMENT"] * 9 + ["DEBIT"] * debit_count
    ]
    segments = values(account_segments(staged(spark, *rows)), "segment", by="account")
    assert segments[:profiles] == segments[profiles:]
    assert sorted(segments[:profiles]) == list(range(profiles))


def compute_forecast_rmse(df):
    """Return the RMSE of the forecast and of an hour-of-day mean baseline."""
    forecast_pdf = hourly_volume_forecast(df).toPandas().sort_values("step")
    steps = validate_and_enrich(df).where("step < 744").toPandas().step
    volume = np.bincount(steps, minlength=744)
    hourly_means = [
        volume[hour or 24 : FIRST_FORECAST_STEP : 24].mean() for hour in range(24)
    ]
    actual = volume[FIRST_FORECAST_STEP:]
    assert list(forecast_pdf.step) == list(range(FIRST_FORECAST_STEP, 744))
    assert list(forecast_pdf.actual_rows) == list(actual)
    predictions = (forecast_pdf.forecast_rows.to_numpy(), np.tile(hourly_means, 7))
    return [np.sqrt(np.mean((predicted - actual) ** 2)) for predicted in predictions]


def test_forecast_learns_weekly_seasonality(spark):
    steps = [
        s
        for s in range(744)
        for _ in range((1 + s % 24 // 12) * (3 if s // 24 % 7 else 1))
    ]
    rmse, baseline_rmse = compute_forecast_rmse(
        staged_at_steps(spark, *steps, *[0] * 500)
    )
    assert rmse < baseline_rmse / 10


def test_forecast_does_not_treat_outlier_day_as_weekly_seasonality(spark):
    rmse, baseline_rmse = compute_forecast_rmse(
        staged_at_steps(spark, *range(744), *[300] * 400, -1, 2**31 - 1)
    )
    assert rmse == pytest.approx(baseline_rmse)


def test_forecast_is_no_worse_than_baseline_and_has_no_lookahead(sample):
    rmse, baseline_rmse = compute_forecast_rmse(sample)
    assert rmse <= baseline_rmse
    with_holdout, without_holdout = (
        values(hourly_volume_forecast(df), "forecast_rows", by="step")
        for df in (sample, sample.where(f"step < {FIRST_FORECAST_STEP}"))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_injected_anomalies_score_highest_with_expected_reason(splitting_spark):
    rng = random.Random(0)
    account_profiles = {
        "small": ("PAYMENT", 10),
        "large": ("PAYMENT", 10_000),
        "payer": ("DEBIT", 100),
    }
    anomalies = [
        {"nameorig": "small", "type": "PAYMENT", "amount": 10_000, "step": 12},
        {"nameorig": "large", "type": "DEBIT", "amount": 100, "step": 12},
        {"nameorig": "payer", "type": "DEBIT", "amount": 100, "step": 3},
    ]
    normal_rows = [
        {
            "nameorig": name,
            "type": txn_type,
            "amount": base_amount * rng.randint(8, 12) // 10,
            "step": 12,
        }
        for name, (txn_type, base_amount) in account_profiles.items()
        for _ in range(100)
    ]
    scores_df = transaction_anomaly_scores(
        staged(splitting_spark, *anomalies, *normal_rows, {"amount": 0})
    )
    ranked = sorted(scores_df.collect(), key=lambda row: -row.score)
    assert len(ranked) == 303 and ranked[-1].score >= 0
    assert {row.id: row.reason for row in ranked[:3]} == {
        1: "amount",
        2: "type",
        3: "hour",
    }
