"""Hourly transaction volume forecast, for sizing upcoming loads."""

from pyspark.sql import DataFrame

from txnflow.functions.transactions import STEPS_PER_DAY, step_to_day, step_to_hour
from txnflow.operators.validate import filter_valid_staged

DAYS_PER_WEEK = 7
FIRST_FORECAST_STEP = 24 * STEPS_PER_DAY
HORIZON_STEPS = DAYS_PER_WEEK * STEPS_PER_DAY

# Apply weekday seasonality only if it reduces the error on held-out days by at least this fraction.
MIN_WEEKDAY_GAIN = 0.25


def hourly_volume_forecast(
    staged_df: DataFrame,
    first_step: int = FIRST_FORECAST_STEP,
    horizon: int = HORIZON_STEPS,
) -> DataFrame:
    """Return actual and forecast counts of valid rows for `horizon` steps from `first_step`.

    The forecast is the hour-of-day mean, scaled by a weekday seasonality factor. It is fitted on
    the steps before `first_step`, excluding step 0, which is the default for unparseable steps.
    """
    end_step = first_step + horizon
    steps = staged_df.sparkSession.sql(
        f"SELECT explode(sequence(1, {end_step - 1})) AS step"
    )
    volumes = (
        filter_valid_staged(staged_df)
        .filter(f"step < {end_step}")
        .groupBy("step")
        .count()
    )
    # From here on there is one row per step before `end_step`, regardless of the input size.
    series = steps.join(volumes.hint("broadcast"), "step", "left").coalesce(1)
    hourly_df = series.selectExpr(
        "step",
        "coalesce(count, 0) AS actual_rows",
        f"IF(step < {first_step}, coalesce(count, 0), NULL) AS known",
        f"{step_to_day()} AS day",
    ).selectExpr(
        "*", f"coalesce(avg(known) OVER (PARTITION BY {step_to_hour()}), 0D) AS usual"
    )
    return (
        _with_weekday_factor(hourly_df)
        .filter("known IS NULL")
        .selectExpr("step", "actual_rows", "usual * factor AS forecast_rows")
    )


def _with_weekday_factor(hourly_df: DataFrame) -> DataFrame:
    """Add the weekday `factor`, or 1 if it fails leave-one-day-out cross-validation."""
    weekday_window = f"OVER (PARTITION BY day % {DAYS_PER_WEEK})"
    day_window = "OVER (PARTITION BY day)"
    expected_volume = "sum(IF(known IS NULL, NULL, usual))"
    factors = hourly_df.selectExpr(
        "*",
        f"try_divide(sum(known) {day_window}, {expected_volume} {day_window}) AS of_day",
        f"try_divide(sum(known) {weekday_window}, {expected_volume} {weekday_window}) AS of_weekday",
        f"""try_divide(
            sum(known) {weekday_window} - sum(known) {day_window}, {expected_volume} {weekday_window} - {expected_volume} {day_window}
        ) AS of_other_weeks""",
    )
    seasonal_error = "sum(pow(of_day - coalesce(of_other_weeks, 1), 2)) OVER ()"
    baseline_error = "sum(pow(of_day - 1, 2)) OVER ()"
    use_weekday_factor = f"{seasonal_error} < {1 - MIN_WEEKDAY_GAIN} * {baseline_error}"
    return factors.selectExpr(
        "*", f"IF({use_weekday_factor}, coalesce(of_weekday, 1), 1) AS factor"
    )
