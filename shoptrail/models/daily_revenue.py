"""Forecast the shop's daily revenue as the recent level multiplied by estimated weekly seasonality."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_diff, expr, lit

from shoptrail.functions.numbers import finite_or_null, sum_or_zero
from shoptrail.functions.times import utc_date
from shoptrail.models.evaluation import Backtest, evaluate_forecast
from shoptrail.sources.messages import filter_valid_timestamps
from shoptrail.storage.scratch import cached

_LEVEL_DAYS = 28

# Age at which a week gets half the weight of the most recent week in the seasonality estimate.
_HALF_LIFE_WEEKS = 52


def forecast_daily_revenue(orders: DataFrame, cutoff: date, days: int = 14) -> Backtest:
    """Forecast revenue for ``days`` days from ``cutoff``, alongside actuals and a constant recent-mean baseline.

    The level is the mean of the last four weeks; seasonality is estimated from all days before the cutoff.
    """
    daily_totals = (
        filter_valid_timestamps(orders)
        .groupBy(date_diff(utc_date("timestamp"), lit(cutoff)).alias("offset"))
        .agg(sum_or_zero(finite_or_null("order_value")).alias("revenue"))
    )
    with cached(daily_totals):
        revenue = dict(
            daily_totals.where(col("offset").between(-_LEVEL_DAYS, days - 1)).collect()
        )
        seasonality = _estimate_weekly_seasonality(
            daily_totals.where("offset < 0 AND revenue > 0")
        )
    level = np.mean([revenue.get(offset, 0.0) for offset in range(-_LEVEL_DAYS, 0)])
    forecast = {
        "forecast_date": [cutoff + timedelta(offset) for offset in range(days)],
        "actual_revenue": [revenue.get(offset, 0.0) for offset in range(days)],
        "baseline_revenue": np.full(days, level),
        "predicted_revenue": np.resize(max(level, 0.0) * seasonality, days),
    }
    scored = orders.sparkSession.createDataFrame(pa.table(forecast))
    metrics = evaluate_forecast(
        scored, "predicted_revenue", "baseline_revenue", "actual_revenue"
    )
    return Backtest(scored, metrics)


def _estimate_weekly_seasonality(history: DataFrame) -> np.ndarray:
    """Estimate seasonal factors for the next seven days, shrunk toward 1 by the share of variance due to noise.

    Each factor is a ratio of sums across weeks, so near-empty weeks caused by bad timestamps have little effect.
    """
    weekly_revenue = (
        history.selectExpr(
            "floor(offset / 7) AS week", "pmod(offset, 7) AS weekday", "revenue"
        )
        .withColumn("weighed", col("revenue") / (1 - col("week") / _HALF_LIFE_WEEKS))
        .groupBy("week")
        .agg(
            array(
                *(expr(f"sum(if(weekday = {day}, weighed, 0))") for day in range(7))
            ).alias("days")
        )
        .selectExpr(
            "posexplode(days) AS (weekday, own)",
            "aggregate(days, 0D, (a, b) -> a + b) / 7 AS mean",
        )
    )
    terms = ("1", "own", "mean", "own * own", "own * mean", "mean * mean")
    sums = sorted(
        weekly_revenue.groupBy("weekday")
        .agg(*(F.sum(expr(term)) for term in terms))
        .collect()
    )
    if not sums or sums[0][1] < 2:
        return np.ones(7)
    _, num_weeks, day_sum, mean_sum, day_sq_sum, cross_sum, mean_sq_sum = np.array(
        sums
    ).T
    factors = day_sum / mean_sum
    residual_sq_sum = day_sq_sum - 2 * factors * cross_sum + factors**2 * mean_sq_sum
    noise_variance = np.mean(
        residual_sq_sum / mean_sum**2 * num_weeks / (num_weeks - 1)
    ).clip(min=0)
    factor_variance = factors.var(ddof=1)
    reliability = (
        1 - noise_variance / factor_variance
        if factor_variance > noise_variance
        else 0.0
    )
    return 1 + reliability * (factors - 1)
