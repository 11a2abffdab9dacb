"""Approximate (sketch-based) and machine learning queries."""

import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.incremental import ActivitySketches
from shoptrail.models import next_month
from shoptrail.models.daily_revenue import forecast_daily_revenue
from shoptrail.models.evaluation import Backtest
from shoptrail.models.recommendations import recommend_products
from shoptrail.models.segments import segment_users
from shoptrail.models.unusual_sessions import score_sessions
from shoptrail.plans import sketches
from shoptrail.queries.dates import FORECAST_START, LAST_MONTH_START
from shoptrail.sources.messages import MessageTables
from shoptrail.storage.scratch import scratch_folder


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users and sessions per day, week and month from stored daily sketches."""
    activity_sketches = ActivitySketches(spark, scratch_folder(spark, "sketches"))
    activity_sketches.merge(MessageTables(spark, data_dir), batch=1)
    return activity_sketches.read()


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles, per month and overall."""
    return sketches.order_value_quantiles(MessageTables(spark, data_dir).orders)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user keys, devices and sessions that account for at least 0.5% of all events."""
    return sketches.heavy_hitters(MessageTables(spark, data_dir).events)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices shared by each pair of campaign sources."""
    return sketches.audience_overlap(MessageTables(spark, data_dir).pages)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments."""
    tables = MessageTables(spark, data_dir)
    return segment_users(tables.events, tables.orders)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH_START
) -> DataFrame:
    """Predict each known user's probability of ordering in the month starting at ``cutoff``."""
    tables = MessageTables(spark, data_dir)
    return _report_backtest(
        "propensity",
        next_month.purchase_propensity(tables.events, tables.orders, cutoff),
    )


def churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH_START
) -> DataFrame:
    """Predict each recently active user's churn risk for the month starting at ``cutoff``."""
    tables = MessageTables(spark, data_dir)
    return _report_backtest(
        "churn", next_month.churn_risk(tables.events, tables.orders, cutoff)
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH_START
) -> DataFrame:
    """Predict revenue per buyer for the month starting at ``cutoff``."""
    tables = MessageTables(spark, data_dir)
    return _report_backtest(
        "customer value",
        next_month.customer_value(tables.events, tables.orders, cutoff),
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH_START
) -> DataFrame:
    """Recommend five previously unseen products to each user."""
    return _report_backtest(
        "product", recommend_products(MessageTables(spark, data_dir).tracks, cutoff)
    )


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Return predicted and actual daily revenue for the two weeks starting at ``cutoff``."""
    return _report_backtest(
        "revenue", forecast_daily_revenue(MessageTables(spark, data_dir).orders, cutoff)
    )


def unusual_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for signs of crawling, account sharing and order abuse."""
    tables = MessageTables(spark, data_dir)
    return score_sessions(tables.events, tables.orders)


def _report_backtest(model_name: str, backtest: Backtest) -> DataFrame:
    print(
        f"Held-out quality of the {model_name} model: {backtest.quality}",
        file=sys.stderr,
    )
    return backtest.predictions
