"""Queries on users, buyers and revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import engagement, persons, revenue
from shoptrail.queries.dates import SNAPSHOT_DATE
from shoptrail.sources.messages import MessageTables


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute users, sessions, events, orders, revenue, order value and conversion rate per day."""
    tables = MessageTables(spark, data_dir)
    return engagement.daily_kpis(tables.events, tables.orders)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts, with stickiness."""
    return engagement.rolling_active_users(MessageTables(spark, data_dir).events)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate in each subsequent week."""
    return engagement.weekly_retention(MessageTables(spark, data_dir).events)


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return engagement.growth_accounting(MessageTables(spark, data_dir).events)


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5."""
    return revenue.rfm_scores(MessageTables(spark, data_dir).orders, as_of)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per buyer for each monthly cohort."""
    return revenue.cohort_lifetime_value(MessageTables(spark, data_dir).orders)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each buyer's orders and add the time since the previous order."""
    return revenue.repeat_purchase_gaps(MessageTables(spark, data_dir).orders)


def repurchase_curves(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate Kaplan-Meier repurchase curves by first-order month, right-censored at ``as_of``."""
    return revenue.repurchase_curves(MessageTables(spark, data_dir).orders, as_of)


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's elapsed time, session count and event count up to their first order."""
    tables = MessageTables(spark, data_dir)
    return revenue.time_to_first_order(tables.events, tables.orders)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, device and identification status, with all subtotals."""
    return revenue.revenue_cube(MessageTables(spark, data_dir).orders)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by revenue and compute their cumulative share."""
    return revenue.revenue_concentration(MessageTables(spark, data_dir).orders)


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each device, email and account id to a person."""
    return _resolve_persons(MessageTables(spark, data_dir))


def stitched_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute snapshot totals per resolved person, including activity before sign-in."""
    tables = MessageTables(spark, data_dir)
    return persons.person_stats(tables.events, tables.orders, _resolve_persons(tables))


def _resolve_persons(tables: MessageTables) -> DataFrame:
    return persons.resolve_persons([tables.events, tables.orders, tables.identifies])
