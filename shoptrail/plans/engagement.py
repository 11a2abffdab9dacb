"""Engagement metrics: active users, retention and churn.

Window functions here run over one row per user and day or week, so a user's partition is bounded
by the number of calendar days regardless of their event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    date_add,
    date_diff,
    expr,
    lag,
    lead,
    least,
    lit,
)

from shoptrail.functions.times import utc_date, utc_week
from shoptrail.sources.messages import filter_identified, filter_valid_timestamps


def daily_kpis(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the snapshot metrics for each calendar day with an event or an order."""
    activity_date = utc_date("timestamp").alias("activity_date")
    traffic = (
        filter_valid_timestamps(events)
        .groupBy(activity_date, "user_key", "session_id")
        .count()
        .groupBy("activity_date")
        .agg(
            count_distinct("user_key").alias("users"),
            count_distinct("session_id").alias("sessions"),
            F.sum("count").alias("events"),
        )
    )
    sales = (
        filter_valid_timestamps(orders)
        .groupBy(activity_date)
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("order_value").alias("revenue"),
        )
    )
    metrics = ("users", "sessions", "events", "orders", "revenue")
    return (
        traffic.join(sales, "activity_date", "full")
        .selectExpr(
            "activity_date", *(f"ifnull({name}, 0) AS {name}" for name in metrics)
        )
        .selectExpr(
            "*",
            "try_divide(revenue, orders) AS aov",
            "ifnull(try_divide(orders, sessions), 0) AS conversion_rate",
        )
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active user counts for each day with activity.

    Each active day starts an interval that ends at the user's next active day, capped at 30 days,
    so no user is counted twice. Intervals are aggregated first, and only the counts are exploded
    into daily rows.
    """
    next_active_day = lead("period").over(
        Window.partitionBy("user_key").orderBy("period")
    )
    interval_counts = (
        _get_active_users(events, utc_date("timestamp"))
        .withColumn("days", least(date_diff(next_active_day, "period"), lit(30)))
        .groupBy("period", "days")
        .count()
    )
    return (
        interval_counts.selectExpr(
            "period", "count", "explode(sequence(0, days - 1)) AS age"
        )
        .groupBy(date_add("period", "age").alias("activity_date"))
        .agg(
            *(
                expr(f"sum(if(age < {window_days}, count, 0)) AS users_{window_days}d")
                for window_days in (1, 7, 30)
            )
        )
        .where("users_1d > 0")
        .withColumn("stickiness", expr("users_1d / users_30d"))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the retention rate of each weekly cohort by week offset."""
    return (
        _get_active_users(events, utc_week("timestamp"))
        .withColumn("cohort_week", F.min("period").over(Window.partitionBy("user_key")))
        .groupBy(
            "cohort_week",
            expr("int(date_diff(period, cohort_week) DIV 7) AS week_offset"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .selectExpr(
            "cohort_week",
            "week_offset",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    user_window = Window.partitionBy("user_key").orderBy("period")
    active_weeks = _get_active_users(events, utc_week("timestamp")).withColumns(
        {
            "days_since": date_diff("period", lag("period").over(user_window)),
            "days_until": date_diff(lead("period").over(user_window), "period"),
        }
    )
    weekly_statuses = active_weeks.selectExpr("""stack(2,
            period,
            CASE WHEN days_since IS NULL THEN 'new'
                 WHEN days_since = 7 THEN 'retained' ELSE 'returning' END,
            period + 7,
            if(days_until = 7, NULL, 'lapsed')
        ) AS (week_start, kind)""")
    statuses = ("new", "retained", "returning", "lapsed")
    return (
        weekly_statuses.where("kind IS NOT NULL")
        .groupBy("week_start")
        .agg(
            *(
                expr(f"count_if(kind = '{status}') AS {status}_users")
                for status in statuses
            )
        )
    )


def _get_active_users(events: DataFrame, period: Column) -> DataFrame:
    """Return one row per identified user and ``period`` in which they have an event."""
    return (
        filter_valid_timestamps(filter_identified(events))
        .select("user_key", period.alias("period"))
        .distinct()
    )
