"""Metrics corrected for clock skew, duplicate deliveries and order amendments.

The fact tables and the snapshot use every row as delivered. These plans show the effect of
applying the corrections.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct, when

from shoptrail.functions.numbers import finite_or_null, sum_or_zero
from shoptrail.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from shoptrail.plans.facts import deduplicate_events
from shoptrail.plans.user_stats import user_stats
from shoptrail.sources.messages import filter_not_null


def repair_timestamps(
    messages: DataFrame, max_lead_seconds: int = 60, max_delay_days: int = 30
) -> DataFrame:
    """Replace each invalid or implausible ``timestamp`` with ``received_at``.

    The original value is kept as ``client_time``. ``clock`` holds its status: ``unreadable``,
    ``ahead`` of or ``behind`` the arrival time by more than the allowed threshold, or ``ok``.
    """
    delay = seconds_between("timestamp", "received_at")
    clock_status = (
        when(delay.isNull(), "unreadable")
        .when(delay < -max_lead_seconds, "ahead")
        .when(delay > max_delay_days * SECONDS_PER_DAY, "behind")
        .otherwise("ok")
    )
    flagged = messages.withColumns(
        {"client_time": col("timestamp"), "clock": clock_status}
    )
    return flagged.withColumn(
        "timestamp", expr("if(clock = 'ok', client_time, received_at)")
    )


def corrected_user_stats(
    events: DataFrame, orders: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Build the user snapshot with repaired timestamps and deduplicated events and orders.

    An order takes its buyer and amount from its latest version and its timestamp from its first,
    since an amendment is not a new purchase. A message without an order id counts once toward
    revenue but not toward the order count.
    """
    arrival_order = struct("received_at", "message_id")
    current_orders = (
        repair_timestamps(orders)
        .groupBy(
            "order_id", expr("if(order_id IS NULL, message_id, NULL) AS lone_message")
        )
        .agg(
            min_by("timestamp", arrival_order).alias("timestamp"),
            *(
                max_by(name, arrival_order).alias(name)
                for name in ("user_key", "order_value")
            ),
        )
    )
    return user_stats(
        deduplicate_events(repair_timestamps(events)), current_orders, snapshot_date
    )


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """Compare originally booked and current revenue by the date each order was first received."""
    version = struct(
        "received_at", "message_id", finite_or_null("order_value").alias("value")
    )
    return (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("latest"))
        .groupBy(utc_date("first.received_at").alias("booked_date"))
        .agg(
            count("*").alias("orders"),
            expr(
                "count_if(first.value IS DISTINCT FROM latest.value) AS amended_orders"
            ),
            sum_or_zero("first.value").alias("booked_revenue"),
            sum_or_zero("latest.value").alias("current_revenue"),
        )
    )
