"""Event and order fact tables. Both keep one row per delivered message, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct

from shoptrail.functions.times import utc_date
from shoptrail.sources.catalog import column_names

FACT_EVENTS_SCHEMA = (
    "anonymous_id string, user_id string, email string, session_id string, timestamp timestamp, "
    "url string, event_name string, event_date date"
)
FACT_ORDERS_SCHEMA = (
    "order_id string, timestamp timestamp, order_date date, session_id string, user_id string, "
    "email string, anonymous_id string, user_key string, order_value double, items_purchased int"
)


def fact_events(events: DataFrame) -> DataFrame:
    """Build the event fact table from page views and actions. Only page views have a ``url``."""
    enriched = events.withColumns(
        {"url": col("page_url"), "event_date": utc_date("timestamp")}
    )
    return enriched.selectExpr(*column_names(FACT_EVENTS_SCHEMA))


def fact_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the order fact table with buyer, session and date, followed by any ``extra_columns``."""
    enriched = orders.withColumn("order_date", utc_date("timestamp"))
    return enriched.selectExpr(*column_names(FACT_ORDERS_SCHEMA), *extra_columns)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first received row per source and message id, with its number of ``deliveries``."""
    payload = struct("user_key", "session_id", "timestamp", "event_name", "received_at")
    return (
        events.groupBy("source", "message_id")
        .agg(
            min_by(payload, "received_at").alias("first"),
            count("*").alias("deliveries"),
        )
        .select("source", "message_id", "first.*", "deliveries")
    )


def latest_per_order(orders: DataFrame) -> DataFrame:
    """Return the most recently received row per order id, which supersedes all earlier versions."""
    latest_row = max_by(struct(*orders.columns), struct("received_at", "message_id"))
    return orders.groupBy("order_id").agg(latest_row.alias("winner")).select("winner.*")
