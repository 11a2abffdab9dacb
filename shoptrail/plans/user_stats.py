"""The per-user snapshot of sessions, events, orders, revenue and derived metrics.

Each message is first mapped to a row of partial totals. These totals are merged with min, max
and sum, so full builds, backfills, incremental updates and streams all share the same
aggregation logic.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    date_diff,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from shoptrail.functions.identity import with_user_key
from shoptrail.functions.times import utc_date, utc_today
from shoptrail.operators.joins import union_by_name
from shoptrail.plans.facts import fact_events, fact_orders
from shoptrail.sources.arrivals import arrived_before
from shoptrail.sources.catalog import ORDERS, PAGES, TRACKS, column_names
from shoptrail.sources.messages import typed, union_events

USER_STATS_SCHEMA = (
    "user_key string, event_first_timestamp timestamp, event_last_timestamp timestamp, "
    "total_sessions bigint, total_events bigint, order_first_timestamp timestamp, "
    "order_last_timestamp timestamp, total_revenue double, total_orders bigint, aov double, "
    "conversion_rate double, days_since_last_event int, days_since_last_order int, "
    "snapshot_date date"
)

# Aggregate function used to merge each totals column.
_TOTAL_AGGREGATES = {
    "event_first_timestamp": "min",
    "event_last_timestamp": "max",
    "total_sessions": "sum",
    "total_events": "sum",
    "order_first_timestamp": "min",
    "order_last_timestamp": "max",
    "total_revenue": "sum",
    "total_orders": "sum",
}

# Ids that need a distinct count per user. Each message's totals row has at most one of them set.
COUNTED_IDS = ("session_id", "order_id")


class ShopTables(NamedTuple):
    """Both fact tables and the snapshot built from them."""

    fact_events: DataFrame
    fact_orders: DataFrame
    user_stats: DataFrame


def build_tables(
    pages: DataFrame,
    tracks: DataFrame,
    orders: DataFrame,
    snapshot_date: date | None = None,
) -> ShopTables:
    """Lazily build all three tables from raw data, failing fast if a required column is missing."""
    event_facts = fact_events(union_events(typed(pages, PAGES), typed(tracks, TRACKS)))
    order_facts = fact_orders(typed(orders, ORDERS))
    return ShopTables(
        event_facts, order_facts, user_stats(event_facts, order_facts, snapshot_date)
    )


def user_stats(
    events: DataFrame, orders: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Aggregate typed messages or facts into one row per user with events.

    ``snapshot_date`` defaults to today (UTC). The first shuffle follows a partial aggregation and
    is keyed by user and session or order id, which spreads a skewed user key across all tasks.
    No join is needed.
    """
    per_id = merge_totals(
        build_message_totals(events, orders), "user_key", *COUNTED_IDS
    )
    return build_snapshot(merge_totals(count_ids(per_id), "user_key"), snapshot_date)


def build_message_totals(
    events: DataFrame, orders: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Map each message to a row of partial totals, without counting sessions or orders yet."""
    event_totals = with_user_key(events).selectExpr(
        "user_key",
        *passthrough_cols,
        "session_id",
        "timestamp AS event_first_timestamp",
        "timestamp AS event_last_timestamp",
        "0L AS total_sessions",
        "1L AS total_events",
    )
    order_totals = orders.selectExpr(
        "user_key",
        *passthrough_cols,
        "order_id",
        "timestamp AS order_first_timestamp",
        "timestamp AS order_last_timestamp",
        "order_value AS total_revenue",
        "0L AS total_orders",
    )
    return union_by_name(event_totals, order_totals)


def count_ids(df: DataFrame, condition: str = "true") -> DataFrame:
    """Set the session or order count to 1 on rows that have that id and satisfy ``condition``.

    Each id must satisfy ``condition`` on only one row to avoid double counting.
    """
    return df.withColumns(
        {
            "total_sessions": expr(
                f"if(session_id IS NOT NULL AND {condition}, 1, total_sessions)"
            ),
            "total_orders": expr(
                f"if(order_id IS NOT NULL AND {condition}, 1, total_orders)"
            ),
        }
    )


def add_new_id_counts(totals: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Append a row with a count of 1 to the message totals for each new session or order id."""
    return count_ids(union_by_name(totals.drop(*COUNTED_IDS), new_ids))


def select_counted_ids(totals: DataFrame) -> DataFrame:
    """Select the user key, session id and order id, dropping rows where both ids are null."""
    return totals.select("user_key", *COUNTED_IDS).dropna(how="all", subset=COUNTED_IDS)


def merge_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Merge partial totals, grouping by ``keys``."""
    return df.groupBy(*keys).agg(
        *(expr(f"{func}({name}) AS {name}") for name, func in _TOTAL_AGGREGATES.items())
    )


def build_snapshot(totals: DataFrame, snapshot_date: date | None = None) -> DataFrame:
    """Build the snapshot from one row of totals per user. The date defaults to today (UTC)."""
    return _with_derived_metrics(
        totals.withColumn("snapshot_date", lit(snapshot_date or utc_today()))
    )


def build_historical_snapshots(
    events: DataFrame, orders: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build a point-in-time snapshot for each date from the messages received before that date.

    The input is scanned once regardless of the number of dates. Each message is aggregated under
    the first snapshot that includes it, and only per-user totals are replicated to later snapshots.
    """
    all_dates = lit(sorted(set(dates)))
    first_snapshot = coalesce(
        *(when(arrived_before(day), lit(day)) for day in sorted(dates))
    )
    messages = build_message_totals(events, orders, "received_at").where(
        arrived_before(max(dates))
    )
    per_id = merge_totals(
        messages.withColumn("since", first_snapshot), "user_key", *COUNTED_IDS, "since"
    )
    id_first_snapshot = F.min("since").over(
        Window.partitionBy("user_key", *COUNTED_IDS)
    )
    with_counts = count_ids(
        per_id.withColumn("id_since", id_first_snapshot), "since = id_since"
    )
    exploded_totals = (
        merge_totals(with_counts, "user_key", "since")
        .withColumn("snapshot_date", explode(all_dates))
        .where("snapshot_date >= since")
    )
    return _with_derived_metrics(
        merge_totals(exploded_totals, "user_key", "snapshot_date")
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the users inserted, updated or deleted between two snapshots, with old and new metrics.

    Revenue is rounded to cents so that floating-point summation order is not reported as a change.
    """
    metrics = {
        "events": "total_events",
        "sessions": "total_sessions",
        "orders": "total_orders",
        "revenue": "round(total_revenue, 2)",
    }
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in metrics.items()
    )
    before = old_snapshot.selectExpr("user_key", f"struct({struct_fields}) AS old")
    after = new_snapshot.selectExpr("user_key", f"struct({struct_fields}) AS new")
    return (
        before.join(after, "user_key", "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "user_key",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
            " AS change_type",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in metrics
                for side in ("old", "new")
            ),
        )
    )


def preview(stats: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` snapshot rows, sorted by user key for deterministic output."""
    return stats.orderBy("user_key").limit(num_rows)


def visitor_totals(events: DataFrame) -> DataFrame:
    """Compute the snapshot's event metrics, for consumers that lack or do not need access to orders."""
    return events.groupBy("user_key").agg(
        F.min("timestamp").alias("event_first_timestamp"),
        F.max("timestamp").alias("event_last_timestamp"),
        count_distinct("session_id").alias("total_sessions"),
        count("*").alias("total_events"),
    )


def buyer_totals(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order totals per buyer. ``has_events`` is false for buyers excluded from the snapshot."""
    buyers = orders.groupBy("user_key").agg(
        F.min("timestamp").alias("order_first_timestamp"),
        F.max("timestamp").alias("order_last_timestamp"),
        F.sum("order_value").alias("total_revenue"),
        count_distinct("order_id").alias("total_orders"),
    )
    return flag_users_with_events(buyers, events)


def flag_users_with_events(users: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``has_events`` flag to ``users``, which should have few rows per ``user_key``."""
    active_users = (
        events.select("user_key").distinct().withColumn("has_events", lit(True))
    )
    return users.join(active_users, "user_key", "left").fillna(False, "has_events")


def _with_derived_metrics(totals: DataFrame) -> DataFrame:
    """Drop buyers without events and add derived metrics.

    ``conversion_rate`` stays null for users with sessions but no orders.
    """
    metrics = {
        "aov": try_divide("total_revenue", "total_orders"),
        "conversion_rate": expr(
            "if(total_sessions = 0, 0, total_orders / total_sessions)"
        ),
        "days_since_last_event": date_diff(
            "snapshot_date", utc_date("event_last_timestamp")
        ),
        "days_since_last_order": date_diff(
            "snapshot_date", utc_date("order_last_timestamp")
        ),
    }
    with_events = totals.where("total_events IS NOT NULL")
    return with_events.withColumns(metrics).selectExpr(*column_names(USER_STATS_SCHEMA))
