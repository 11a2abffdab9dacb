"""Streaming aggregations with exact distinct counts.

Structured Streaming does not support ``count(DISTINCT ...)``. Each job instead adds an extra row for
the first occurrence of each ID and counts those rows. A micro-batch writes only the totals it changed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.joins import union_by_name
from shoptrail.plans import user_stats
from shoptrail.sources.catalog import FACT_SOURCES, ORDERS, PAGES, TRACKS
from shoptrail.sources.messages import Messages, filter_valid_timestamps
from shoptrail.storage.tables import KeyedTable
from shoptrail.streaming.runtime import Schedule, deduplicate_stream


class LiveUserStats:
    """Incrementally maintain the user snapshot from the event and order streams."""

    sources = FACT_SOURCES

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["user_key"])

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start or resume the job."""
        messages = user_stats.build_message_totals(streams.events, streams.orders)
        new_ids = deduplicate_stream(user_stats.select_counted_ids(messages))
        totals = user_stats.merge_totals(
            user_stats.add_new_id_counts(messages, new_ids), "user_key"
        )
        return schedule.upsert(totals, self.table)

    def read(self, snapshot_date: date | None = None) -> DataFrame:
        """Return the snapshot of all processed data, with recency computed at read time."""
        return user_stats.build_snapshot(self.table.read(), snapshot_date)


class HourlyEvents:
    """Count events and distinct users per hourly tumbling window and event name."""

    sources = (PAGES, TRACKS)

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["hour_start", "event_name"])

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start or resume the job."""
        windowed = filter_valid_timestamps(streams.events).withColumn(
            "hour", window("timestamp", "1 hour")
        )
        events = windowed.selectExpr(
            "hour.start AS hour_start", "event_name", "user_key"
        )
        totals = (
            _with_first_seen_rows(events, self.table.keys, "user_key")
            .groupBy(*self.table.keys)
            .agg(
                expr("count_if(NOT sighting) AS events"),
                expr("count_if(sighting) AS users"),
            )
        )
        return schedule.upsert(totals, self.table)

    def read(self) -> DataFrame:
        """Return the current hourly counts."""
        return self.table.read()


class SlidingRevenue:
    """Aggregate orders, revenue and average order value over windows of ``length`` sliding by ``step``."""

    sources = (ORDERS,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        step: str = "15 minutes",
    ):
        self.table = KeyedTable(spark, path, ["window_start", "window_end"])
        self.length = length
        self.step = step

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start or resume the job."""
        windowed = filter_valid_timestamps(streams.orders).withColumn(
            "span", window("timestamp", self.length, self.step)
        )
        orders = windowed.selectExpr(
            "span.start AS window_start",
            "span.end AS window_end",
            "order_id",
            "order_value",
        )
        totals = (
            _with_first_seen_rows(orders, self.table.keys, "order_id")
            .groupBy(*self.table.keys)
            .agg(
                expr("count_if(NOT sighting) AS order_rows"),
                expr("count_if(sighting) AS orders"),
                expr("sum(order_value) AS revenue"),
            )
            .withColumn("aov", try_divide("revenue", "orders"))
        )
        return schedule.upsert(totals, self.table)

    def read(self) -> DataFrame:
        """Return the current totals for each window."""
        return self.table.read()


def _with_first_seen_rows(
    stream: DataFrame, keys: list[str], id_column: str
) -> DataFrame:
    """Add a row with ``sighting`` set to true for each distinct non-null ``id_column`` value per key."""
    new_ids = deduplicate_stream(
        stream.where(isnotnull(id_column)).select(*keys, id_column)
    )
    return union_by_name(
        stream.withColumn("sighting", lit(False)),
        new_ids.withColumn("sighting", lit(True)),
    )
