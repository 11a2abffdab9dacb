"""Tables updated incrementally from numbered batches of messages.

All state is stored in the table's directory, so a new process can resume where the last one stopped.
Batches may arrive out of order, and replaying a batch with the same number is a no-op.
"""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from shoptrail.plans import profiles, sketches, user_stats
from shoptrail.plans.facts import (
    FACT_EVENTS_SCHEMA,
    fact_events,
    fact_orders,
    latest_per_order,
)
from shoptrail.sources.messages import PAGE_VIEW, Messages
from shoptrail.storage.dated import DatePartitionedTable
from shoptrail.storage.scratch import cached
from shoptrail.storage.tables import BatchTable, KeyedTable


class IncrementalTable(Protocol):
    """Interface for incremental tables. Implementations are constructed from a Spark session and a path."""

    def merge(self, messages: Messages, batch: int) -> None:
        """Merge a batch of messages into the table."""

    def read(self) -> DataFrame:
        """Return the result of all batches merged so far."""


class EventFacts:
    """Event facts partitioned by date. Late-arriving rows are appended without rewriting their partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatePartitionedTable(
            spark, path, f"{FACT_EVENTS_SCHEMA}, batch int", "event_date"
        )

    def merge(self, messages: Messages, batch: int) -> None:
        """Append a batch's events."""
        self.table.add_batch(fact_events(messages.events), batch)

    def read(self) -> DataFrame:
        """Return the stored facts, including each row's ``batch`` number."""
        return self.table.read()

    def daily_summary(self) -> DataFrame:
        """Return event, page view and session counts per date, with the first and last batch numbers."""
        return (
            self.read()
            .groupBy("event_date")
            .agg(
                count("*").alias("event_rows"),
                count_if(col("event_name") == PAGE_VIEW).alias("page_view_rows"),
                count_distinct("session_id").alias("sessions"),
                F.min("batch").alias("first_batch"),
                F.max("batch").alias("last_batch"),
            )
        )


class CurrentOrders:
    """The most recently received record for each order id."""

    def __init__(self, spark: SparkSession, path: str):
        self.orders = KeyedTable(spark, f"{path}/orders", ["order_id"])
        self.without_id = BatchTable(spark, f"{path}/without_id")

    def merge(self, messages: Messages, batch: int) -> None:
        """Upsert a batch's orders; rows with a null order id are written to :attr:`without_id`."""
        facts = fact_orders(messages.orders, "received_at", "message_id")
        self.without_id.write(facts.where("order_id IS NULL"), batch)
        self.orders.merge(facts.where("order_id IS NOT NULL"), batch, latest_per_order)

    def read(self) -> DataFrame:
        """Return the current orders."""
        return self.orders.read().drop("message_id")


class CurrentProfiles:
    """One profile per user id, with the latest known value of each trait."""

    def __init__(self, spark: SparkSession, path: str):
        self.profiles = KeyedTable(spark, path, ["user_id"])

    def merge(self, messages: Messages, batch: int) -> None:
        """Upsert profiles from a batch's identify messages."""
        self.profiles.merge(
            profiles.build_versioned_traits(messages.identifies),
            batch,
            profiles.merge_profiles,
        )

    def read(self) -> DataFrame:
        """Return the current profiles."""
        return profiles.drop_trait_versions(self.profiles.read())


class CurrentUserStats:
    """User snapshot maintained incrementally, without rescanning history.

    The state consists of per-user totals and the session and order ids already counted in them.
    Users with orders but no events also have totals, but only appear in the snapshot after their first event.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = KeyedTable(spark, f"{path}/totals", ["user_key"])
        self.counted = BatchTable(spark, f"{path}/counted_ids", found_by=["id"])

    def merge(self, messages: Messages, batch: int) -> None:
        """Merge a batch's events and orders.

        New ids are written first, tagged with the batch number. If the job fails between the two
        writes, a retry therefore finds and counts the same new ids.
        """
        if self.totals.has(batch):
            return
        totals = user_stats.build_message_totals(messages.events, messages.orders)
        with cached(
            user_stats.merge_totals(totals, "user_key", *user_stats.COUNTED_IDS)
        ) as totals_by_id:
            ids = user_stats.select_counted_ids(totals_by_id).selectExpr(
                "struct(*) AS id"
            )
            seen_ids = self.counted.read_matching(ids)
            unseen_ids = (
                ids if seen_ids is None else ids.join(seen_ids, "id", "left_anti")
            )
            self.counted.write(unseen_ids.withColumn("batch", lit(batch)), batch)
            stored_ids = self.counted.read_matching(ids)
            new_ids = (
                ids.limit(0)
                if stored_ids is None
                else stored_ids.where(col("batch") == batch)
            )
            deltas = user_stats.add_new_id_counts(totals_by_id, new_ids.select("id.*"))
            self.totals.merge(
                deltas, batch, lambda df: user_stats.merge_totals(df, "user_key")
            )

    def read(self, snapshot_date: date | None = None) -> DataFrame:
        """Return the snapshot of all merged batches, equivalent to a full rebuild."""
        return user_stats.build_snapshot(self.totals.read(), snapshot_date)


class ActivitySketches:
    """Mergeable daily sketches for estimating active users over any period."""

    def __init__(self, spark: SparkSession, path: str):
        self.days = KeyedTable(spark, path, ["activity_date"])

    def merge(self, messages: Messages, batch: int) -> None:
        """Merge a batch's events into the daily sketches."""
        with cached(
            sketches.daily_activity_sketches(messages.events)
        ) as daily_sketches:
            self.days.merge(
                daily_sketches,
                batch,
                lambda df: sketches.merge_sketches(df, "activity_date"),
            )

    def read(self) -> DataFrame:
        """Return event, user and session counts per day, week and month."""
        return sketches.active_users_from_sketches(self.days.read())
