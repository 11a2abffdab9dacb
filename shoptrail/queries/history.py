"""Queries on incrementally updated tables and their history."""

from collections.abc import Sequence
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from shoptrail.functions.times import utc_week
from shoptrail.jobs.incremental import (
    CurrentOrders,
    CurrentProfiles,
    CurrentUserStats,
    EventFacts,
    IncrementalTable,
)
from shoptrail.jobs.warehouse import USER_STATS, Warehouse
from shoptrail.plans import profiles
from shoptrail.plans.user_stats import diff_snapshots, user_stats
from shoptrail.queries.dates import (
    DELIVERY_CUTOFFS,
    LAST_MONTH_START,
    MONTHLY_SNAPSHOT_DATES,
    SNAPSHOT_DATE,
)
from shoptrail.sources.arrivals import arrival_batches, arrived_before
from shoptrail.sources.messages import MessageTables
from shoptrail.storage.dated import TARGET_FILE_BYTES
from shoptrail.storage.scratch import materialize, scratch_folder

Table = TypeVar("Table", bound=IncrementalTable)


def fact_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the event facts by date after merging all batches and retrying the last one."""
    return _merged(EventFacts, spark, data_dir).daily_summary()


def fact_events_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return row and file stats per date after weekly batches, compaction and a retry of the last batch."""
    tables = MessageTables(spark, data_dir)
    facts = EventFacts(spark, scratch_folder(spark, "merged"))
    weeks = sorted(
        week
        for (week,) in tables.events.select(utc_week("received_at"))
        .distinct()
        .collect()
    )
    batches = {
        batch_id: tables.where(predicate)
        for batch_id, predicate in arrival_batches(weeks[1:]).items()
    }
    for batch_id, batch_tables in batches.items():
        facts.merge(batch_tables, batch_id)
    before_df = materialize(
        facts.table.file_sizes().toDF("day", "files_before", "bytes_before"), "files"
    )
    facts.table.compact(target_bytes)
    facts.merge(batches[max(batches)], max(batches))

    after_df = facts.table.file_sizes().selectExpr(
        "event_date AS day", "files AS files_after"
    )
    daily_stats = (
        facts.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("event_rows"),
            count("url").alias("url_rows"),
            count_distinct("session_id").alias("sessions"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            count_distinct("batch").alias("batches"),
        )
    )
    for file_stats in (before_df, after_df):
        daily_stats = daily_stats.join(file_stats, expr("event_date <=> day")).drop(
            "day"
        )
    return daily_stats


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders batch by batch and return one row per order."""
    return _merged(CurrentOrders, spark, data_dir).read()


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles batch by batch and return each account's current profile."""
    return _merged(CurrentProfiles, spark, data_dir).read()


def user_stats_incremental(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the user snapshot, updated incrementally from stored state."""
    return _merged(CurrentUserStats, spark, data_dir).read(snapshot_date)


def user_stats_backfill(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = MONTHLY_SNAPSHOT_DATES
) -> DataFrame:
    """Backfill and return point-in-time user snapshots for ``dates``."""
    tables = MessageTables(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.backfill_snapshots(tables.events, tables.orders, dates)
    return warehouse.read(USER_STATS)


def user_snapshot_changes(
    spark: SparkSession, data_dir: str, since: date = LAST_MONTH_START
) -> DataFrame:
    """Return the users added or changed since an earlier snapshot."""
    tables = MessageTables(spark, data_dir)
    arrival_filter = arrived_before(since)
    previous_snapshot = user_stats(
        tables.events.where(arrival_filter), tables.orders.where(arrival_filter), since
    )
    return diff_snapshots(previous_snapshot, user_stats(tables.events, tables.orders))


def user_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's loyalty tier history with validity intervals (SCD Type 2)."""
    return profiles.tier_history(MessageTables(spark, data_dir).identifies)


def orders_with_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its buyer's loyalty tier as of the order time."""
    tables = MessageTables(spark, data_dir)
    return profiles.orders_with_tier(tables.orders, tables.identifies)


def _merged(table_type: type[Table], spark: SparkSession, data_dir: str) -> Table:
    """Merge the history into a new table batch by batch, repeating the last batch to simulate a retry."""
    table = table_type(spark, scratch_folder(spark, "merged"))
    history = MessageTables(spark, data_dir)
    batches = {
        batch_id: history.where(predicate)
        for batch_id, predicate in arrival_batches(DELIVERY_CUTOFFS).items()
    }
    for batch_id in (*batches, max(batches)):
        table.merge(batches[batch_id], batch_id)
    return table
