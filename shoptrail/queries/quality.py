"""Data quality queries on the ingested messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.quarantine import quarantine_orders
from shoptrail.plans import corrections, quality
from shoptrail.plans.facts import deduplicate_events
from shoptrail.queries.dates import SNAPSHOT_DATE
from shoptrail.sources.catalog import ALL_SOURCES, ORDERS, PAGES, TRACKS
from shoptrail.sources.messages import MessageTables
from shoptrail.storage.scratch import scratch_folder


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, missing IDs and values that cast to null, per source."""
    tables = MessageTables(spark, data_dir)
    return quality.source_quality(
        {source: tables.raw(source) for source in ALL_SOURCES}
    )


def lenient_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient parsing of each event's timestamp."""
    tables = MessageTables(spark, data_dir)
    return quality.compare_timestamp_parsing(
        {source: tables.raw(source) for source in (PAGES, TRACKS)}
    )


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order rows that fail type conversion and return them with their failed checks."""
    output_dir = scratch_folder(spark, "orders")
    raw_orders = MessageTables(spark, data_dir).raw(ORDERS)
    return quarantine_orders(
        raw_orders, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    ).select(
        "message_id",
        "received_at",
        "order_id",
        "timestamp",
        "order_value",
        "items_purchased",
        "failed_checks",
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and snapshot revenue by cause: buyers without events, anonymous buyers and duplicates."""
    tables = MessageTables(spark, data_dir)
    return quality.reconcile_revenue(tables.events, tables.orders)


def split_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose activity is split across multiple snapshot rows."""
    tables = MessageTables(spark, data_dir)
    return quality.find_split_accounts(tables.events, tables.orders)


def events_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events, returning one row per message."""
    return deduplicate_events(MessageTables(spark, data_dir).events)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per source and day."""
    tables = MessageTables(spark, data_dir)
    return quality.arrival_delays(
        {source: tables.typed(source) for source in ALL_SOURCES}
    )


def repaired_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp, falling back to its arrival time if the client clock was wrong."""
    events = MessageTables(spark, data_dir, lenient_times=ALL_SOURCES).events
    return corrections.repair_timestamps(events).select(
        "source", "message_id", "received_at", "client_time", "clock", "timestamp"
    )


def corrected_user_stats(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the user snapshot with duplicates and superseded orders removed and timestamps repaired."""
    tables = MessageTables(spark, data_dir, lenient_times=ALL_SOURCES)
    return corrections.corrected_user_stats(tables.events, tables.orders, snapshot_date)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how later order amendments changed each day's originally reported revenue."""
    return corrections.revenue_restatements(MessageTables(spark, data_dir).orders)
