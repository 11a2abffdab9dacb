"""Queries on the fact tables, dimensions and user snapshot."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.warehouse import USER_STATS, Warehouse
from shoptrail.plans import facts
from shoptrail.plans import user_stats as stats
from shoptrail.plans.dimensions import list_dimension_members
from shoptrail.queries.dates import SNAPSHOT_DATE
from shoptrail.sources.arrivals import arrived_before
from shoptrail.sources.catalog import FACT_SOURCES
from shoptrail.sources.messages import MessageTables
from shoptrail.storage.scratch import scratch_folder
from shoptrail.storage.writers import export_csv, read_exported_csv, write_and_reload


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine page views and track events into one typed Parquet table."""
    events = MessageTables(spark, data_dir).events
    return write_and_reload(facts.fact_events(events), scratch_folder(spark, "events"))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed Parquet table of order messages with buyer, session and date."""
    orders = MessageTables(spark, data_dir).orders
    return write_and_reload(facts.fact_orders(orders), scratch_folder(spark, "orders"))


def user_stats(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute sessions, events, orders, revenue, order value, conversion and recency per user."""
    pages, tracks, orders = map(MessageTables(spark, data_dir).raw, FACT_SOURCES)
    return stats.build_tables(pages, tracks, orders, snapshot_date).user_stats


def user_stats_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the snapshot, ordered by user key."""
    return stats.preview(user_stats(spark, data_dir), rows)


def per_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's first and last event and session and event counts, without reading orders."""
    return stats.visitor_totals(MessageTables(spark, data_dir).events)


def per_user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order totals per buyer, including buyers without events."""
    tables = MessageTables(spark, data_dir)
    return stats.buyer_totals(tables.events, tables.orders)


def user_stats_snapshot_write(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Write two daily snapshots, the second from incomplete data, then rerun the second with all data."""
    tables = MessageTables(spark, data_dir)
    previous_date = snapshot_date - timedelta(days=1)
    arrival_filter = arrived_before(previous_date)
    warehouse = _create_scratch_warehouse(spark)
    for day in (previous_date, snapshot_date):
        warehouse.write_snapshot(
            tables.events.where(arrival_filter),
            tables.orders.where(arrival_filter),
            day,
        )
    warehouse.write_snapshot(tables.events, tables.orders, snapshot_date)
    return warehouse.read(USER_STATS)


def user_stats_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot to CSV and read it back."""
    export_dir = scratch_folder(spark, "export")
    export_csv(user_stats(spark, data_dir), export_dir)
    return read_exported_csv(spark, export_dir, stats.USER_STATS_SCHEMA)


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Interrupt a load after one table, resume it and return the per-partition audit."""
    tables = MessageTables(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    load_args = (tables.events, tables.orders, snapshot_date, f"daily-{snapshot_date}")
    next(warehouse.load_steps(*load_args))
    resumed_warehouse = Warehouse(spark, warehouse.folder)
    resumed_warehouse.load(*load_args)
    return resumed_warehouse.audit()


def star_schema_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user, device, date, page and event type dimensions and list their members."""
    tables = MessageTables(spark, data_dir)
    dimensions = _create_scratch_warehouse(spark).write_dimensions(
        tables.events, tables.orders, tables.identifies
    )
    return list_dimension_members(dimensions)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))
