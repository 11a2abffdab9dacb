"""CLI command implementations. A scheduler can also call these functions directly."""

import posixpath
import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import utc_today
from shoptrail.jobs import incremental
from shoptrail.jobs.exports import load_exports
from shoptrail.jobs.privacy import erase_users, export_pseudonymous
from shoptrail.jobs.warehouse import Warehouse
from shoptrail.plans.export_checks import validate_exports, with_inferred_types
from shoptrail.queries import Query, all_queries, get_query_defaults
from shoptrail.sources.catalog import ALL_SOURCES, FACT_SOURCES, Source
from shoptrail.sources.csv_exports import read_file_records, read_csv, read_csv_object
from shoptrail.sources.messages import MessageTables
from shoptrail.sources.object_store import list_objects, upload_files
from shoptrail.storage.scratch import materialize
from shoptrail.storage.writers import export_csv
from shoptrail.streaming import facts, journeys, totals
from shoptrail.streaming.runtime import MessageStreams, Schedule

INCREMENTAL_TABLES = {
    "events": incremental.EventFacts,
    "orders": incremental.CurrentOrders,
    "profiles": incremental.CurrentProfiles,
    "user-stats": incremental.CurrentUserStats,
    "active-users": incremental.ActivitySketches,
}
STREAMING_JOBS = {
    "order-files": facts.OrderFiles,
    "events": facts.LiveEventFacts,
    "orders-once": facts.OrdersOnce,
    "user-stats": totals.LiveUserStats,
    "hourly-events": totals.HourlyEvents,
    "sliding-revenue": totals.SlidingRevenue,
    "sessions": journeys.GapSessions,
    "checkouts": journeys.CheckoutOutcomes,
    "abandoned-carts": journeys.AbandonedCarts,
}

_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    tuple: lambda text: tuple(map(date.fromisoformat, text.split(","))),
}


def load(
    spark: SparkSession,
    exports: str,
    output: str,
    paths: Iterable[tuple[Source, str]],
    snapshot_date: date | None,
    lenient_times: Collection[Source],
    store_facts: bool,
    rows: int,
) -> None:
    """Ingest the CSV exports and write the daily user snapshot."""
    source_paths = {source: source.export_folder for source in ALL_SOURCES} | dict(
        paths
    )
    load_exports(
        spark,
        {
            source: path if "://" in path else posixpath.join(exports, path)
            for source, path in source_paths.items()
        },
        output,
        snapshot_date,
        lenient_times=lenient_times,
        store_facts=store_facts,
        preview_rows=rows,
    )


def check(spark: SparkSession, exports: str, rows: int) -> None:
    """Show invalid export files, and fail if any is missing required columns."""
    records = read_file_records(
        spark, exports, [source.export_folder for source in FACT_SOURCES]
    )
    validation_df = materialize(validate_exports(records), "checked")
    invalid_df = validation_df.where("status != 'ok' OR short_rows + long_rows > 0")
    _show_preview(
        invalid_df.orderBy(invalid_df["missing_columns"].isNull(), "object_name"), rows
    )
    if rejected_count := validation_df.where("missing_columns IS NOT NULL").count():
        raise SystemExit(f"{rejected_count} file(s) lack required columns")


def files(spark: SparkSession, data: str, prefix: str, rows: int) -> None:
    """List the objects under a prefix in an object store."""
    _show_preview(list_objects(spark, data, prefix).orderBy("object_name"), rows)


def show(spark: SparkSession, data: str, rows: int) -> None:
    """Show the inferred schema and the first rows of any CSV files."""
    typed_df = with_inferred_types(read_csv(spark, data))
    typed_df.printSchema()
    _show_preview(typed_df, rows)


def upload(spark: SparkSession, data: str, output: str, prefix: str) -> None:
    """Upload a file or directory to an object store unchanged."""
    print(f"Uploaded {upload_files(spark, data, output, prefix)} file(s)")


def read(spark: SparkSession, data: str, name: str, rows: int) -> None:
    """Preview a CSV file from an object store, allowing multiline quoted fields."""
    _show_preview(read_csv_object(spark, data, name), rows)


def build(
    spark: SparkSession,
    data: str,
    output: str,
    snapshot_date: date | None,
    lenient_times: Collection[Source],
    load_id: str | None,
) -> None:
    """Build the facts, the user snapshot and the dimensions from message tables."""
    tables = MessageTables(spark, data, lenient_times)
    warehouse = Warehouse(spark, output)
    warehouse.load(
        tables.events,
        tables.orders,
        snapshot_date or utc_today(),
        load_id or uuid.uuid4().hex,
    )
    warehouse.write_dimensions(tables.events, tables.orders, tables.identifies)


def backfill(
    spark: SparkSession,
    data: str,
    output: str,
    dates: Sequence[date],
    lenient_times: Collection[Source],
) -> None:
    """Backfill user snapshots using only the data received as of each date."""
    tables = MessageTables(spark, data, lenient_times)
    Warehouse(spark, output).backfill_snapshots(tables.events, tables.orders, dates)


def export(
    spark: SparkSession, data: str, output: str, snapshot_date: date | None
) -> None:
    """Export one user snapshot from a warehouse as CSV files."""
    export_date = snapshot_date or utc_today()
    snapshot = Warehouse(spark, data).read_snapshot(export_date)
    if snapshot.isEmpty():
        raise SystemExit(f"{data} has no snapshot of {export_date}")
    export_csv(snapshot, output)


def merge(
    spark: SparkSession,
    table: str,
    data: str,
    output: str,
    batch: int,
    lenient_times: Collection[Source],
    rows: int,
) -> None:
    """Merge a directory of new messages into an incremental table."""
    target = INCREMENTAL_TABLES[table](spark, output)
    target.merge(MessageTables(spark, data, lenient_times), batch)
    _show_preview(target.read(), rows)


def compact(spark: SparkSession, data: str, target_bytes: int) -> None:
    """Compact the small files in each date partition of an incremental event table."""
    print(
        f"Compacted {len(incremental.EventFacts(spark, data).table.compact(target_bytes))} date(s)"
    )


def erase(spark: SparkSession, data: str, requests: str) -> None:
    """Delete the users listed in an erasure request table from a warehouse's facts and snapshots."""
    erase_users(Warehouse(spark, data), spark.read.parquet(requests))


def share(spark: SparkSession, data: str, output: str, secret_file: Path) -> None:
    """Export events and orders with pseudonymized user, device and session ids."""
    tables = MessageTables(spark, data)
    export_pseudonymous(
        tables.events, tables.orders, secret_file.read_text("utf-8").strip(), output
    )


def stream(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    checkpoint: str,
    interval: str | None,
    rows: int,
) -> None:
    """Run a streaming job on new files in a directory, and preview its table if there was input."""
    streaming_job = STREAMING_JOBS[job](spark, output)
    is_file_loader = isinstance(streaming_job, facts.OrderFiles)
    streaming_query = streaming_job.start(
        data if is_file_loader else MessageStreams(spark, data),
        Schedule(checkpoint, interval),
    )
    streaming_query.awaitTermination()
    if is_file_loader or any(
        progress.numInputRows for progress in streaming_query.recentProgress
    ):
        _show_preview(streaming_job.read(), rows)


def query(
    spark: SparkSession,
    name: str,
    data: str,
    parameters: Iterable[tuple[str, str]],
    output: str | None,
    rows: int,
) -> None:
    """Run a built-in query, and show or save its result."""
    query_fn = all_queries()[name]
    result = query_fn(
        spark,
        data,
        **{key: _parse_query_argument(query_fn, key, text) for key, text in parameters},
    )
    if output:
        result.write.parquet(output)
    else:
        _show_preview(result, rows)


def list_queries() -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        param_names = ", ".join(get_query_defaults(query_fn))
        print(
            f"{name:30}{query_fn.__doc__}{f' Takes {param_names}.' if param_names else ''}"
        )


def _parse_query_argument(query_fn: Query, name: str, text: str) -> object:
    """Parse a query argument using the type of the parameter's default value."""
    defaults = get_query_defaults(query_fn)
    if name not in defaults:
        raise SystemExit(f"{query_fn.__name__} has no parameter {name}")
    return _PARSERS[type(defaults[name])](text)


def _show_preview(df: DataFrame, rows: int) -> None:
    if rows:
        df.show(rows, truncate=False)
