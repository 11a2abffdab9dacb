"""Daily job that loads the shop's CSV exports into the warehouse."""

import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.functions.times import utc_today
from shoptrail.jobs.warehouse import Warehouse
from shoptrail.operators.joins import union_by_name
from shoptrail.plans.facts import fact_events, fact_orders
from shoptrail.plans.quality import time_losses
from shoptrail.plans.user_stats import preview
from shoptrail.session import run_concurrently, small_file_settings
from shoptrail.sources.catalog import ALL_SOURCES, Source
from shoptrail.sources.csv_exports import CsvExport
from shoptrail.sources.messages import Messages
from shoptrail.storage.scratch import scratch_scope
from shoptrail.storage.writers import write_and_reload, write_and_reload_all

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportLoadResult:
    """Output tables of a load, with reports on rejected files and unparseable timestamps."""

    fact_events: DataFrame
    fact_orders: DataFrame
    user_stats: DataFrame
    refused_files: DataFrame
    time_losses: DataFrame


def load_exports(
    spark: SparkSession,
    paths: Mapping[Source, str],
    output: str,
    snapshot_date: date | None = None,
    *,
    lenient_times: Collection[Source] = (),
    store_facts: bool = False,
    preview_rows: int = 10,
) -> ExportLoadResult:
    """Ingest the four CSV sources, build the fact tables, then write and preview the user snapshot.

    ``paths`` maps each source to a file, directory or glob; a missing path fails the run before
    anything is written to ``output``. The CSV files are parsed once into ``output/landing``, which
    feeds all downstream tables. Reports are written to ``output/reports``. Only the snapshot
    partition for ``snapshot_date`` (default: today in UTC) is overwritten.

    The fact tables are projections of the landing tables. ``store_facts`` also writes them
    partitioned by date, which costs a shuffle and a second copy of all rows.
    """
    snapshot_date = snapshot_date or utc_today()
    with scratch_scope(), small_file_settings(spark):
        exports = run_concurrently(
            spark, lambda source: CsvExport(spark, paths[source], source), ALL_SOURCES
        )
        landing_tables = run_concurrently(
            spark,
            lambda source: land_export(
                exports[source], source.table_path(f"{output}/landing")
            ),
            ALL_SOURCES,
        )
        reports = write_and_reload_all(
            _build_load_reports(exports, landing_tables, lenient_times),
            f"{output}/reports",
        )
    for row in reports["time_losses"].where("unreadable_times > 0").collect():
        logger.warning(
            "%s: %d of %d times are unreadable",
            row.source,
            row.unreadable_times,
            row.total_rows,
        )

    messages = Messages(landing_tables.get, lenient_times)
    facts = fact_events(messages.events), fact_orders(messages.orders)
    warehouse = Warehouse(spark, output)
    if store_facts:
        warehouse.load(
            messages.events, messages.orders, snapshot_date, load_id=uuid.uuid4().hex
        )
    else:
        warehouse.write_snapshot(*facts, snapshot_date)

    snapshot = warehouse.read_snapshot(snapshot_date)
    if preview_rows:
        preview(snapshot, preview_rows).show(preview_rows, truncate=False)
    return ExportLoadResult(*facts, snapshot, **reports)


def land_export(export: CsvExport, path: str) -> DataFrame:
    """Overwrite ``path`` with all columns of the accepted files as strings, and return the written table."""
    with small_file_settings(export.spark):
        return write_and_reload(export.rows(export.column_names()), path)


def _build_load_reports(
    exports: Mapping[Source, CsvExport],
    landing_tables: Mapping[Source, DataFrame],
    lenient_times: Collection[Source],
) -> dict[str, DataFrame]:
    rejected_file_reports = (
        export.refused.select(lit(source.table).alias("source"), "*")
        for source, export in exports.items()
    )
    timestamp_reports = (
        time_losses(raw_df, source, source in lenient_times)
        for source, raw_df in landing_tables.items()
    )
    return {
        "refused_files": union_by_name(*rejected_file_reports),
        "time_losses": union_by_name(*timestamp_reports),
    }
