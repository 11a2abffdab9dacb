"""Queries on the shop's CSV exports in the archived object store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.jobs.exports import land_export, load_exports
from shoptrail.operators.joins import union_by_name
from shoptrail.plans.export_checks import (
    find_duplicate_exports,
    describe_objects,
    infer_column_types,
    unpivot_typed_cells,
    validate_exports,
    with_inferred_types,
)
from shoptrail.queries.dates import SNAPSHOT_DATE
from shoptrail.session import run_concurrently
from shoptrail.sources.catalog import (
    ALL_SOURCES,
    FACT_SOURCES,
    IDENTIFIES,
    ORDERS,
    PAGES,
    TRACKS,
    Source,
)
from shoptrail.sources.csv_exports import (
    GENERIC_CSV_SOURCE,
    CsvExport,
    parse_csv_records,
    read_multiline_csv,
)
from shoptrail.sources.object_store import (
    in_folders,
    list_objects,
    read_archive,
    read_objects,
    relative_name,
    upload_files,
    write_objects,
)
from shoptrail.storage.files import Location
from shoptrail.storage.scratch import scratch_folder, scratch_scope

_ORDER_COLUMNS = (
    "order_id",
    "timestamp",
    "context_session_id",
    "user_id",
    "email",
    "anonymous_id",
    "order_value",
    "items_purchased",
)
_UPLOAD_COLUMNS = (
    "anonymous_id",
    "user_id",
    "email",
    "timestamp",
    "full_name",
    "country",
    "loyalty_tier",
)


def exports_to_user_stats(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run the daily job on the CSV exports and return the user snapshot it writes."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    with scratch_scope():
        root = _restore_exports(spark, data_dir, ALL_SOURCES)
        paths = {source: f"{root}/{source.export_folder}" for source in ALL_SOURCES}
        return load_exports(spark, paths, warehouse_dir, snapshot_date).user_stats


def land_identifies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the identify (sign-in) exports into the landing zone, keeping all values as strings."""
    landing_dir = scratch_folder(spark, "landing")
    with scratch_scope():
        root = _restore_exports(spark, data_dir, [IDENTIFIES])
        export = CsvExport(spark, f"{root}/{IDENTIFIES.export_folder}", IDENTIFIES)
        return land_export(export, landing_dir).select(*IDENTIFIES.text_columns)


def csv_read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order exports by header name, tagging each row with its source file."""
    return _read_export(spark, data_dir, ORDERS, _ORDER_COLUMNS)


def csv_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page view exports by header name, tagging each row with its source file."""
    return _read_export(spark, data_dir, PAGES, PAGES.required)


def csv_read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the track event exports by header name, tagging each row with its source file."""
    return _read_export(spark, data_dir, TRACKS, TRACKS.required)


def uploaded_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered records from manually uploaded identify files, allowing multiline fields."""
    uploads = in_folders(read_archive(spark, data_dir), ["uploads"], ".csv")
    return read_multiline_csv(uploads, _UPLOAD_COLUMNS)


def raw_files_upload(
    spark: SparkSession, data_dir: str, prefix: str = "test-data/"
) -> DataFrame:
    """Upload the raw files, then read back each stored object's size, digest and CSV shape."""
    store_dir = scratch_folder(spark, "store")
    with scratch_scope():
        source_dir = scratch_folder(spark, "raw")
        Location(spark, source_dir).make_folder()
        write_objects(read_archive(spark, data_dir), source_dir)
        upload_files(spark, source_dir, store_dir, prefix)
    return describe_objects(read_objects(spark, store_dir)).withColumnRenamed(
        "object_name", "stored_name"
    )


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four CSV sources with inferred column types and unpivot them to one row per cell."""
    root = _restore_exports(spark, data_dir, ALL_SOURCES)

    def read_typed_cells(folder: str) -> DataFrame:
        export = CsvExport(spark, f"{root}/{folder}", GENERIC_CSV_SOURCE)
        columns = export.column_names()
        typed_df = with_inferred_types(export.rows(columns, "object_name"))
        return unpivot_typed_cells(typed_df, columns).select(
            lit(folder).alias("source"), "*"
        )

    cells_by_source = run_concurrently(
        spark, read_typed_cells, [source.export_folder for source in ALL_SOURCES]
    )
    return union_by_name(*cells_by_source.values()).withColumn(
        "object_name", relative_name(spark, root, "object_name")
    )


def file_inventory(
    spark: SparkSession, data_dir: str, prefix: str = "pages"
) -> DataFrame:
    """List the objects whose names start with ``prefix``, with their sizes."""
    root = scratch_folder(spark, "store")
    write_objects(read_archive(spark, data_dir), root)
    return list_objects(spark, root, prefix)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported column's data type from its values."""
    return infer_column_types(
        parse_csv_records(_csv_objects(spark, data_dir, ALL_SOURCES))
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's header status and its rows with too few or too many fields."""
    return validate_exports(
        parse_csv_records(_csv_objects(spark, data_dir, FACT_SOURCES))
    )


def copied_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that duplicate an earlier file under a different name."""
    return find_duplicate_exports(_csv_objects(spark, data_dir, ALL_SOURCES))


def _csv_objects(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> DataFrame:
    return in_folders(
        read_archive(spark, data_dir),
        [source.export_folder for source in sources],
        ".csv",
    )


def _restore_exports(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> str:
    """Extract the sources' folders from the archive into a scratch store and return its root."""
    root = scratch_folder(spark, "store")
    folders = [source.export_folder for source in sources]
    for folder in folders:
        Location(spark, f"{root}/{folder}").make_folder()
    write_objects(in_folders(read_archive(spark, data_dir), folders), root)
    return root


def _read_export(
    spark: SparkSession, data_dir: str, source: Source, columns: Sequence[str]
) -> DataFrame:
    root = _restore_exports(spark, data_dir, [source])
    df = CsvExport(spark, f"{root}/{source.export_folder}", source).rows(
        columns, "object_name"
    )
    return df.withColumn("object_name", relative_name(spark, root, "object_name"))
