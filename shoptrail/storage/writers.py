"""Idempotent Parquet and CSV writers.

Each output directory gets an ownership marker file, and only empty or marked directories are written
to. This prevents a mistyped path from overwriting the exports or a whole warehouse, regardless of name.
"""

import posixpath
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.session import run_concurrently, default_settings, small_file_settings
from shoptrail.storage.files import Location, ManagedFolder

# Spark's CSV defaults trim values, escape with backslashes and drop microseconds.
_LOSSLESS_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Each date partition needs its own file regardless of row count, so even small writes benefit from many tasks.
_SMALL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

OWNER_MARKER = "_SHOPTRAIL"

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_table(frame: DataFrame, path: str, date_column: str | None = None) -> None:
    """Overwrite a whole Parquet table, partitioned by ``date_column`` if given."""
    with _guard_overwrite(frame.sparkSession, path):
        if date_column is None:
            _write(frame, path, None, "static")
        else:
            _write(_rebalance_by_date(frame, date_column), path, date_column, "static")


def write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table without a shuffle, then read it back."""
    replace_table(frame, path)
    return read_table(frame.sparkSession, path, frame.schema)


def write_and_reload_all(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Run :func:`write_and_reload` concurrently, writing each table under its name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, lambda name: write_and_reload(tables[name], f"{folder}/{name}"), tables
    )


def replace_dates(
    frame: DataFrame, path: str, date_column: str, dates: Iterable[date | None]
) -> None:
    """Overwrite the partitions for ``dates`` with ``frame``, leaving other partitions unchanged."""
    spark = frame.sparkSession
    mark_owned(spark, path)
    partition_paths = [
        f"{path}/{date_column}={day or _NULL_PARTITION}" for day in dates
    ]
    old_files = {
        folder: Location(spark, folder).any_name("part-*") for folder in partition_paths
    }
    _write(frame, path, date_column, "dynamic")

    # Dynamic partition overwrite skips dates with no new rows, so clear their stale rows explicitly.
    for folder, old_file in old_files.items():
        if old_file and Location(spark, f"{folder}/{old_file}").exists():
            _write(frame.drop(date_column).limit(0), folder, None, "static")


def append_rows(frame: DataFrame, path: str, date_column: str) -> None:
    """Append rows to a date-partitioned table as new files, without reading or rewriting existing rows."""
    mark_owned(frame.sparkSession, path)
    _write(_rebalance_by_date(frame, date_column), path, date_column, overwrite=None)


def mark_owned(spark: SparkSession, path: str) -> None:
    """Mark a directory as owned by this library; raise ``FileExistsError`` if it holds unmanaged data."""
    _check_ownership(spark, path)
    if not (marker := Location(spark, f"{path}/{OWNER_MARKER}")).exists():
        marker.make_marker()


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with its columns in schema order, even if it has no files."""
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with small_file_settings(spark):
        table = spark.read.schema(expected_schema).parquet(path)
    return (
        table
        if table.columns == expected_schema.names
        else table.select(*expected_schema.names)
    )


def export_csv(frame: DataFrame, path: str) -> None:
    """Overwrite a directory with lossless UTF-8 CSV files, each with a header."""
    with _guard_overwrite(frame.sparkSession, path):
        frame.write.mode("overwrite").options(**_LOSSLESS_CSV).csv(path)


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`export_csv`, failing on malformed records or a schema mismatch."""
    reader = spark.read.schema(schema).options(**_LOSSLESS_CSV)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def _rebalance_by_date(frame: DataFrame, date_column: str) -> DataFrame:
    """Rebalance by date to reduce the file count. Unlike a repartition, this splits skewed partitions."""
    return frame.hint("rebalance", date_column)


def _write(
    frame: DataFrame, path: str, date_column: str | None, overwrite: str | None
) -> None:
    writer = frame.write.mode("overwrite" if overwrite else "append")
    with default_settings(
        frame.sparkSession, _SMALL_WRITE_SETTINGS if date_column else {}
    ):
        writer.option("partitionOverwriteMode", overwrite or "static").parquet(
            path, partitionBy=date_column
        )


@contextmanager
def _guard_overwrite(spark: SparkSession, path: str) -> Iterator[None]:
    """Guard an overwrite that clears the target directory, including its ownership marker.

    An in-progress marker next to the directory records ownership during the write, so an interrupted
    write can be retried. The next successful write marks stale markers from failed runs as resolved.
    """
    _check_ownership(spark, path)
    write_marker = ManagedFolder(spark, *_write_marker_location(path))
    write_marker.make_folder()
    yield
    Location(spark, f"{path}/{OWNER_MARKER}").make_marker()
    write_marker.remove()
    for stale_marker in _list_write_markers(spark, path):
        Location(spark, f"{stale_marker}/settled").make_marker()


def _check_ownership(spark: SparkSession, path: str) -> None:
    has_marker = Location(spark, f"{path}/{OWNER_MARKER}").exists()
    if (
        not has_marker
        and Location(spark, path).count()
        and not _list_write_markers(spark, path)
    ):
        raise FileExistsError(
            f"{path} is not empty and has no {OWNER_MARKER} file, so it is left alone"
        )


def _write_marker_location(path: str) -> tuple[str, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return parent or ".", f"_writing-{zlib.crc32(name.encode()):08x}"


def _list_write_markers(spark: SparkSession, path: str) -> list[str]:
    parent, prefix = _write_marker_location(path)
    markers = (
        f"{parent}/{name}" for name in Location(spark, parent).names(f"{prefix}-*")
    )
    return [marker for marker in markers if not Location(spark, marker).count()]
