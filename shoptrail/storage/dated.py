"""Date-partitioned Parquet tables that support appends and per-partition rewrites.

Files are replaced only through Spark's partition overwrite. That is not atomic, so new rows are first
staged inside the table directory, and the next writer completes any interrupted rewrite. Each table
expects one writer at a time.
"""

import logging
from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)

from shoptrail.sources.object_store import list_objects
from shoptrail.storage.files import Location, ManagedFolder
from shoptrail.storage.scratch import scratch_scope
from shoptrail.storage.writers import append_rows, mark_owned, read_table, replace_dates

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# If staged rows have this column, they are written to one file per (date, file number) pair.
_FILE_NUMBER = "_file_number"


class DatePartitionedTable:
    """A Parquet table with the given ``schema``, partitioned by ``date_column``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.date_column = date_column

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read all rows, or only the partitions in ``dates``. A ``None`` entry selects the null partition."""
        df = read_table(self.spark, self.path, self.schema)
        partition_date = col(self.date_column)
        if dates is None:
            return df
        return df.where(
            partition_date.isin(list(filter(None, dates)))
            | (partition_date.isNull() & lit(None in dates))
        )

    def dates_of(self, rows: DataFrame) -> list[date | None]:
        """Return the distinct partition dates in ``rows``."""
        return [
            partition_date
            for (partition_date,) in rows.select(self.date_column).distinct().collect()
        ]

    def add_batch(self, rows: DataFrame, batch: int) -> None:
        """Append rows as new files, adding a ``batch`` column. Idempotent per batch ID."""
        start_marker, done_marker = (
            Location(self.spark, f"{self.path}/_batches/{batch}.{suffix}")
            for suffix in ("begun", "done")
        )
        if done_marker.exists():
            return
        self.finish_rewrites()
        if start_marker.exists():
            dates = self.dates_of(self.read().where(col("batch") == batch))
            self.rewrite(self.read(dates).where(col("batch") != batch), dates)
        mark_owned(self.spark, self.path)
        start_marker.make_folder()
        append_rows(rows.withColumn("batch", lit(batch)), self.path, self.date_column)
        done_marker.make_marker()

    def file_sizes(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) of each partition."""
        name = col("object_name")
        prefix = f"{self.date_column}="
        files_df = list_objects(self.spark, self.path, prefix).where(
            name.contains("/part-")
        )
        partition_date = (
            regexp_extract(name, "=([^/]*)", 1).try_cast("date").alias(self.date_column)
        )
        return files_df.groupBy(partition_date).agg(
            count("*").alias("files"), F.sum("size_bytes").alias("bytes")
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[date | None]:
        """Compact partitions that have more files than their size requires, and return their dates."""
        self.finish_rewrites()
        with scratch_scope():
            sizes_df = self.file_sizes().withColumn(
                "needed", ceil(col("bytes") / target_bytes)
            )
            fragmented_partitions = (
                sizes_df.where("files > needed")
                .select(col(self.date_column).alias("_day"), "needed")
                .toArrow()
            )
        dates = fragmented_partitions["_day"].to_pylist()
        df = self.read(dates)
        file_number = pmod(xxhash64(*df.columns), "needed").alias(_FILE_NUMBER)
        joined_df = df.join(
            self.spark.createDataFrame(fragmented_partitions),
            expr(f"{self.date_column} <=> _day"),
        )
        self.rewrite(joined_df.select(*df.columns, file_number), dates)
        return dates

    def rewrite(self, rows: DataFrame, dates: Collection[date | None]) -> None:
        """Overwrite the ``dates`` partitions; ``rows`` may be read from them. Call :meth:`finish_rewrites` first."""
        if not dates:
            return
        mark_owned(self.spark, self.path)
        staging_folder = ManagedFolder(self.spark, f"{self.path}/_staged", "rewrite")
        rows.write.parquet(f"{staging_folder.path}/rows")
        dates_table = pa.table({"day": pa.array(dates, pa.date32())})
        self.spark.createDataFrame(dates_table).coalesce(1).write.parquet(
            f"{staging_folder.path}/dates"
        )
        Location(self.spark, f"{staging_folder.path}/ready").make_marker()
        self._apply(staging_folder.path)
        staging_folder.remove()

    def finish_rewrites(self) -> None:
        """Complete any interrupted rewrite. Its staged data is left for the table's owner to delete."""
        for name in Location(self.spark, f"{self.path}/_staged").names():
            folder = f"{self.path}/_staged/{name}"
            if Location(self.spark, folder).names("{ready,applied}") == ["ready"]:
                self._apply(folder)
            logger.warning(
                "%s holds a copy of rows from a stopped run and should be deleted",
                folder,
            )

    def _apply(self, folder: str) -> None:
        staged_df = self.spark.read.parquet(f"{folder}/rows")
        dates = [
            partition_date
            for (partition_date,) in self.spark.read.parquet(
                f"{folder}/dates"
            ).collect()
        ]
        if _FILE_NUMBER in staged_df.columns:
            staged_df = staged_df.repartition(self.date_column, _FILE_NUMBER).drop(
                _FILE_NUMBER
            )
        else:
            staged_df = staged_df.hint("rebalance", self.date_column)
        replace_dates(staged_df, self.path, self.date_column, dates)
        Location(self.spark, f"{folder}/applied").make_marker()
