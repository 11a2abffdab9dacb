"""Range-partitioned Parquet directories with a min/max key index, so that lookups can skip most files."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json

from shoptrail.storage.files import Location
from shoptrail.storage.scratch import cached

ROWS_PER_FILE_SETTING = "spark.shoptrail.rowsPerFile"
_DEFAULT_ROWS_PER_FILE = 1_000_000

_KEY_RANGE_INDEX = "_key_ranges"


def write_in_key_ranges(df: DataFrame, folder: str, key_columns: Sequence[str]) -> None:
    """Write rows clustered by ``key_columns``, and index each file's key range if there are multiple files."""
    if not key_columns:
        df.write.mode("overwrite").parquet(folder)
        return
    spark = df.sparkSession
    key = _sort_key(key_columns)
    rows_per_file = int(
        spark.conf.get(ROWS_PER_FILE_SETTING, str(_DEFAULT_ROWS_PER_FILE))
    )
    with cached(df):
        num_files = math.ceil(df.count() / rows_per_file)
        clustered_df = (
            df.repartitionByRange(num_files, key) if num_files > 1 else df.coalesce(1)
        )
        clustered_df.write.mode("overwrite").parquet(folder)
    if num_files > 1:
        grouped_by_file = spark.read.parquet(folder).groupBy(
            col("_metadata.file_name").alias("name")
        )
        grouped_by_file.agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        ).write.parquet(f"{folder}/{_KEY_RANGE_INDEX}/files")


def paths_for_keys(folders: Sequence[str], keys_df: DataFrame) -> list[str]:
    """Return the files whose key range contains any key in ``keys_df``, plus all unindexed directories.

    The index is collected to the driver, but at one row per file it is smaller than Spark's own file listing.
    """
    spark = keys_df.sparkSession
    unindexed_folders = [
        folder
        for folder in folders
        if not Location(spark, f"{folder}/{_KEY_RANGE_INDEX}").exists()
    ]
    key_ranges = [
        (f"{folder}/{name}", bytes(low), bytes(high))
        for folder in folders
        if folder not in unindexed_folders
        for name, low, high in spark.read.parquet(
            f"{folder}/{_KEY_RANGE_INDEX}/files"
        ).collect()
    ]
    if not key_ranges:
        return unindexed_folders

    def find_matching_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_keys = batch["key"].sort().to_pylist()
            paths = [
                path
                for path, low, high in key_ranges
                if bisect_left(sorted_keys, low) < bisect_right(sorted_keys, high)
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    paths_df = keys_df.select(_sort_key(keys_df.columns).alias("key")).mapInArrow(
        find_matching_files, "path string"
    )
    return unindexed_folders + sorted(row.path for row in paths_df.distinct().collect())


def _sort_key(columns: Sequence[str]) -> Column:
    """Encode columns of any type as a locality-preserving binary key that Spark and Python sort identically."""
    return to_json(struct(*columns), {"timeZone": "UTC"}).cast("binary")
