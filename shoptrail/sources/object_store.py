"""List, read and write whole objects in parallel on the executors."""

import shutil
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from shoptrail.session import core_count
from shoptrail.sources.listing import list_files, escape_glob
from shoptrail.storage.files import Location


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the ``object_name``, ``size_bytes`` and ``modified_at`` of the files under ``root``.

    Names are relative to the root and must start with the literal ``prefix``; directories that cannot
    match are pruned. A missing root returns no rows.
    """
    files_df = list_files(
        spark, [escape_glob(f"{root}/{prefix}") + "*"], must_exist=False
    )
    return files_df.select(
        relative_name(spark, root, "file").alias("object_name"),
        "size_bytes",
        "modified_at",
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the object store archive next to the message tables. Its schema matches :func:`read_objects`.

    Rows are small on disk but expensive to parse, so an archive with fewer partitions than cores is
    repartitioned. A larger one is not shuffled.
    """
    archive_df = spark.read.parquet(f"{folder}/export_files.parquet")
    num_cores = core_count(spark)
    return (
        archive_df
        if archive_df.rdd.getNumPartitions() >= num_cores
        else archive_df.repartition(num_cores, "object_name")
    )


def read_objects(
    spark: SparkSession, root: str, prefix: str = "", exact: bool = False
) -> DataFrame:
    """Read the ``object_name``, ``updated_at`` and ``content`` of each matching file, including empty ones.

    With ``exact``, the prefix must match the full name. The content is the raw bytes cast to a string. Each
    object is loaded as a single value, so this suits documents rather than multi-gigabyte files.
    """
    filesystem, base_path = Location(spark, root).for_tasks()

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, name in enumerate(batch["object_name"].to_pylist()):
                with filesystem.open_input_file(
                    f"{base_path}/{name}".lstrip("/")
                ) as file:
                    yield batch.slice(row_index, 1).append_column(
                        "content", [file.read()]
                    )

    listing_df = list_objects(spark, root, prefix).selectExpr(
        "object_name", "modified_at AS updated_at"
    )
    matched_df = listing_df.where(col("object_name") == prefix) if exact else listing_df
    repartitioned_df = matched_df.repartition(core_count(spark), "object_name")
    objects_df = repartitioned_df.mapInArrow(
        download, "object_name string, updated_at timestamp, content binary"
    )
    return objects_df.withColumn("content", col("content").cast("string"))


def write_objects(objects_df: DataFrame, root: str) -> int:
    """Write each row's ``content`` as a UTF-8 file at ``root/object_name`` and return the file count.

    Writes are idempotent across task retries. Names that would escape the root are rejected.
    """
    return _write_object_files(
        objects_df.select("object_name", "content"),
        root,
        lambda text, file: file.write(text.as_buffer()),
    )


def upload_files(spark: SparkSession, source: str, root: str, prefix: str = "") -> int:
    """Copy a file, or all files under a directory, to ``root`` byte for byte and return the file count.

    Each object name is ``prefix`` followed by the file's relative path. Existing objects with the same
    name are overwritten; all others are left unchanged. A missing source raises an error.
    """
    source_fs, source_path = Location(spark, source).for_tasks()
    files_df = list_files(spark, [escape_glob(source)])
    name = when(col("file") == source_path, source_path.rpartition("/")[2]).otherwise(
        relative_name(spark, source, "file")
    )
    uploads_df = files_df.select(concat(lit(prefix), name).alias("object_name"), "file")

    target_fs, target_path = Location(spark, root).for_tasks()
    is_same_path = concat(lit(f"{target_path}/"), "object_name") == col("file")
    if target_fs.equals(source_fs) and not uploads_df.where(is_same_path).isEmpty():
        raise ValueError(f"{source} would be copied onto itself")

    def copy_file(path: pa.Scalar, target: pa.NativeFile) -> None:
        with source_fs.open_input_stream(path.as_py(), compression=None) as file:
            shutil.copyfileobj(file, target, 1 << 20)

    Location(spark, root).make_folder()
    return _write_object_files(
        uploads_df.repartition(core_count(spark), "file"), root, copy_file
    )


def relative_name(spark: SparkSession, root: str, file_path: Column | str) -> Column:
    """Convert a file's path within its file system to an object name relative to ``root``."""
    _, base_path = Location(spark, root).for_tasks()
    return substr(file_path, lit(len(f"{base_path}/".lstrip("/")) + 1))


def uri_path(file_uri: Column) -> Column:
    """Extract the decoded path of a file URI, without the scheme, host or leading slash.

    This is evaluated for every line of a file, so it avoids regular expressions.
    """
    host_prefix, scheme_prefix = (
        substring_index(file_uri, "/", slash_count) for slash_count in (3, 1)
    )
    encoded_path = substr(
        file_uri,
        length(when(file_uri.contains("://"), host_prefix).otherwise(scheme_prefix))
        + 2,
    )
    return when(
        file_uri.contains("%"), url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    ).otherwise(encoded_path)


def in_folders(
    objects_df: DataFrame, folders: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Keep objects at any depth under the top-level ``folders`` whose names end with ``suffix``."""
    name = col("object_name")
    in_any_folder = reduce(or_, (name.startswith(f"{folder}/") for folder in folders))
    return objects_df.where(in_any_folder & name.endswith(suffix))


def _write_object_files(
    objects_df: DataFrame,
    root: str,
    write_content: Callable[[pa.Scalar, pa.NativeFile], object],
) -> int:
    """Create one file per ``object_name``, populated by ``write_content`` from the row's second column."""
    filesystem, base_path = Location(objects_df.sparkSession, root).for_tasks()

    def upload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch["object_name"].to_pylist(), batch.column(1)):
                if {"", ".", ".."} & set(name.split("/")):
                    raise ValueError(f"Not a plain relative object name: {name!r}")
                path = f"{base_path}/{name}".lstrip("/")
                filesystem.create_dir(path.rpartition("/")[0])
                with filesystem.open_output_stream(path, compression=None) as file:
                    write_content(value, file)
            yield pa.record_batch({"written": [len(batch)]})

    return (
        objects_df.mapInArrow(upload, "written bigint").agg(F.sum("written")).first()[0]
        or 0
    )
