"""Read text in Python tasks: the header of every file, and the lines of files that Spark cannot open."""

import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.session import core_count

# Paths that Spark may list but must not read: Hadoop parses a name with a colon as a URI, and
# partition-style or summary file names with a leading underscore are not consistently hidden.
VISIBLE_SPECIAL_NAME_PATTERN = r":|(^|/)_([^/]*=|metadata|common_metadata)"

_SPLIT_BYTES = 64 << 20
_LINES_PER_BATCH = 10_000


def is_spark_readable() -> Column:
    """Check whether Spark reads ``file`` when loading ``root``, since it treats some names as hidden."""
    path_from_root = expr(
        "substr(file, length(root) - length(substring_index(root, '/', -1)) + 1)"
    )
    return ~path_from_root.rlike(r"(^|/)[_.]|\._COPYING_(/|\z)") & ~col("file").rlike(
        VISIBLE_SPECIAL_NAME_PATTERN
    )


def with_first_lines(files_df: DataFrame, filesystem: arrow_fs.FileSystem) -> DataFrame:
    """Add each file's first non-blank line, if any, as ``first_line`` and the next byte offset as ``body_start``."""

    def read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_sizes = zip(batch["file"].to_pylist(), batch["size_bytes"].to_pylist())
            lines, offsets = zip(
                *(
                    next(_lines(filesystem, file, 0, size), (None, size))
                    for file, size in file_sizes
                )
            )
            batch_with_lines = batch.append_column(
                "first_line", pa.array(lines, pa.string())
            )
            yield batch_with_lines.append_column(
                "body_start", pa.array(offsets, pa.int64())
            )

    template_df = files_df.selectExpr(
        "*", "string(NULL) AS first_line", "bigint(NULL) AS body_start"
    )
    return files_df.repartition(core_count(files_df.sparkSession), "file").mapInArrow(
        read_first_lines, template_df.schema
    )


def read_body_lines(files_df: DataFrame, filesystem: arrow_fs.FileSystem) -> DataFrame:
    """Read each ``file`` from ``body_start``, returning one row per non-blank ``line``. Large files are split."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            lines = _lines(filesystem, **split)
            while chunk := [
                line for line, _ in itertools.islice(lines, _LINES_PER_BATCH)
            ]:
                yield pa.record_batch(
                    {"file": [split["file"]] * len(chunk), "line": chunk}
                )

    offsets_df = files_df.selectExpr(
        "file", f"explode(sequence(body_start, size_bytes, {_SPLIT_BYTES}L)) AS start"
    )
    splits_df = offsets_df.withColumn("end", col("start") + _SPLIT_BYTES)
    return splits_df.repartition(core_count(files_df.sparkSession)).mapInArrow(
        read_splits, "file string, line string"
    )


def _lines(
    filesystem: arrow_fs.FileSystem, file: str, start: int, end: int
) -> Iterator[tuple[str, int]]:
    """Yield each non-blank line that starts in the byte range ``[start, end)``, with the offset after it."""
    with io.BufferedReader(
        filesystem.open_input_file(file), min(end - start + 1, 1 << 18)
    ) as stream:
        offset = stream.seek(start - 1) + len(stream.readline()) if start else 0
        while offset < end and (raw_line := stream.readline()):
            line = raw_line.decode(
                "utf-8" if offset else "utf-8-sig", "replace"
            ).rstrip("\r\n")
            offset += len(raw_line)
            if line.strip(" \t"):
                yield line, offset
