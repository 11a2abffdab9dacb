"""Distributed file listing that handles any file name and directory trees of any depth or width.

Spark's file sources are unsuitable here: they collect the listing on the driver, and skip empty
files and names that begin with ``_`` or ``.``.
"""

import fnmatch
import glob
import itertools
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.session import core_count
from shoptrail.storage.files import Location
from shoptrail.storage.scratch import materialize

# A task lists about this many directories beyond its input and defers the rest to the next pass.
_FOLDERS_PER_TASK = 500
_ENTRIES_PER_BATCH = 10_000

# ``wanted`` holds the patterns for the remaining path segments. An entry is pending while it is non-null.
_ENTRY_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "root": pa.string(),
        "file": pa.string(),
        "wanted": pa.list_(pa.string()),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
    }
)


def list_files(
    spark: SparkSession, paths: Sequence[str], must_exist: bool = True
) -> DataFrame:
    """List the ``file``, ``size_bytes`` and ``modified_at`` of all files matched by ``paths``.

    Each path is a file, a directory or a Spark-style glob, and all must be on the same file system.
    ``file`` is the path within that file system, and ``root`` is the file or directory that matched.
    Files are deduplicated across paths. With ``must_exist``, a path that matches nothing raises an error.
    """
    root_entries = []
    for path in paths:
        for static_prefix, segment_patterns in map(
            _split_pattern, _expand_braces(path)
        ):
            filesystem, base_path = Location(spark, static_prefix).for_tasks()
            root_entries.append(
                {
                    "origin": path,
                    "root": base_path,
                    "file": base_path,
                    "wanted": segment_patterns,
                }
            )

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _walk(filesystem, batch.to_pylist())
            while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    pending_df = spark.createDataFrame(
        pa.Table.from_pylist(root_entries, _ENTRY_SCHEMA)
    )
    pass_dfs = []
    matched_paths = set()
    while True:
        pass_dfs.append(
            materialize(
                pending_df.mapInArrow(list_partition, from_arrow_schema(_ENTRY_SCHEMA)),
                "listing",
            )
        )
        pending_count, origins = (
            pass_dfs[-1]
            .selectExpr("count(wanted)", "collect_set(nvl2(wanted, NULL, origin))")
            .first()
        )
        matched_paths.update(origins)
        if not pending_count:
            break
        pending_df = (
            pass_dfs[-1]
            .where("wanted IS NOT NULL")
            .repartition(min(pending_count, core_count(spark)))
        )

    if must_exist and (missing := sorted(set(paths) - matched_paths)):
        raise AnalysisException(
            f"[PATH_NOT_FOUND] Path does not exist: {', '.join(missing)}"
        )
    files_df = reduce(DataFrame.union, pass_dfs).where("size_bytes IS NOT NULL")
    files_df = files_df.select(
        "root",
        "file",
        "size_bytes",
        timestamp_micros("modified_micros").alias("modified_at"),
    )
    if len(root_entries) == 1:
        return files_df
    return files_df.groupBy("file", "size_bytes", "modified_at").agg(
        F.min("root").alias("root")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _walk(filesystem: arrow_fs.FileSystem, entries: list[dict]) -> Iterator[dict]:
    """Yield the matches at and below ``entries`` breadth-first, followed by any unvisited directories."""
    queue = deque(entries)
    for index in range(len(entries) + _FOLDERS_PER_TASK):
        if not queue:
            break
        entry = queue.popleft()
        if (
            index < len(entries)
            and (info := filesystem.get_file_info(entry["file"])).type
            != arrow_fs.FileType.Directory
        ):
            if info.is_file and not entry["wanted"]:
                yield _make_file_entry(entry, info)
            continue
        if not entry["wanted"]:
            yield entry | {"wanted": None}
        pattern, *remaining_patterns = entry["wanted"] or ["*"]
        for info in filesystem.get_file_info(
            arrow_fs.FileSelector(entry["file"], allow_not_found=True)
        ):
            if fnmatch.fnmatchcase(info.base_name, pattern):
                root = info.path if entry["wanted"] else entry["root"]
                child = entry | {
                    "root": root,
                    "file": info.path,
                    "wanted": remaining_patterns,
                }
                if not info.is_file:
                    queue.append(child)
                elif not remaining_patterns:
                    yield _make_file_entry(child, info)
    yield from queue


def _make_file_entry(entry: dict, info: arrow_fs.FileInfo) -> dict:
    return entry | {
        "wanted": None,
        "size_bytes": info.size,
        "modified_micros": info.mtime_ns // 1_000,
    }


def _expand_braces(pattern: str) -> list[str]:
    """Expand each ``{a,b}`` group into one pattern per alternative."""
    match = re.search(r"(?<!\\)\{([^{}]*)\}", pattern)
    if not match:
        return [pattern]
    variants = (
        pattern[: match.start()] + choice + pattern[match.end() :]
        for choice in match[1].split(",")
    )
    return [expanded for variant in variants for expanded in _expand_braces(variant)]


def _split_pattern(pattern: str) -> tuple[str, list[str]]:
    """Split a glob into the path before its first wildcard and an ``fnmatch`` pattern per remaining segment."""
    segments = pattern.split("/")
    static_segments = list(
        itertools.takewhile(
            lambda segment: not glob.has_magic(re.sub(r"\\.", "", segment)), segments
        )
    )
    segment_patterns = (
        re.sub(
            r"\\(.)|\[\^",
            lambda match: glob.escape(match[1]) if match[1] else "[!",
            segment,
        )
        for segment in segments[len(static_segments) :]
    )
    return re.sub(
        r"\\(.)", r"\1", "".join(f"{segment}/" for segment in static_segments) or "."
    ), list(filter(None, segment_patterns))
