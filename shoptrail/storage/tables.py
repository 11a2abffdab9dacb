"""Parquet tables with exactly-once batch writes.

Each batch is written to a new, numbered directory and then committed with an empty marker file.
An interrupted job therefore leaves the previous version readable, and a batch that is already
committed is skipped. Each table expects one writer at a time.

Every 8th directory also compacts the rows of the previous 7, every 64th those of the previous 63,
and so on. After ``n`` batches a row has been written at most ``1 + log8(n)`` times, and readers
open at most 7 directories per compaction tier.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, col, lit, max_by, struct
from pyspark.sql.types import StructType

from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.storage.files import Location
from shoptrail.storage.key_ranges import paths_for_keys, write_in_key_ranges

DELETED = "_deleted"
_VERSION = "_version"

# Part of the storage format: tables written with one value cannot be read with another.
_FOLDERS_PER_MERGE = 8


class BatchTable:
    """An append-only table of numbered batches.

    Files are clustered by the ``found_by`` columns, so that a lookup opens only a few of them.
    """

    def __init__(self, spark: SparkSession, path: str, found_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.found_by = list(found_by)
        self._schema: StructType | None = None
        self._known_version = 0

    def has(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return (
            self._batch_of(self.version()) == f"batch-{batch}"
            or self._receipt(f"batch-{batch}").exists()
        )

    def version(self) -> int:
        """Return the number of committed batches, using exponential search to avoid listing all markers."""
        step = 1
        while step:
            if self._batch_of(self._known_version + step):
                self._known_version, step = self._known_version + step, 2 * step
            else:
                step //= 2
        return self._known_version

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write and commit a batch, unless it is already committed."""
        if self.has(batch):
            return
        version = self.version() + 1
        rows = rows.withColumn(_VERSION, lit(version))
        if versions_to_compact := _live_folders(version - 1) - _live_folders(version):
            rows = self._newest(self._scan(versions_to_compact).unionByName(rows))
        write_in_key_ranges(rows, self._folder(version), self.found_by)
        if previous_batch := self._batch_of(version - 1):
            self._receipt(previous_batch).make_folder()
        Location(
            self.spark, f"{self.path}/commits/{version}/batch-{batch}"
        ).make_marker()
        self._schema = rows.schema

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        live_versions = _live_folders(self.version())
        if not live_versions:
            raise FileNotFoundError(f"No batch has been stored in {self.path}")
        return _drop_tombstones(self._whole(live_versions))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame | None:
        """Read the current rows that match a row of ``lookup_df`` on the ``found_by`` columns.

        Other rows are filtered out before deduplication, so if a row matches, its later versions must
        match too. Return ``None`` if no file can contain a matching row.
        """
        keys_df = lookup_df.select(*self.found_by).distinct()
        live_versions = sorted(_live_folders(self.version()))
        paths = paths_for_keys(list(map(self._folder, live_versions)), keys_df)
        if not paths:
            return None
        matched_df = lookup_join(self._open(paths), keys_df, self.found_by, "left_semi")
        return _drop_tombstones(
            self._newest(matched_df) if len(live_versions) > 1 else matched_df
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories that new reads no longer use and that the table's owner may expire."""
        current_version = self.version()
        live_versions = _live_folders(current_version)
        return [
            self._folder(version)
            for version in range(1, current_version)
            if version not in live_versions
        ]

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        """Return the rows that no later batch has superseded."""
        return versioned_df

    def _whole(self, versions: set[int]) -> DataFrame:
        """Read all rows in the directories for ``versions``, with the same semantics as :meth:`_newest`."""
        return self._scan(versions)

    def _batch_of(self, version: int) -> str | None:
        return Location(self.spark, f"{self.path}/commits/{version}").any_name(
            "batch-*"
        )

    def _receipt(self, batch_name: str) -> Location:
        """Return the marker used to look up a batch by ID. It is created before the next batch is committed."""
        return Location(self.spark, f"{self.path}/receipts/{batch_name}")

    def _folder(self, version: int) -> str:
        return f"{self.path}/data/{version:010d}"

    def _scan(self, versions: set[int]) -> DataFrame:
        return self._open(list(map(self._folder, sorted(versions))))

    def _open(self, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*paths)


class KeyedTable(BatchTable):
    """A table with one row per key, where each batch is applied as an upsert."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, found_by or keys)
        self.keys = list(keys)

    def write(self, rows: DataFrame, batch: int) -> None:
        """Upsert one row per key. A row with ``_deleted`` set to true is a tombstone that deletes the key."""
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        super().write(rows, batch)

    def merge(
        self,
        rows: DataFrame,
        batch: int,
        reduce_by_key: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch with the existing rows for its keys, which must not be null.

        ``reduce_by_key`` reduces any number of rows to one per key, preserving their columns.
        """
        if self.has(batch):
            return
        existing_df = self.read_matching(rows)
        if existing_df is not None:
            rows = union_by_name(existing_df, rows)
        self.write(reduce_by_key(rows), batch)

    def rewrite(self, old_df: DataFrame | None, new_df: DataFrame, batch: int) -> None:
        """Replace the existing rows in ``old_df`` with ``new_df``, writing only the changes."""
        if old_df is None:
            self.write(new_df, batch)
            return
        row_struct = struct(*new_df.columns)
        combined_df = union_by_name(
            old_df.select(*self.keys, row_struct.alias("old")),
            new_df.select(*self.keys, row_struct.alias("new")),
        )
        changes_df = (
            combined_df.groupBy(*self.keys)
            .agg(
                any_value("old", True).alias("old"), any_value("new", True).alias("new")
            )
            .where("old IS DISTINCT FROM new")
            .selectExpr("ifnull(new, old) AS row", f"new IS NULL AS {DELETED}")
        )
        self.write(changes_df.select("row.*", DELETED), batch)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        value_columns = [name for name in versioned_df.columns if name not in self.keys]
        latest_df = versioned_df.groupBy(*self.keys).agg(
            max_by(struct(*value_columns), _VERSION).alias("row")
        )
        return latest_df.select(*self.keys, "row.*").select(*versioned_df.columns)

    def _whole(self, versions: set[int]) -> DataFrame:
        """Apply later changes to the oldest directory, which holds most rows and is not shuffled if changes are few."""
        base_df = self._scan({min(versions)})
        later_versions = versions - {min(versions)}
        if not later_versions:
            return base_df
        changes_df = self._scan(later_versions)
        key = struct(*self.keys)
        unchanged_df = base_df.join(
            changes_df.select(key.alias("_key")), key == col("_key"), "left_anti"
        )
        return unchanged_df.unionByName(self._newest(changes_df))


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    active_df = rows.where(f"NOT {DELETED}") if DELETED in rows.columns else rows
    return active_df.drop(_VERSION, DELETED)


def _live_folders(version: int) -> set[int]:
    """Return the version numbers of the directories that together hold the first ``version`` batches."""
    live_versions = set()
    tier_size = 1
    while version:
        while version % (tier_size * _FOLDERS_PER_MERGE) == 0:
            tier_size *= _FOLDERS_PER_MERGE
        live_versions.add(version)
        version -= tier_size
    return live_versions
