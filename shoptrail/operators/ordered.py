"""Skew-tolerant running aggregates over ordered rows.

A window function sends all rows of a key to one task. :func:`with_running_aggregates` does that
only for keys with a low row count. Hot keys are range-partitioned and sorted, each partition is
scanned independently, and a one-row summary of each carries its state into later partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import ensure_materialized, materialize

HOT_KEY_ROWS_SETTING = "spark.shoptrail.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate of ``value``, including or excluding the current row."""

    value: Column
    include_current: bool = True

    @abstractmethod
    def accumulate(self, value: Column) -> Column:
        """Return the window aggregate, used for both rows and partition summaries."""

    @abstractmethod
    def summarize(self) -> Column:
        """Return the aggregate that computes the state a partition carries forward."""

    @abstractmethod
    def resume(self, prefix: Column, local: Column) -> Column:
        """Merge the state from preceding partitions with the partition-local running value."""


class RunningSum(RunningAggregate):
    """The running sum of ``value``, or 0 if there are no values."""

    def accumulate(self, value: Column) -> Column:
        return F.sum(value)

    def summarize(self) -> Column:
        return F.sum(self.value)

    def resume(self, prefix: Column, local: Column) -> Column:
        return coalesce(prefix, lit(0)) + coalesce(local, lit(0))


class LastValue(RunningAggregate):
    """The last non-null ``value``."""

    def accumulate(self, value: Column) -> Column:
        return last(value, ignorenulls=True)

    def summarize(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col("_position")))

    def resume(self, prefix: Column, local: Column) -> Column:
        return coalesce(local, prefix)


def row_number() -> RunningAggregate:
    """Return an aggregate for the 1-based, 64-bit row number within each key."""
    return RunningSum(lit(1))


def previous(*columns: str) -> RunningAggregate:
    """Return an aggregate for the preceding row's ``columns`` as a struct, null on a key's first row."""
    return LastValue(struct(*columns), include_current=False)


def with_running_aggregates(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed per ``key`` (or globally) in ``order_by`` order.

    Ties are ordered arbitrarily. This eagerly runs Spark jobs and materializes ``df`` so that it is
    computed only once, so pass only the columns that are needed.
    """
    df = ensure_materialized(df, "scanned")
    if key is None:
        single_key_df = df.withColumn("_whole", lit(0))
        return _scan_by_range_partition(
            single_key_df, "_whole", order_by, aggregates
        ).drop("_whole")

    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    key_counts = df.groupBy(col(key).alias("_hot_key")).count()
    hot_keys = materialize(
        key_counts.where(col("count") > threshold).select("_hot_key"), "hot-keys"
    )
    if hot_keys.isEmpty():
        return _scan_by_key(df, key, order_by, aggregates)
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    unskewed = _scan_by_key(
        df.join(hot_keys, is_hot, "left_anti"), key, order_by, aggregates
    )
    return unskewed.unionByName(
        _scan_by_range_partition(
            df.join(hot_keys, is_hot, "left_semi"), key, order_by, aggregates
        )
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into even range partitions, adding ``_slice`` and ``_position``, which increase with ``order_by``.

    The input partition ID breaks ties, so even identical rows spread across many partitions.
    Range boundaries are resampled in every job: use the result once, or materialize it.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
        .drop("_origin")
    )


def _scan_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumns(
        {
            name: spec.resume(lit(None), _local_window_aggregate(spec, key_window))
            for name, spec in aggregates.items()
        }
    )


def _scan_by_range_partition(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    partitioned = materialize(range_partition_and_sort(df, [key, *order_by]), "slices")
    partitioned = partitioned.withColumn("_piece", struct(key, "_slice"))

    prefix_window = (
        Window.partitionBy(f"_piece.{key}")
        .orderBy("_piece._slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = partitioned.groupBy("_piece").agg(
        *(spec.summarize().alias(name) for name, spec in aggregates.items())
    )
    state = [
        spec.accumulate(col(name)).over(prefix_window).alias(name)
        for name, spec in aggregates.items()
    ]
    # Range partitions share a key only at their boundaries: at most one row per partition plus one per key.
    prefixes = materialize(
        summaries.select("_piece", struct(*state).alias("_carried")), "carried"
    )

    local_window = Window.partitionBy("_slice", key).orderBy("_position")
    result_columns = {
        name: spec.resume(
            col(f"_carried.{name}"), _local_window_aggregate(spec, local_window)
        )
        for name, spec in aggregates.items()
    }
    scanned = lookup_join(partitioned, prefixes, ["_piece"], "inner").withColumns(
        result_columns
    )
    return scanned.drop("_piece", "_slice", "_position", "_carried")


def _local_window_aggregate(spec: RunningAggregate, window: WindowSpec) -> Column:
    frame_end = Window.currentRow if spec.include_current else -1
    return spec.accumulate(spec.value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
