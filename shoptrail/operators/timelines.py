"""Window functions over pre-aggregated timelines, whose size is bounded by time range, not event volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    lit,
    pmod,
    when,
)

from shoptrail.functions.times import seconds_between


def trailing_sums(
    timeline: DataFrame, key: str, span: int, **values: Column
) -> DataFrame:
    """Add per-key rolling sums of ``values`` from ``span`` seconds earlier to the current row, inclusive.

    ``timeline`` has one row per key and ``second``.
    """
    return _sliding_sums(timeline, key, col("second"), span, values)


def leading_sums(
    timeline: DataFrame, key: str, span: int, **values: Column
) -> DataFrame:
    """Like :func:`trailing_sums`, but from the current row to ``span`` seconds later."""
    return _sliding_sums(timeline, key, -col("second"), span, values)


def assign_run_ids(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Add a ``run`` ID shared by a key's consecutive intervals with gaps of at most ``max_gap`` seconds.

    ``intervals`` has ``start_time`` and ``end_time``. Events in the same ``max_gap``-second bucket
    always share a run, so callers pre-aggregate them to one interval per bucket.
    """
    key_window = Window.partitionBy(key).orderBy("start_time", "end_time")
    previous_max_end = F.max("end_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_breaks", seconds_between(previous_max_end, "start_time") > max_gap
        )
        .withColumn("run", count_if("_breaks").over(key_window))
        .drop("_breaks")
    )


def _sliding_sums(
    timeline: DataFrame,
    key: str,
    time_col: Column,
    span: int,
    values: dict[str, Column],
) -> DataFrame:
    """Sum over ``[time_col - span, time_col]`` using blocks that are exactly one window long.

    Each window is a prefix of its own block plus a suffix of the previous block, whose rows are
    replicated into it. Both are running sums, so the cost does not depend on ``span``. Nothing
    is subtracted, so a NaN or a huge value affects only the windows that contain it.
    """
    block_size = span + 1
    replicated = timeline.withColumn("_echo", expr("explode(array(0, 1))")).withColumns(
        {
            "_block": floor(time_col / block_size) + col("_echo"),
            "_offset": pmod(time_col, lit(block_size)),
        }
    )
    block_window = Window.partitionBy(key, "_block")
    prefix_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_original = col("_echo") == 0

    def window_sum(value: Column) -> Column:
        prefix_sum = F.sum(when(is_original, value)).over(prefix_window)
        suffix_sum = F.sum(when(~is_original, value)).over(suffix_window)
        return coalesce(prefix_sum, lit(0)) + coalesce(suffix_sum, lit(0))

    summed = replicated.withColumns(
        {name: window_sum(value) for name, value in values.items()}
    )
    return summed.where(is_original).drop("_echo", "_block", "_offset")
