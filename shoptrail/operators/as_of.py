"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct

from shoptrail.operators.joins import union_by_name
from shoptrail.operators.ordered import LastValue, with_running_aggregates


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """Add ``as_of``: the ``time`` and ``values`` of the key's latest history row at or before each row.

    Timestamp ties are resolved by the greatest ``tie_break``. ``as_of`` is null if there is no
    match or the key or time is null. Both sides are unioned, sorted and forward-filled, so the cost
    grows with the sum of their sizes, whereas a range join would grow with their product.
    """
    entries = (
        history.dropna(subset=[key, time])
        .groupBy(key, time)
        .agg(max_by(struct(time, *values), struct(*tie_break)).alias("_entry"))
    )
    timeline = union_by_name(df, entries)
    timeline = timeline.withColumn("_is_row", isnull("_entry"))
    filled = with_running_aggregates(
        timeline, key, [time, "_is_row"], as_of=LastValue(col("_entry"))
    )
    return filled.where("_is_row").drop("_is_row", "_entry")
