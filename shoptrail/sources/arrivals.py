"""Arrival-time filters for rebuilding point-in-time state and batching input to incremental jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from shoptrail.functions.times import utc_midnight


def arrived_before(cutoff: date, column: str = "received_at") -> Column:
    """Return a predicate for rows that arrived before 00:00 UTC on ``cutoff``."""
    return col(column) < utc_midnight(cutoff)


def arrival_batches(
    cutoffs: Sequence[date], column: str = "received_at"
) -> dict[int, Column]:
    """Return predicates that split all rows into batches at ``cutoffs``, keyed by 1-based batch ID."""
    before_cutoff = [
        lit(False),
        *(arrived_before(cutoff, column) for cutoff in sorted(cutoffs)),
        lit(True),
    ]
    return {
        i: ~before_cutoff[i - 1] & before_cutoff[i]
        for i in range(1, len(before_cutoff))
    }
