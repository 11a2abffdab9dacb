"""Row-level column expression helpers that use only built-in SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

Measure = Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark re-evaluates each reference inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of an integer array. Uses a doubling scan, since appending would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, scan_step)

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str, length_fn: Measure = length) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each leftmost non-overlapping regex match.

    Offsets are zero-based and in the units of ``length_fn``, and ``end`` is exclusive. They are
    computed as prefix sums of the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        def compute_strides(gaps: Column) -> Column:
            return transform(
                matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            )

        def to_span(value: Column, end: Column) -> Column:
            return struct(
                value.alias("value"),
                (end - length_fn(value)).alias("start"),
                end.alias("end"),
            )

        gaps = when(size(matches) > 0, split(text, pattern))
        return zip_with(matches, prefix_sums(let(gaps, compute_strides)), to_span)

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
