"""Exact mining of short frequent subsequences from sequences of any length.

MLlib's PrefixSpan requires each sequence to fit in one row. Here, long sequences are first pruned,
in parallel range partitions, to the few items that determine which short patterns they contain.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, sort_array, struct

from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.operators.ordered import range_partition_and_sort
from shoptrail.storage.scratch import materialize


def find_frequent_subsequences(
    items: DataFrame,
    order_by: Sequence[str],
    min_support: float,
    max_length: int,
    piece_size: int = 4_096,
) -> DataFrame:
    """Find each ``pattern`` that occurs in at least a ``min_support`` fraction of sequences, allowing gaps.

    ``items`` has ``sequence_id``, a string ``item`` and the ``order_by`` columns. The result has
    ``sequences`` (how many contain the pattern) and ``support`` (their fraction). Patterns grow one
    item at a time, and only frequent ones are extended. Sequences longer than ``piece_size``
    are pruned before being collected into arrays.
    """
    items = materialize(items.select("sequence_id", "item", *order_by), "items")
    lengths = materialize(items.groupBy("sequence_id").count(), "lengths")
    is_long = col("count") > piece_size
    total, long_count = lengths.agg(count("*"), count_if(is_long)).first()

    def filter_frequent(counts: DataFrame) -> DataFrame:
        with_support = counts.withColumn("support", col("sequences") / total)
        return materialize(
            with_support.where(col("support") >= min_support), "frequent"
        )

    if long_count:
        long_ids = materialize(lengths.where(is_long), "lengths")
        short = _aggregate_sequences(
            lookup_join(items, long_ids, ["sequence_id"], "left_anti"), order_by
        )
        long_items = lookup_join(items, long_ids, ["sequence_id"], "left_semi")
        # Pruning keeps every distinct item, so drop the infrequent ones first.
        frequent = lookup_join(
            long_items,
            filter_frequent(_count_item_support(short, long_items)),
            ["item"],
            "left_semi",
        )
        sequences = union_by_name(
            short,
            _aggregate_sequences(
                _prune_items(frequent, order_by, max_length), ["place"]
            ),
        )
    else:
        sequences = _aggregate_sequences(items, order_by)

    levels: list[DataFrame] = []
    matches = sequences.selectExpr(
        "CAST(array() AS array<string>) AS pattern", "items AS rest", "count"
    )
    for _ in range(max_length):
        matches = _extend_matches(
            lookup_join(matches, levels[-1], ["pattern"], "left_semi")
            if levels
            else matches
        )
        levels.append(
            filter_frequent(
                matches.groupBy("pattern").agg(F.sum("count").alias("sequences"))
            )
        )
    return union_by_name(*levels)


def _aggregate_sequences(items: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Collect each sequence into an ordered ``items`` array and return the ``count`` of each distinct array."""
    sorted_items = sort_array(collect_list(struct(*order_by, "item")))["item"]
    sequences = items.groupBy("sequence_id").agg(sorted_items.alias("items"))
    return materialize(sequences.groupBy("items").count(), "sequences")


def _count_item_support(sequence_arrays: DataFrame, item_rows: DataFrame) -> DataFrame:
    """Count the sequences containing each item, across both the array and row-per-item inputs."""
    array_counts = sequence_arrays.selectExpr(
        "explode(array_distinct(items)) AS item", "count"
    )
    row_counts = (
        item_rows.select("sequence_id", "item")
        .distinct()
        .selectExpr("item", "1L AS count")
    )
    return (
        array_counts.unionByName(row_counts)
        .groupBy("item")
        .agg(F.sum("count").alias("sequences"))
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match by the first occurrence of every item in its remaining suffix."""
    return matches.selectExpr("*", "explode(array_distinct(rest)) AS item").selectExpr(
        "concat(pattern, array(item)) AS pattern",
        "slice(rest, int(array_position(rest, item)) + 1, size(rest)) AS rest",
        "count",
    )


def _prune_items(
    items: DataFrame, order_by: Sequence[str], max_length: int
) -> DataFrame:
    """Keep the items where a match of up to ``max_length`` can end, ordered by a new ``place`` column.

    A match can always greedily take the next item's earliest occurrence. So keep the first
    occurrence of each item, then the first of each after every retained one, and so on. A pruned
    partition contains the same short patterns as before, however partitions are then concatenated.
    Passes repeat as long as they more than halve the row count.
    """

    def prune_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = None
        for batch in batches:
            pdf = pd.concat([carryover, batch], ignore_index=True)
            is_segment_start = pdf.sequence_id != pdf.sequence_id.shift()
            for _ in range(max_length):
                keep_mask = ~pdf.assign(stretch=is_segment_start.cumsum()).duplicated(
                    ["stretch", "item"]
                )
                is_segment_start |= keep_mask.shift(fill_value=False)
            is_last_sequence = pdf.sequence_id == pdf.sequence_id.iloc[-1]
            carryover = pdf[keep_mask & is_last_sequence]
            yield pdf[keep_mask & ~is_last_sequence]
        if carryover is not None:
            yield carryover

    previous_count = float("inf")
    while True:
        partitioned = range_partition_and_sort(items, ["sequence_id", *order_by])
        indexed = partitioned.selectExpr("sequence_id", "item", "_position AS place")
        items = materialize(
            indexed.mapInPandas(prune_partition, indexed.schema), "thinned"
        )
        order_by = ["place"]
        current_count = items.count()
        if 2 * current_count >= previous_count:
            return items
        previous_count = current_count
