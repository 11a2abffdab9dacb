"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary
searches it for every suffix of every benchmark item. The search never shuffles the documents, and
words are compared exactly. A word is a run of ASCII letters, digits and non-ASCII characters, with
ASCII letters lowercased.

The benchmark, a DataFrame of ``item_id`` and ``text``, is broadcast in blocks of about
``block_bytes``. Each block requires one pass over the documents. Item ids are returned as strings.
"""

import math
import string
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from shoptrail.llm.arrays import (
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_bounds,
)
from shoptrail.llm.frames import (
    ID_ONLY,
    Columns,
    carried,
    map_chunks,
    text,
    text_hash_key,
    unpack_passthrough,
)
from shoptrail.llm.suffix_array import SuffixArray
from shoptrail.llm.texts import Texts, build_byte_mask
from shoptrail.storage.scratch import materialize

_WORD_BYTES = build_byte_mask(
    [*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)]
)
_SHARD_BYTES = 4 << 20
_BLOCK_BYTES = 8 << 20


class _ShardSearch:
    """A shard's suffix array and its longest match for every item suffix in a benchmark block."""

    def __init__(self, portion: pa.RecordBatch, block: Broadcast):
        self.item_ids, item_words, item_vocabulary, self.item_offsets = block.value
        words = Texts.of(portion["text"]).lower().words(_WORD_BYTES)
        # End each document with a unique sentinel so that matches cannot cross document boundaries.
        sentinels = len(words.vocabulary) + np.arange(len(portion))
        self.portion = portion
        self.offsets = lengths_to_offsets(words.per_text() + 1)
        self.index = SuffixArray(np.insert(words.ids, words.offsets[1:], sentinels))

        self.patterns = pc.fill_null(
            pc.index_in(item_vocabulary, words.vocabulary), -1
        ).to_numpy()[item_words]
        self.items = offsets_to_row_indices(self.item_offsets)
        suffix_starts = np.arange(len(item_words))
        suffix_lengths = self.item_offsets[self.items + 1] - suffix_starts
        self.longest, self.places = self.index.longest_matches(
            self.patterns, suffix_starts, suffix_lengths
        )

    def covered_spans(self, window: int) -> Columns:
        """Return each document's spans that match benchmark n-grams, merged per item."""
        min_lengths = np.minimum(window, np.diff(self.item_offsets))[self.items]
        hits = np.flatnonzero(self.longest >= min_lengths)
        low, high = self.index.slots(self.patterns, hits, min_lengths[hits])
        _, unique_idx = np.unique(self.items[hits] << 32 | low, return_index=True)
        counts = (high - low)[unique_idx]
        positions = self.index.order[concat_ranges(low[unique_idx], counts)]
        hits = np.repeat(hits[unique_idx], counts)

        by_item = np.lexsort((positions, self.items[hits]))
        items = self.items[hits[by_item]]
        starts = positions[by_item]
        ends = (positions + min_lengths[hits])[by_item]
        first, last = run_bounds(run_start_mask(items) | (starts > np.roll(ends, 1)))
        by_start = np.argsort(starts[first])
        items = items[first[by_start]]
        starts = starts[first[by_start]]
        ends = ends[last[by_start]]
        doc_offsets = self.offsets[self._documents_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets, self.item_ids.take(items)],
            ["start", "end", "item_id"],
        )
        return {
            "key": self.portion["key"],
            "n_words": np.diff(self.offsets) - 1,
            "matches": to_list_array(spans, np.searchsorted(starts, self.offsets)),
        }

    def best_of_items(self) -> Columns:
        """Return the longest match for each item that shares at least one word with the shard."""
        order = np.lexsort((-self.longest, self.items))
        best_idx = order[run_start_mask(self.items) & (self.longest[order] > 0)]
        doc_idx = self._documents_at(self.places[best_idx])
        return {
            "item_id": self.item_ids.take(self.items[best_idx]),
            "n_words": self.longest[best_idx],
            "doc_id": self.portion["doc_id"].take(doc_idx),
            "doc_start": self.places[best_idx] - self.offsets[doc_idx],
            "item_start": best_idx - self.item_offsets[self.items[best_idx]],
        }

    def _documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    keep: Sequence[str] = ID_ONLY,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return ``matches``, ``n_words``, ``n_hit`` and a ``contaminated`` flag for each document.

    A word is a hit if it is part of a match of ``window`` consecutive words from an item, or of the
    entire item if it is shorter. ``matches`` lists the matched spans as ``start``, exclusive ``end``
    and ``item_id``. A document is contaminated if it has hits covering at least ``min_percent`` of
    its words. Null and empty texts on either side never match. Duplicate items count once, and null
    ids are preserved.
    """
    overlaps_df = materialize(
        _find_overlaps(docs, benchmark, window, block_bytes), "overlaps"
    )
    return unpack_passthrough(
        docs.select(carried(keep), text_hash_key()).join(overlaps_df, "key"),
        matches="matches",
        n_words="n_words",
        n_hit="n_hit",
        contaminated=_is_contaminated(min_percent),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving all columns unchanged."""
    overlaps_df = _find_overlaps(docs, benchmark, window, block_bytes)
    flagged_df = materialize(
        overlaps_df.where(_is_contaminated(min_percent)).select("key"), "contaminated"
    )
    return unpack_passthrough(
        docs.select(carried(docs.columns), text_hash_key()).join(
            flagged_df, "key", "left_anti"
        )
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Return the longest verbatim match per ``item_id``: ``n_words``, ``doc_id``, ``doc_start``, ``item_start``.

    Ties are broken arbitrarily. Items that share no words with any document are omitted.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"item_id string, n_words bigint, doc_id {id_type}, doc_start bigint, item_start bigint"
    matches_df = _search_shards(
        docs.select("doc_id", text()),
        benchmark,
        block_bytes,
        _ShardSearch.best_of_items,
        schema,
    )
    longest_match = F.max(struct("n_words", "doc_id", "doc_start", "item_start")).alias(
        "best"
    )
    return matches_df.groupBy("item_id").agg(longest_match).select("item_id", "best.*")


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return one row per distinct text, aggregating its matches across all benchmark blocks."""
    schema = "key binary, n_words bigint, matches array<struct<start: bigint, end: bigint, item_id: string>>"
    keyed_df = docs.select(text_hash_key(), text())
    matches_df = _search_shards(
        keyed_df,
        benchmark,
        block_bytes,
        lambda search: search.covered_spans(window),
        schema,
    )
    hit_count_sql = """aggregate(
        matches,
        struct(0L AS words, 0L AS reach),
        (done, span) -> struct(
            done.words + greatest(0L, span.end - greatest(span.start, done.reach)) AS words,
            greatest(span.end, done.reach) AS reach
        )
    ).words"""
    return (
        matches_df.groupBy("key", "n_words")
        .agg(expr("sort_array(flatten(collect_set(sort_array(matches)))) AS matches"))
        .withColumn("n_hit", expr(hit_count_sql))
    )


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    get_results: Callable[[_ShardSearch], Columns],
    schema: str,
) -> DataFrame:
    """Search every shard against each benchmark block and union the output of ``get_results``."""

    def search_block(block: Broadcast) -> DataFrame:
        return map_chunks(
            docs,
            lambda portion: get_results(_ShardSearch(portion, block)),
            schema,
            _SHARD_BYTES,
        )

    return reduce(
        DataFrame.union,
        map(search_block, _broadcast_benchmark_blocks(benchmark, block_bytes)),
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> list[Broadcast]:
    """Hash-partition items into blocks of about ``block_bytes``, then deduplicate, tokenize and broadcast each."""
    items_df = benchmark.select(col("item_id").cast("string"), text())
    total_bytes = items_df.selectExpr(
        "sum(octet_length(text) + ifnull(octet_length(item_id), 0) + 16)"
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    blocks = []
    for block_id in range(n_blocks):
        table = (
            items_df.where(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        words = Texts.of(table["text"].combine_chunks()).lower().words(_WORD_BYTES)
        block = (
            table["item_id"].combine_chunks(),
            words.ids,
            words.vocabulary,
            words.offsets,
        )
        blocks.append(benchmark.sparkSession.sparkContext.broadcast(block))
    return blocks
