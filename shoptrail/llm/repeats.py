"""Remove duplicate passages with a seed-and-extend search.

A word is repeated if it lies in a window of ``min_words`` words that also occurs at another position.
Words are split on whitespace and compared without normalisation.

1. Winnow (Schleimer, Wilkerson and Aiken, 2003). Each window selects its n-gram with the smallest hash
   as its anchor. Equal windows select the same anchor and adjacent windows usually share one, so only
   about one position in fourteen is shuffled.
2. Seed. Each occurrence of a shared anchor is joined to a single representative, the anchor's pivot,
   so a passage in a million documents produces only a million pairs.
3. Extend. Each pair is compared word by word in both directions; a long enough match is a repeat.
4. Windows that differ from the pivot can still match each other. They are counted by fingerprint,
   which makes the result exact.

A window that repeats within its own text is marked immediately and anchored only once. Otherwise,
every position in text like "ha ha ha" would be an anchor.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, xxhash64
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import (
    run_start_mask,
    chained,
    concat_ranges,
    run_bounds,
    sliding_reduce,
)
from shoptrail.llm.frames import (
    ID_ONLY,
    Columns,
    carried,
    map_chunks,
    flat_map_rows,
    join_to_representative,
    text,
    text_hash_key,
    unpack_passthrough,
)
from shoptrail.llm.texts import Texts
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.storage.scratch import materialize, release

_ANCHOR_WORDS = 8

# Sentinel end position for a span that extends to the end of its text.
_TEXT_END = 2**31 - 1

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_words: int = 35, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Remove repeated passages from each ``text`` and join the remaining words with single spaces.

    ``repeats`` lists the maximal removed spans as word positions ``start`` and exclusive ``end``;
    ``n_words`` and ``n_removed`` are word counts. All occurrences are removed, including the first,
    and windows are matched on the original input. Duplicate rows count as repeats too. No words are
    removed from null or empty texts, or from texts shorter than ``min_words`` words.
    """
    keyed_docs = docs.select(
        carried(keep), text_hash_key(), text().cast("binary").alias("text")
    )
    docs_with_spans = keyed_docs.join(
        _find_repeated_spans(docs, min_words), "key", "left"
    ).drop("key")

    def clean_batch(batch: pa.RecordBatch) -> Columns:
        pairs = zip(batch["text"].to_pylist(), batch["spans"].to_pylist())
        results = zip(
            *(_remove_spans(content.split(), spans or []) for content, spans in pairs)
        )
        return dict(
            zip(("text", "repeats", "n_words", "n_removed"), results),
            carried=batch["carried"],
        )

    added_schema = StructType.fromDDL(
        f"text string, repeats {_SPANS_TYPE}, n_words bigint, n_removed bigint"
    )
    result = map_chunks(
        docs_with_spans,
        clean_batch,
        StructType([keyed_docs.schema["carried"], *added_schema]),
    )
    return unpack_passthrough(result, **{name: name for name in added_schema.names})


def _find_repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the ``key`` of each text with repeats and the ``spans`` covering them, sorted by start."""
    keyed_docs = docs.select(
        text_hash_key(),
        xxhash64("doc_id").alias("doc_id"),
        text().cast("binary").alias("text"),
    )
    schema = (
        "key binary, doc_id bigint, anchor bigint, position int, start int, end int"
    )
    winnowed = materialize(
        map_chunks(keyed_docs, lambda batch: _winnow(batch, min_words), schema),
        "anchors",
    )
    text_counts = (
        winnowed.where(col("end") == _TEXT_END)
        .groupBy("key", "start", "end")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    seeds = _find_seeds(winnowed.where("anchor IS NOT NULL")).join(
        text_counts.select("key", "doc_id"), "key"
    )
    seeds = materialize(seeds, "seeds")
    schema = (
        "anchor bigint, is_pivot boolean, key binary, start int, lead int, text binary"
    )
    docs_with_seeds = join_to_representative(keyed_docs, seeds).select(
        "key", "text", "seeds"
    )
    contexts = materialize(
        flat_map_rows(docs_with_seeds, _iter_seed_contexts, schema), "contexts"
    )
    extended = materialize(_extend_seeds(contexts, min_words), "extensions")

    unmatched_windows = extended.where("fingerprint IS NOT NULL")
    duplicate_fingerprints = (
        unmatched_windows.groupBy("fingerprint").count().where("count > 1")
    )
    spans = union_by_name(
        text_counts.where("copies > 1"),
        winnowed.where(isnull("anchor") & (col("end") != _TEXT_END)),
        extended.where("fingerprint IS NULL"),
        lookup_join(
            unmatched_windows, duplicate_fingerprints, ["fingerprint"], "left_semi"
        ),
    )
    spans_by_text = spans.groupBy("key").agg(
        expr("sort_array(collect_set(struct(start, end))) AS spans")
    )
    spans_by_text = materialize(spans_by_text, "repeats")
    release(winnowed, seeds, contexts, extended)
    return spans_by_text


def _winnow(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Return each anchor with the span of the windows that selected it, followed by unanchored spans.

    The unanchored spans are the repeats within a text, plus a full-text span for each text with at
    least one window, which is used to count exact duplicates.
    """
    words = Texts.of(batch["text"]).words()
    hashes = words.hashes()
    doc_indices = words.text_numbers()
    anchor_words = min(_ANCHOR_WORDS, min_words)
    window_counts = np.maximum(words.per_text() - min_words + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)

    doc_window_hashes = sliding_reduce(hashes, min_words, chained)[
        window_starts
    ] + doc_indices[window_starts].astype(np.uint64)
    window_ids, _ = pd.factorize(doc_window_hashes)
    repeat_starts = window_starts[np.bincount(window_ids)[window_ids] > 1]
    repeat_first, repeat_last = run_bounds(
        run_start_mask(repeat_starts - np.arange(len(repeat_starts)))
    )
    window_starts = window_starts[run_start_mask(np.maximum.accumulate(window_ids))]

    ngram_hashes = sliding_reduce(hashes, anchor_words, chained).view(np.int64)
    sort_keys = ngram_hashes << 32 | np.arange(len(ngram_hashes))
    anchor_positions = (
        sliding_reduce(sort_keys, min_words - anchor_words + 1, np.minimum)[
            window_starts
        ]
        & 0xFFFFFFFF
    )
    first, last = run_bounds(run_start_mask(anchor_positions))

    full_text_starts = words.offsets[:-1][window_counts > 0]
    starts = np.concatenate(
        [window_starts[first], repeat_starts[repeat_first], full_text_starts]
    )
    ends = np.concatenate(
        [
            window_starts[last] + min_words,
            repeat_starts[repeat_last] + min_words,
            full_text_starts + _TEXT_END,
        ]
    )
    doc_offsets = words.offsets[doc_indices[starts]]
    is_unanchored = np.arange(len(starts)) >= len(first)
    positions = np.pad(anchor_positions[first], (0, is_unanchored.sum()))
    return {
        "key": batch["key"].take(doc_indices[starts]),
        "doc_id": batch["doc_id"].take(doc_indices[starts]),
        "anchor": pa.array(ngram_hashes[positions], mask=is_unanchored),
        "position": pa.array(positions - doc_offsets, mask=is_unanchored),
        "start": starts - doc_offsets,
        "end": ends - doc_offsets,
    }


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """Collect each text's anchors that also occur elsewhere, flagging the pivot occurrences."""
    occurrences = anchors.withColumn("place", xxhash64("key", "position"))
    pivots = occurrences.groupBy("anchor").agg(
        F.min("place").alias("pivot"), F.max("place").alias("other")
    )
    shared_anchors = lookup_join(
        anchors, pivots.where("pivot != other").drop("other"), ["anchor"], "inner"
    )
    seed_expr = "struct(anchor, xxhash64(key, position) = pivot AS is_pivot, position, start, end)"
    return shared_anchors.groupBy("key").agg(expr(f"collect_set({seed_expr}) AS seeds"))


def _iter_seed_contexts(
    key: bytes, content: bytes, seeds: list[dict]
) -> Iterator[tuple]:
    """Yield the words covered by each seed's windows; ``lead`` counts those before the anchor."""
    words = content.split()
    for seed in sorted(seeds, key=lambda seed: seed["start"]):
        start = seed["start"]
        context = b" ".join(words[seed["start"] : seed["end"]])
        yield seed["anchor"], seed["is_pivot"], key, start, seed[
            "position"
        ] - start, context


def _extend_seeds(contexts: DataFrame, min_words: int) -> DataFrame:
    """Return the spans matched between each seed and its pivot, plus fingerprinted unmatched windows."""

    def extend_seed(
        key: bytes,
        start: int,
        lead: int,
        context: bytes,
        pivot_key: bytes,
        pivot_position: int,
        pivot_lead: int,
        pivot_context: bytes,
    ) -> Iterator[tuple]:
        words = context.split()
        if context == pivot_context and lead == pivot_lead:
            left, right = lead, len(words) - lead
        else:
            pivot_words = pivot_context.split()
            left = _common_prefix_length(
                words[:lead][::-1], pivot_words[:pivot_lead][::-1]
            )
            right = _common_prefix_length(words[lead:], pivot_words[pivot_lead:])
        if left + right >= min_words:
            yield key, start + lead - left, start + lead + right, None
            yield pivot_key, pivot_position - left, pivot_position + right, None
        if left + right < len(words):
            for offset in range(len(words) - min_words + 1):
                if offset < lead - left or offset + min_words > lead + right:
                    window = b" ".join(words[offset : offset + min_words])
                    yield key, start + offset, start + offset + min_words, xxhash.xxh3_128_digest(
                        window
                    )

    pivots = contexts.where("is_pivot").selectExpr(
        "anchor",
        "key AS pivot_key",
        "start + lead AS pivot_at",
        "lead AS pivot_lead",
        "text AS other",
    )
    pairs = (
        contexts.where("NOT is_pivot").join(pivots, "anchor").drop("anchor", "is_pivot")
    )
    return flat_map_rows(
        pairs, extend_seed, "key binary, start int, end int, fingerprint binary"
    )


def _common_prefix_length(words: list[bytes], other_words: list[bytes]) -> int:
    mismatches = (
        i for i, (word, other) in enumerate(zip(words, other_words)) if word != other
    )
    return next(mismatches, min(len(words), len(other_words)))


def _remove_spans(
    words: list[bytes], spans: list[dict]
) -> tuple[str, list[dict], int, int]:
    """Remove sorted spans and return the remaining text, merged spans, and total and removed word counts."""
    remaining_words, merged_spans, cursor = [], [], 0
    for span in spans:
        if span["start"] > cursor or not merged_spans:
            remaining_words += words[cursor : span["start"]]
            merged_spans.append(span)
        merged_spans[-1]["end"] = cursor = min(max(cursor, span["end"]), len(words))
    remaining_words += words[cursor:]
    return (
        b" ".join(remaining_words).decode(errors="replace"),
        merged_spans,
        len(words),
        len(words) - len(remaining_words),
    )
