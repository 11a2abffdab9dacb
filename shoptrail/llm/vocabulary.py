"""Build a frequency-ranked vocabulary from a corpus and encode texts as lists of token ranks.

Tokens are whitespace-delimited words with ASCII letters lowercased, plus one end token per text.

Each chunk of texts (``portion``) deduplicates its tokens into lookup requests (``asked``), with one row
per hash bucket. The same rows are used both to count the tokens and to look up their ranks.
"""

import math
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import to_list_array, chained, chunks, lengths_to_offsets
from shoptrail.llm.frames import Columns, carried, map_chunks, text
from shoptrail.llm.texts import NOT_WHITESPACE, Texts, Words
from shoptrail.operators.ordered import range_partition_and_sort
from shoptrail.storage.scratch import materialize, release

_END_TOKEN = pa.array([b""], pa.large_binary())
_HASH_BITS = 32
_MAX_COMMON_TOKEN_LENGTH = 64
_PORTION_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_TILE_BYTES = 8 << 20
_WORDS_PER_CHUNK = 1 << 13


class Vocabulary(NamedTuple):
    """Tokens ranked from 0 by descending frequency; unknown tokens map to the last rank plus one.

    Frequencies are run-length encoded: ``sizes[n]`` consecutive tokens each occur ``counts[n]`` times.
    The ``common`` tokens are sorted by hash and broadcast to tasks; the rest are looked up in the full
    ``ranked`` table, hash-partitioned into ``buckets`` buckets.
    """

    common: pa.Table
    ranked: DataFrame
    buckets: int
    counts: np.ndarray
    sizes: np.ndarray


class TokenizedTexts(NamedTuple):
    """A scratch table of integer-encoded texts and their token lookup requests for each of the ``buckets``."""

    rows: DataFrame
    buckets: int


def tokenize_texts(
    docs: DataFrame, keep: Sequence[str], vocabulary: Vocabulary | None = None
) -> TokenizedTexts:
    """Tokenize documents, emitting lookup requests for all tokens except the common ones in ``vocabulary``."""
    if vocabulary:
        common, buckets = vocabulary.common, vocabulary.buckets
    else:
        text_bytes = (
            docs.select(text())
            .selectExpr("ifnull(sum(octet_length(text)), 0)")
            .first()[0]
        )
        common, buckets = pa.table({}), max(
            1, math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET)
        )
    common_bc = docs.sparkSession.sparkContext.broadcast(common)
    inputs = docs.select(
        carried(keep), text(), monotonically_increasing_id().alias("row")
    )
    schema = "portion bigint, ranks binary, asked array<struct<bucket bigint, tokens binary, counts binary>>"
    schema = StructType([inputs.schema["carried"], *StructType.fromDDL(schema)])
    rows = materialize(
        map_chunks(
            inputs,
            lambda portion: _tokenize_chunk(portion, common_bc.value, buckets),
            schema,
            _PORTION_BYTES,
        ),
        "tokens",
    )
    common_bc.destroy()
    return TokenizedTexts(rows, buckets)


def count_vocabulary(tokenized: TokenizedTexts, common_tokens: int) -> Vocabulary:
    """Build a vocabulary from texts tokenized without one, marking at most ``common_tokens`` tokens as common."""
    requests = tokenized.rows.selectExpr("inline(asked)").groupBy("bucket")
    totals = materialize(
        requests.applyInArrow(_count_tokens, "token binary, total bigint"),
        "token-counts",
    )
    histogram = (
        totals.groupBy("total").count().toArrow().sort_by([("total", "descending")])
    )
    counts = histogram["total"].to_numpy()
    sizes = histogram["count"].to_numpy()
    ranked = _rank_tokens(totals)
    release(totals)
    is_common = (col("rank") < common_tokens) & (
        length("token") <= _MAX_COMMON_TOKEN_LENGTH
    )
    common = (
        ranked.where(is_common)
        .withColumn("hash", crc32("token"))
        .toArrow()
        .sort_by("hash")
    )
    return Vocabulary(common, ranked, tokenized.buckets, counts, sizes)


def map_ranks(
    tokenized: TokenizedTexts,
    vocabulary: Vocabulary,
    transform: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
    output_columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Apply ``transform`` to the texts' ranks and offsets, and materialize the result as a scratch table.

    Only ``output_columns`` are written, selected from the ``carried`` passthrough columns and the output
    of ``transform``. The ``tokenized`` scratch table is released.
    """
    result_schema = StructType(
        [tokenized.rows.schema["carried"], *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(result_schema)
    dtype = smallest_int_dtype(vocabulary.sizes.sum())

    def resolve_and_transform(rows: pa.Table, lookups: pa.Table) -> pa.Table:
        ranks, offsets = from_binary(rows["ranks"].combine_chunks(), np.int32)
        resolved_ranks, _ = from_binary(
            lookups.sort_by("bucket")["found"].combine_chunks(), dtype
        )
        ranks = np.append(np.arange(ranks.max() + 1), resolved_ranks).take(ranks)
        return pa.table(
            {"carried": rows["carried"], **transform(ranks, offsets)}, arrow_schema
        )

    requests = tokenized.rows.selectExpr("portion", "inline(asked)").drop("counts")
    lookups = materialize(_lookup_bucket_ranks(requests, vocabulary), "found-ranks")
    cogrouped = (
        tokenized.rows.drop("asked")
        .groupBy("portion")
        .cogroup(lookups.groupBy("portion"))
    )
    result = materialize(
        cogrouped.applyInArrow(resolve_and_transform, result_schema).select(
            *output_columns
        ),
        "ranked-texts",
    )
    release(tokenized.rows, lookups)
    return result


def smallest_int_dtype(max_value: int) -> type:
    """Return int32 if ranks or counts up to ``max_value`` fit in it, otherwise int64."""
    return np.int32 if max_value < np.iinfo(np.int32).max else np.int64


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each row of a ragged array to bytes, so Spark copies it whole rather than element by element."""
    return (
        Texts(values.tobytes(), offsets)
        .pieces(offsets * np.int64(values.itemsize))
        .cast(pa.binary())
    )


def from_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by :func:`to_binary` into values and offsets."""
    packed = Texts.of(column)
    values = np.frombuffer(packed.data, dtype)
    return values, packed.offsets // values.itemsize


def _extract_words(column: pa.Array) -> Words:
    """Extract lowercased words and assign IDs by sorting, which is faster than the hash table in ``Texts.words``.

    Words are sorted by a hash of their first and last 8 bytes, and adjacent words are compared in full.
    Distinct words therefore never share an ID, but a hash collision can give one word several IDs.
    """
    padding, separator = (pa.scalar(value, column.type) for value in (" " * 8, ""))
    texts = Texts.of(pc.binary_join_element_wise(column, padding, separator)).lower()
    bounds = np.flatnonzero(
        np.diff(texts.classify(NOT_WHITESPACE).view(bool), prepend=False, append=True)
    )
    starts, ends = bounds[:-1:2], bounds[1::2]
    windows = np.ndarray(len(texts.data) - 7, "<u8", texts.data, strides=(1,))
    keys = np.arange(len(starts), dtype=np.uint64)
    index_bits = len(starts).bit_length()
    for chunk in chunks(len(starts), _WORDS_PER_CHUNK):
        suffix_starts = np.maximum(ends[chunk] - 8, starts[chunk])
        shift = ((suffix_starts + 8 - ends[chunk]) * 8).view(np.uint64)
        keys[chunk] |= (
            chained(
                windows[starts[chunk]] << shift >> shift,
                windows[suffix_starts] << shift,
            )
            << index_bits
        )
    keys.sort()
    keys &= (1 << index_bits) - 1
    order = keys.view(np.int64)
    is_new = np.ones(len(keys), bool)
    ids = np.empty(len(keys), np.int64)
    ordered = texts.pieces(bounds).take(2 * order)
    is_new[1:] = pc.not_equal(ordered[1:], ordered[:-1]).to_numpy(zero_copy_only=False)
    ids[order] = np.cumsum(is_new) - 1
    return Words(
        ids,
        ordered.take(np.flatnonzero(is_new)),
        np.searchsorted(bounds, texts.offsets) // 2,
        starts,
        ends,
    )


def _tokenize_chunk(portion: pa.RecordBatch, common: pa.Table, buckets: int) -> Columns:
    """Encode each text as token ranks, with negative placeholders for tokens that still need a lookup.

    The chunk's first row holds the lookup requests in ``asked``; ``-n`` refers to the n-th token from their end.
    """
    words = _extract_words(portion["text"])
    tokens = pa.concat_arrays([words.vocabulary, _END_TOKEN])
    counts = np.append(np.bincount(words.ids), len(portion)).astype(np.int32)
    hashes = np.fromiter(
        map(zlib.crc32, tokens.to_numpy(zero_copy_only=False)), np.int64, len(tokens)
    )
    order = np.argsort(hashes)
    ranks = np.empty(len(tokens), np.int32)
    tokens = tokens.take(order).cast(pa.binary())
    hashes = hashes.take(order)
    lookup_ranks = _lookup_common_ranks(common, tokens, hashes)
    rare = np.flatnonzero(lookup_ranks < 0)
    lookup_ranks[rare] = np.arange(-len(rare), 0)
    ranks[order] = lookup_ranks
    bucket_ids, sizes = np.unique(
        hashes[rare] * buckets >> _HASH_BITS, return_counts=True
    )
    joined = pc.binary_join(
        to_list_array(tokens.take(rare), lengths_to_offsets(sizes)), b" "
    )
    requests = pa.StructArray.from_arrays(
        [bucket_ids, joined, to_binary(counts[order[rare]], lengths_to_offsets(sizes))],
        ["bucket", "tokens", "counts"],
    )
    encoded = np.insert(ranks.take(words.ids), words.offsets[1:], ranks[-1])
    return {
        "carried": portion["carried"],
        "portion": np.full(len(portion), portion["row"][0].as_py()),
        "ranks": to_binary(encoded, lengths_to_offsets(words.per_text() + 1)),
        "asked": to_list_array(
            requests, np.append(0, np.full(len(portion), len(requests)))
        ),
    }


def _lookup_common_ranks(
    common: pa.Table, tokens: pa.Array, hashes: np.ndarray
) -> np.ndarray:
    """Return each token's rank if it matches the first common token with the same hash, otherwise -1."""
    if not len(common):
        return np.full(len(tokens), -1)
    candidates = common.take(np.searchsorted(common["hash"].to_numpy()[:-1], hashes))
    return np.where(
        pc.equal(candidates["token"], tokens).to_numpy(),
        candidates["rank"].to_numpy(),
        -1,
    )


def _count_tokens(asked: pa.Table) -> pa.Table:
    tokens = pc.dictionary_encode(
        pc.split_pattern(asked["tokens"].combine_chunks(), b" ").flatten()
    )
    counts, _ = from_binary(asked["counts"].combine_chunks(), np.int32)
    totals = np.zeros(len(tokens.dictionary), np.int64)
    np.add.at(totals, tokens.indices.to_numpy(), counts.astype(np.int64))
    return pa.table({"token": tokens.dictionary, "total": totals})


def _rank_tokens(totals: DataFrame) -> DataFrame:
    """Rank tokens by descending total, then lexicographically; the driver collects one row per sorted partition."""
    # Spark sorts fastest when the first key's 8-byte prefix determines the order, and most totals are small and tied.
    prefix = expr(
        "IF(total < 255, concat(unhex(hex(255 - total)), substring(token, 1, 7)), X'00')"
    )
    ordered = materialize(
        range_partition_and_sort(totals, [prefix, desc("total"), "token"]).drop(
            "total"
        ),
        "vocabulary",
    )
    partition_stats = sorted(
        ordered.groupBy("_slice").agg(F.min("_position"), count("*")).collect()
    )
    rank_offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, np.int64
    )
    preceding_rows = 0
    for partition_id, first_position, row_count in partition_stats:
        rank_offsets[partition_id], preceding_rows = (
            preceding_rows - first_position,
            preceding_rows + row_count,
        )
    return ordered.select(
        "token", (col("_position") + lit(rank_offsets)[col("_slice")]).alias("rank")
    )


def _lookup_bucket_ranks(asked: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Look up the requested ranks (``found``) per chunk and bucket, salting buckets into tiles under heavy load."""
    unknown_rank = int(vocabulary.sizes.sum())

    def resolve_requests(requests: pa.Table, ranked: pa.Table) -> pa.Table:
        tokens = pc.split_pattern(requests["tokens"].combine_chunks(), b" ")
        ranks = _lookup_ranks(ranked, tokens.flatten(), unknown_rank).astype(
            smallest_int_dtype(unknown_rank)
        )
        packed_ranks = to_binary(ranks, tokens.offsets.to_numpy())
        return requests.select(["portion", "bucket"]).append_column(
            "found", packed_ranks
        )

    request_bytes = asked.selectExpr("ifnull(sum(length(tokens)), 0)").first()[0]
    num_tiles = max(1, math.ceil(request_bytes / vocabulary.buckets / _TILE_BYTES))
    salted_requests = asked.withColumn(
        "tile", expr(f"pmod(xxhash64(portion), {num_tiles})")
    )
    bucket_expr = (
        f"shiftright(crc32(token) * {vocabulary.buckets}, {_HASH_BITS}) AS bucket"
    )
    replicated_vocab = vocabulary.ranked.selectExpr(
        "*", bucket_expr, f"explode(sequence(0L, {num_tiles - 1})) AS tile"
    )
    cogrouped = salted_requests.groupBy("bucket", "tile").cogroup(
        replicated_vocab.groupBy("bucket", "tile")
    )
    return cogrouped.applyInArrow(
        resolve_requests, "portion bigint, bucket bigint, found binary"
    )


def _lookup_ranks(ranked: pa.Table, tokens: pa.Array, default_rank: int) -> np.ndarray:
    indices = pc.index_in(tokens, ranked["token"].combine_chunks().cast(tokens.type))
    return pc.fill_null(
        ranked["rank"].combine_chunks().take(indices), default_rank
    ).to_numpy()
