"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

Texts are tokenized on whitespace, with ASCII letters lowercased and one end token per text.

Tokens are ranked by frequency and split into classes of roughly equal probability mass. The first
softmax predicts the class, and each subsequent one narrows the candidates by a factor of 32 until one
token remains. Tree depth therefore scales with the vocabulary, and every token has its own output; all
unknown tokens share one extra output. Each softmax sums rows of a shared weight table, indexed by
hashed n-gram and skip-gram features of the context.

Training runs for one epoch in a few synchronised stages: each task runs SGD on its own shard of a
stage, and Spark averages the weight deltas row by row. Documents are sharded and ordered by hash, so
the model is independent of the cluster and of the input partitioning.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shoptrail.llm.arrays import (
    to_list_array,
    run_start_mask,
    chained,
    chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from shoptrail.llm.frames import ID_ONLY, Columns, unpack_passthrough
from shoptrail.llm.vocabulary import (
    TokenizedTexts,
    Vocabulary,
    to_binary,
    count_vocabulary,
    from_binary,
    smallest_int_dtype,
    map_ranks,
    tokenize_texts,
)
from shoptrail.operators.joins import union_by_name
from shoptrail.session import default_settings
from shoptrail.storage.scratch import materialize, release

# Additive smoothing applied to every token count, including that of the unknown token.
SMOOTHING = 0.1

# Context offsets of each feature: the bigram, the trigram and two skip-grams.
_FEATURES = ((1,), (1, 2), (2,), (3,))

# Number of branches per softmax node.
_FAN_OUT_BITS = 5
_FAN_OUT = 1 << _FAN_OUT_BITS

# A class's root node rarely uses all its branches, so it is scored at the smallest of these widths that fits.
_WIDTHS = np.array([_FAN_OUT // 4, _FAN_OUT // 2, _FAN_OUT])

# Within this size range the table has one row per distinct token; it grows further to keep one row per node.
_SMALL_TABLE_BITS = 17, 19

_ROWS_PER_BLOCK = 1 << 13
_TOKENS_PER_SHUFFLE = 1 << 19
_TOKEN_BATCH_SIZE = 2048

# Compute hashes and tree paths for a few whole mini-batches at a time to keep the arrays small.
_TOKENS_PER_CHUNK = 8 * _TOKEN_BATCH_SIZE

# Most tokens fall in the top ranks, so their class and count use a lookup table instead of a binary search.
_LISTED_RANKS = 1 << 16

# Weights and their deltas are serialized as float16, in blocks of rows starting at row index `first`.
_BLOCK_SCHEMA = "first bigint, uses binary, weights binary"

# With Spark's default, a task would receive the whole table as one Arrow batch and buffer it several times.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

# A row's learning rate is _RATE / sqrt(_HEAD_START + its usage count), capped so that one update moves
# it by at most _LARGEST_STEP, even if all gradients in the mini-batch point in the same direction.
_RATE, _HEAD_START, _LARGEST_STEP = 0.4, 8, 1.5

# The assumed curvature of the loss along one weight: p * (1 - p) for a typical branch.
_CURVATURE = 0.05

# Target number of tokens per shard, and minimum number of shards per stage.
_SHARD_TOKENS, _FEWEST_SHARDS = 4_000_000, 4


class _Choice(NamedTuple):
    """Softmax inputs for the tokens at positions ``places``: weight rows, bias rows and target branches."""

    places: np.ndarray
    rows: np.ndarray
    bias_rows: np.ndarray
    branches: np.ndarray
    biases: np.ndarray

    def part(self, first: int, end: int) -> "_Choice":
        """Return the inputs for the token slice ``first:end``."""
        token_slice = slice(first, end)
        rows = self.rows[:, token_slice].astype(np.int64)
        return _Choice(
            self.places[token_slice],
            rows,
            self.bias_rows[token_slice],
            self.branches[token_slice],
            self.biases,
        )

    def narrowed(self, indices: np.ndarray, width: int) -> "_Choice":
        """Select the tokens at ``indices`` and the first ``width`` branches, for a table reshaped to that width."""
        positions, rows, bias_rows, branches = (
            field.take(indices, -1) for field in self[:-1]
        )
        return _Choice(
            positions,
            rows * np.int64(_FAN_OUT // width),
            bias_rows,
            branches,
            self.biases[:, :width].copy(),
        )

    def right_cells(self) -> np.ndarray:
        """Return the flat indices of the target branches in the token-by-branch matrix."""
        width = self.biases.shape[1]
        return np.arange(0, len(self.places) * width, width) + self.branches

    def weigh(
        self,
        weights: np.ndarray,
        exp_logits: np.ndarray,
        feature_buffers: Sequence[np.ndarray],
        bias: np.ndarray,
    ) -> np.ndarray:
        """Fill ``exp_logits``, ``feature_buffers`` and ``bias`` in place; return 1 / sum(exp_logits) per token.

        The caller supplies the buffers because allocating them per mini-batch would cost more than the arithmetic.
        """
        logits = weights.take(self.rows[0], 0, feature_buffers[0], "clip")
        for rows, buffer in zip(self.rows[1:], feature_buffers[1:]):
            logits = np.add(
                logits, weights.take(rows, 0, buffer, "clip"), out=exp_logits
            )
        np.add(
            logits, self.biases.take(self.bias_rows, 0, bias, "clip"), out=exp_logits
        )
        return (
            1
            / (
                np.exp(exp_logits, out=exp_logits)
                @ np.ones((exp_logits.shape[1], 1), np.float32)
            ).ravel()
        )


class _Softmax(NamedTuple):
    """Softmax outputs for the tokens at positions ``places``; ``right`` holds the target branch probabilities."""

    places: np.ndarray
    odds: np.ndarray
    scales: np.ndarray
    truth: tuple[np.ndarray, np.ndarray]
    right: np.ndarray

    @property
    def chances(self) -> np.ndarray:
        """The probability of each branch."""
        return self.odds * self.scales[:, None]


class _RankRanges:
    """Consecutive ranges of ranks."""

    def __init__(self, bounds: np.ndarray):
        self._bounds = bounds

    @functools.cached_property
    def _listed(self) -> np.ndarray:
        return np.searchsorted(self._bounds, np.arange(_LISTED_RANKS), "right") - 1

    def holding(self, ranks: np.ndarray) -> np.ndarray:
        """Return the index of the range containing each rank."""
        range_indices = self._listed.take(ranks, mode="clip")
        rare_positions = np.flatnonzero(ranks >= _LISTED_RANKS)
        range_indices[rare_positions] = (
            np.searchsorted(self._bounds, ranks[rare_positions], "right") - 1
        )
        return range_indices


class _TreeLayout:
    """The hierarchical softmax tree that tasks use alongside the weights. Each node covers a range of ranks.

    The biases alone give the unigram distribution. They are stored only for the few nodes in which a
    class or a run of equal counts ends; all other nodes are uniform over their branches.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, table_bits: int):
        self.table_bits = table_bits
        self.unknown = int(sizes.sum())
        self._runs = lengths_to_offsets(np.append(sizes, 1))
        self._masses = np.append(counts, 0) + SMOOTHING
        cumulative_mass = np.append(0, np.cumsum(self._masses * np.diff(self._runs)))
        self.all_mass, bounds = cumulative_mass[-1], [0]
        for remaining_classes in range(_FAN_OUT, 1, -1):
            assigned_mass = np.interp(bounds[-1], self._runs, cumulative_mass)
            split_rank = int(
                np.interp(
                    assigned_mass + (self.all_mass - assigned_mass) / remaining_classes,
                    cumulative_mass,
                    self._runs,
                )
            )
            bounds.append(min(max(split_rank, bounds[-1] + 1), self.unknown + 1))
        self._bounds = np.array([*bounds, self.unknown + 1])
        self._depths = np.searchsorted(_FAN_OUT ** np.arange(12), np.diff(self._bounds))
        self.height = 1 + int(self._depths.max())
        root_branch_counts = -(
            -np.diff(self._bounds) >> _FAN_OUT_BITS * np.maximum(self._depths - 1, 0)
        )
        self._widths = _WIDTHS[np.searchsorted(_WIDTHS, root_branch_counts)]
        self._class_bias = _branch_log_probs(
            np.interp(self._bounds, self._runs, cumulative_mass)
        )
        self._classes, self._equal_counts = _RankRanges(self._bounds), _RankRanges(
            self._runs
        )

        end_ranks = np.union1d(self._runs[1:], self._bounds[1:]) - 1
        self._uneven, self._biases = [], []
        for classes, start_ranks, shifts in self._nodes():
            limits = np.minimum(
                start_ranks + (_FAN_OUT << shifts), self._bounds[classes + 1]
            )
            nonuniform = np.flatnonzero(
                np.searchsorted(end_ranks, start_ranks)
                < np.searchsorted(end_ranks, limits)
            )
            branch_bounds = start_ranks[nonuniform, None] + (
                np.arange(_FAN_OUT + 1) << shifts[nonuniform, None]
            )
            log_probs = _branch_log_probs(
                np.interp(
                    np.minimum(branch_bounds, limits[nonuniform, None]),
                    self._runs,
                    cumulative_mass,
                )
            )
            self._uneven.append(nonuniform)
            self._biases.append(np.vstack([np.zeros(_FAN_OUT, np.float32), log_probs]))

    def masses(self, ranks: np.ndarray) -> np.ndarray:
        """Return the smoothed count of each token."""
        return self._masses.take(self._equal_counts.holding(ranks))

    def feature_rows(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each token's context features to row indices in the weight table."""
        rows = np.empty((len(_FEATURES), len(ranks)), np.int32)
        context_size = max(map(max, _FEATURES))
        seeds = mix64(np.arange(1, len(_FEATURES) + 1, dtype=np.uint64))
        for chunk in chunks(len(ranks), _TOKENS_PER_CHUNK):
            context_start = max(0, chunk.start - context_size)
            text_starts = (
                offsets[
                    slice(*np.searchsorted(offsets[:-1], [context_start, chunk.stop]))
                ]
                - context_start
            )
            history = [mix64((ranks[context_start : chunk.stop] + 1).astype(np.uint64))]
            for _ in range(context_size):
                history.append(np.roll(history[-1], 1))
                history[-1][text_starts] = 0
            for feature_index, lags in enumerate(_FEATURES):
                hashed = seeds[feature_index, None]
                for lag in lags:
                    hashed = chained(hashed, history[lag])
                rows[feature_index, chunk] = hashed[
                    chunk.start - context_start :
                ] >> np.uint64(64 - self.table_bits)
        return rows

    def choices(self, ranks: np.ndarray, feature_rows: np.ndarray) -> list[_Choice]:
        """Return the softmax inputs for each mini-batch, level by level from the class down to the target token."""
        levels = list(self._paths(ranks, np.ascontiguousarray(feature_rows)))
        batch_bounds = np.arange(0, len(ranks) + _TOKEN_BATCH_SIZE, _TOKEN_BATCH_SIZE)
        batches = zip(
            *(
                itertools.pairwise(np.searchsorted(level.places, batch_bounds).tolist())
                for level in levels
            )
        )
        return [
            level.part(first, end)
            for batch in batches
            for level, (first, end) in zip(levels, batch)
            if first < end
        ]

    def softmaxes(
        self, weights: np.ndarray, ranks: np.ndarray, feature_rows: np.ndarray
    ) -> Iterator[_Softmax]:
        """Yield the softmax outputs along the tokens' paths. Each result overwrites the previous one's ``odds``."""
        buffers = _allocate_batch_buffers(2)
        num_other_features = len(_FEATURES) - 1
        for chunk in chunks(len(ranks), _TOKENS_PER_CHUNK):
            for level in self._narrow_paths(
                ranks[chunk], np.ascontiguousarray(feature_rows[:, chunk])
            ):
                width = level.biases.shape[1]
                table = weights.reshape(-1, width)
                level_buffers = buffers.reshape(2, -1, width)
                for batch in chunks(len(level.places), level_buffers.shape[1]):
                    choice = level.part(batch.start, batch.stop)
                    exp_logits, scratch = level_buffers[:, : len(choice.places)]
                    scales = choice.weigh(
                        table,
                        exp_logits,
                        [exp_logits] + [scratch] * num_other_features,
                        scratch,
                    )
                    target_indices = (np.arange(len(exp_logits)), choice.branches)
                    target_probs = exp_logits.take(choice.right_cells()) * scales
                    yield _Softmax(
                        choice.places + chunk.start,
                        exp_logits,
                        scales,
                        target_indices,
                        target_probs,
                    )

    def _nodes(self) -> Iterator[tuple[np.ndarray, ...]]:
        """For each level below the classes, yield every node's class, start rank and log2 branch size."""
        for level in range(1, self.height):
            shifts = _FAN_OUT_BITS * np.maximum(self._depths - level, 0)
            node_counts = np.where(
                self._depths >= level,
                -(-np.diff(self._bounds) // (_FAN_OUT << shifts)),
                0,
            )
            classes = np.repeat(np.arange(_FAN_OUT), node_counts)
            index_in_class = concat_ranges(np.zeros_like(node_counts), node_counts)
            yield classes, self._bounds[classes] + index_in_class * (
                _FAN_OUT << shifts[classes]
            ), shifts[classes]

    @functools.cached_property
    def _levels(self) -> list[tuple[np.ndarray, ...]]:
        """Lookup tables per level: each class's first node, and each node's weight row offset and bias row."""
        levels = []
        for level, ((classes, start_ranks, _), nonuniform) in enumerate(
            zip(self._nodes(), self._uneven), 1
        ):
            row_offsets = mix64(
                (level * (self.unknown + 1) + start_ranks).astype(np.uint64)
            ) >> np.uint64(64 - self.table_bits)
            bias_rows = np.zeros(len(start_ranks), np.int32)
            bias_rows[nonuniform] = np.arange(1, len(nonuniform) + 1)
            levels.append(
                (
                    np.searchsorted(classes, np.arange(_FAN_OUT)),
                    row_offsets.astype(np.int32),
                    bias_rows,
                )
            )
        return levels

    def _paths(self, ranks: np.ndarray, feature_rows: np.ndarray) -> Iterator[_Choice]:
        """For each level, yield the softmax inputs for all tokens whose path reaches it."""
        positions = np.arange(len(ranks))
        classes = self._classes.holding(ranks)
        yield _Choice(
            positions,
            feature_rows,
            np.zeros_like(positions),
            classes,
            self._class_bias[None],
        )
        rank_in_class = ranks - self._bounds.take(classes)
        depths = self._depths.take(classes)
        for level, ((first_nodes, row_offsets, bias_rows), biases) in enumerate(
            zip(self._levels, self._biases), 1
        ):
            positions = np.flatnonzero(depths >= level)
            branches = rank_in_class.take(positions) >> (
                _FAN_OUT_BITS * (depths.take(positions) - level)
            )
            nodes = first_nodes.take(classes.take(positions)) + (
                branches >> _FAN_OUT_BITS
            )
            rows = (feature_rows.take(positions, 1) + row_offsets.take(nodes)) & (
                (1 << self.table_bits) - 1
            )
            yield _Choice(
                positions,
                rows,
                bias_rows.take(nodes),
                branches & (_FAN_OUT - 1),
                biases,
            )

    def _narrow_paths(
        self, ranks: np.ndarray, feature_rows: np.ndarray
    ) -> list[_Choice]:
        """Return :meth:`_paths`, with the level of the class root nodes split by width."""
        class_level, *lower_levels = self._paths(ranks, feature_rows)
        if lower_levels:
            widths = self._widths.take(
                class_level.branches.take(lower_levels[0].places)
            )
            lower_levels[:1] = [
                lower_levels[0].narrowed(np.flatnonzero(widths == width), width)
                for width in _WIDTHS
            ]
        return [class_level, *lower_levels]


class MaxEntModel(NamedTuple):
    """A trained model. The rare tokens of its ``vocabulary`` stay in a table."""

    layout: _TreeLayout
    weights: np.ndarray
    vocabulary: Vocabulary
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    table_bits: int | None = None,
    stages: int = 4,
    common_tokens: int = 1 << 18,
) -> MaxEntModel:
    """Build the vocabulary and train on every token of every document, including duplicate rows.

    Every task holds the weight table, which has ``2 ** table_bits`` rows of 128 bytes and by default
    grows with the vocabulary. At most ``common_tokens`` tokens are broadcast and the rest are
    joined; this does not affect the results. Empty input gives an empty vocabulary.
    """
    tokenized = tokenize_texts(docs, ID_ONLY)
    vocabulary = count_vocabulary(tokenized, common_tokens)
    num_tokens = int(vocabulary.counts @ vocabulary.sizes)
    vocab_size = int(vocabulary.sizes.sum())
    vocab_bits = int(np.clip(vocab_size.bit_length(), *_SMALL_TABLE_BITS))
    num_nodes = vocab_size // (_FAN_OUT - 1)
    table_bits = table_bits or max(vocab_bits, num_nodes.bit_length())
    layout = _TreeLayout(vocabulary.counts, vocabulary.sizes, table_bits)
    texts_df = _assign_training_stages(tokenized, vocabulary, stages)
    weights = _train(texts_df, layout, stages, num_tokens)
    release(texts_df)
    return MaxEntModel(layout, weights, vocabulary, num_tokens, vocab_size)


def score_texts(
    docs: DataFrame, model: MaxEntModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Compute each document's log10 probability (``score``) and smoothed unigram baseline (``base_score``).

    ``n_tokens`` counts its tokens and ``n_known`` those seen in training. A null or empty text is
    scored as just the end token.
    """
    layout = model.layout
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        [model.weights.astype(np.float16)]
    )

    def score_batch(ranks: np.ndarray, offsets: np.ndarray) -> Columns:
        probs = np.ones(len(ranks))
        for softmax in layout.softmaxes(
            _upcast_broadcast_weights(broadcast_weights.value),
            ranks,
            layout.feature_rows(ranks, offsets),
        ):
            np.multiply.at(probs, softmax.places, softmax.right.astype(float))
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                ranks != layout.unknown, offsets[:-1], dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(layout.masses(ranks) / layout.all_mass), offsets[:-1]
            ),
            "score": np.add.reduceat(np.log10(probs, out=probs), offsets[:-1]),
        }

    schema = "n_tokens bigint, n_known bigint, base_score double, score double"
    scored_df = map_ranks(
        tokenize_texts(docs, keep, model.vocabulary),
        model.vocabulary,
        score_batch,
        schema,
    )
    broadcast_weights.destroy()
    return unpack_passthrough(
        scored_df,
        n_tokens="n_tokens",
        n_known="n_known",
        base_score="base_score",
        score="score",
    )


def _branch_log_probs(cumulative_mass: np.ndarray) -> np.ndarray:
    """Return each branch's log probability, given the cumulative mass at a node's branch boundaries."""
    masses = np.maximum(np.diff(cumulative_mass), 1e-12)
    return np.log(masses / masses.sum(-1, keepdims=True)).astype(np.float32)


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute ``rows * factors[:, None]``, avoiding NumPy's slow broadcasting along short rows."""
    product = factors.repeat(_FAN_OUT).reshape(rows.shape)
    product *= rows
    return product


def _allocate_aligned_weights(rows: int) -> np.ndarray:
    """Allocate a zeroed weight table with rows aligned to cache lines."""
    padded = np.zeros((rows + 1) * _FAN_OUT, np.float32)
    offset = -(padded.ctypes.data // padded.itemsize) % _FAN_OUT
    return padded[offset : offset + rows * _FAN_OUT].reshape(rows, _FAN_OUT)


def _upcast_broadcast_weights(broadcast_value: list[np.ndarray]) -> np.ndarray:
    """Upcast the broadcast table from training's float16 to float32, replacing it in place once per worker."""
    if broadcast_value[0].dtype == np.float16:
        table = _allocate_aligned_weights(len(broadcast_value[0]))
        table[:] = broadcast_value[0]
        broadcast_value[0] = table
    return broadcast_value[0]


def _allocate_batch_buffers(num_buffers: int) -> np.ndarray:
    """Allocate buffers with one row per mini-batch token and one column per branch."""
    return _allocate_aligned_weights(num_buffers * _TOKEN_BATCH_SIZE).reshape(
        num_buffers, _TOKEN_BATCH_SIZE, _FAN_OUT
    )


def _assign_training_stages(
    tokenized: TokenizedTexts, vocabulary: Vocabulary, stages: int
) -> DataFrame:
    """Build a scratch table of each text's binary ``ranks``, ``stage``, and sharding and sort hash (``draw``)."""
    dtype = smallest_int_dtype(vocabulary.sizes.sum())

    def encode_ranks(ranks: np.ndarray, offsets: np.ndarray) -> Columns:
        return {
            "ranks": to_binary(ranks.astype(dtype), offsets),
            "listed": to_list_array(ranks, offsets),
        }

    stage = pmod(xxhash64("carried.doc_id"), lit(stages)).alias("stage")
    output_columns = "ranks", stage, xxhash64("carried.doc_id", "listed").alias("draw")
    return map_ranks(
        tokenized,
        vocabulary,
        encode_ranks,
        "ranks binary, listed array<bigint>",
        output_columns,
    )


def _train(
    texts_df: DataFrame, layout: _TreeLayout, stages: int, tokens: int
) -> np.ndarray:
    """Train in stages, updating each weight row along the usage-weighted mean of the shards' deltas."""
    num_shards, weight_dfs = (
        max(_FEWEST_SHARDS, math.ceil(tokens / stages / _SHARD_TOKENS)),
        [],
    )
    for stage in range(stages):
        stage_df = texts_df.where(col("stage") == stage).drop("stage")
        replicated_dfs = (
            df.selectExpr("*", f"explode(sequence(0, {num_shards - 1})) AS shard")
            for df in weight_dfs
        )
        sharded_df = union_by_name(
            stage_df.selectExpr("*", f"int(pmod(draw, {num_shards})) AS shard"),
            *replicated_dfs,
        )
        sharded_df = sharded_df.repartitionById(
            num_shards, col("shard")
        ).sortWithinPartitions(asc_nulls_first("draw"))
        deltas_df = sharded_df.mapInArrow(
            lambda batches: _descend(batches, layout), _BLOCK_SCHEMA
        )
        grouped_blocks = union_by_name(
            deltas_df.withColumn("shard", spark_partition_id()), *weight_dfs
        ).groupBy("first")
        with default_settings(texts_df.sparkSession, _SMALL_BATCH_CONF):
            previous_dfs, weight_dfs = weight_dfs, [
                materialize(
                    grouped_blocks.applyInArrow(_merged, _BLOCK_SCHEMA), "weights"
                )
            ]
        release(*previous_dfs)
    weights, _ = _assemble_weights(
        (block for df in weight_dfs for block in df.collect()), layout
    )
    release(*weight_dfs)
    return weights


def _serialize_block(first: int, weights: np.ndarray, uses: np.ndarray) -> Columns:
    return {
        "first": [first],
        "uses": [uses.tobytes()],
        "weights": [weights.astype(np.float16).tobytes()],
    }


def _deserialize_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["weights"], np.float16).reshape(
        -1, _FAN_OUT
    ), np.frombuffer(block["uses"], np.int64)


def _assemble_weights(
    blocks: Iterable[dict], layout: _TreeLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Assemble the weight table and per-row usage counts from blocks; missing blocks are left as zeros."""
    weights = _allocate_aligned_weights(1 << layout.table_bits)
    uses = np.zeros(1 << layout.table_bits, np.int64)
    for block in blocks:
        row_slice = slice(block["first"], block["first"] + _ROWS_PER_BLOCK)
        weights[row_slice], uses[row_slice] = _deserialize_block(block)
    return weights, uses


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all shards' deltas into one weight block. The record with a null ``shard`` holds the base weights.

    Plain averaging would discard most of what the shards learn about rarely used rows. The mean is therefore
    scaled from the estimated convergence of one shard's updates to that of all updates applied sequentially.
    Deltas are accumulated as they arrive, at a precision high enough that their order does not matter.
    """
    base_weights = 0
    prior_uses = 0
    total_uses = 0
    shard_counts = 0
    weighted_deltas = 0
    for block in (block for batch in batches for block in batch.to_pylist()):
        weights, uses = _deserialize_block(block)
        if block["shard"] is None:
            base_weights, prior_uses = weights, uses
        else:
            total_uses = total_uses + uses
            shard_counts = shard_counts + (uses > 0)
            weighted_deltas = weighted_deltas + uses[:, None] * weights
    clamped_uses = np.maximum(total_uses, 1)
    scale = _estimate_convergence(prior_uses, clamped_uses) / _estimate_convergence(
        prior_uses, clamped_uses / np.maximum(shard_counts, 1)
    )
    yield pa.record_batch(
        _serialize_block(
            block["first"],
            base_weights + weighted_deltas * (scale / clamped_uses)[:, None],
            prior_uses + total_uses,
        )
    )


def _estimate_convergence(prior_uses: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Estimate the fraction of the distance to its optimum that a row covers in ``uses`` more updates."""
    summed_rates = (
        2
        * _RATE
        * (np.sqrt(_HEAD_START + prior_uses + uses) - np.sqrt(_HEAD_START + prior_uses))
    )
    return -np.expm1(-_CURVATURE * summed_rates)


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch], layout: _TreeLayout
) -> Iterator[np.ndarray]:
    """Yield batches of examples (token rank and feature rows), independent of Arrow batch boundaries.

    The buffer is reused, so each batch overwrites the previous one.
    """
    buffer = np.empty(
        (_TOKENS_PER_SHUFFLE, 1 + len(_FEATURES)), smallest_int_dtype(layout.unknown)
    )
    num_buffered = 0
    for batch in batches:
        end_offsets = (
            lengths_to_offsets(pc.binary_length(batch["ranks"]).to_numpy())[1:]
            // buffer.itemsize
        )
        for first, last in zip(
            *run_bounds(run_start_mask(end_offsets // _TOKENS_PER_SHUFFLE))
        ):
            ranks, offsets = from_binary(batch["ranks"][first : last + 1], buffer.dtype)
            rows = layout.feature_rows(ranks, offsets)
            while chunk_size := min(
                len(ranks), len(buffer) - num_buffered, _TOKENS_PER_CHUNK
            ):
                np.stack(
                    [ranks[:chunk_size], *rows[:, :chunk_size]],
                    1,
                    buffer[num_buffered : num_buffered + chunk_size],
                )
                ranks = ranks[chunk_size:]
                rows = rows[:, chunk_size:]
                num_buffered = (num_buffered + chunk_size) % len(buffer)
                if not num_buffered:
                    yield buffer
    yield buffer[:num_buffered]


def _descend(
    batches: Iterator[pa.RecordBatch], layout: _TreeLayout
) -> Iterator[pa.RecordBatch]:
    """Run SGD on one shard and yield the weight deltas. Weight blocks must precede texts in the input.

    The task holds a single float32 copy of the table; the initial weights are kept as serialized blocks.
    """
    blocks, first_text_batches = {}, []
    for batch in batches:
        num_blocks = batch["ranks"].null_count
        blocks |= {block["first"]: block for block in batch[:num_blocks].to_pylist()}
        if num_blocks < len(batch):
            first_text_batches.append(batch[num_blocks:])
            break
    weights, uses = _assemble_weights(blocks.values(), layout)
    last_use = np.empty(len(uses), np.int32)
    buffers = _allocate_batch_buffers(2 + len(_FEATURES))
    rng = np.random.default_rng(0)
    for examples in _iter_example_batches(
        itertools.chain(first_text_batches, batches), layout
    ):
        max_uses = int(uses.max()) + len(examples) * len(_FEATURES) * layout.height
        uses, order = uses.astype(
            smallest_int_dtype(_HEAD_START + max_uses)
        ), rng.permutation(len(examples))
        for chunk in chunks(len(order), _TOKENS_PER_CHUNK):
            chunk_examples = examples.take(order[chunk], 0).T.copy()
            choices = layout.choices(chunk_examples[0], chunk_examples[1:])
            update_params = [
                _count_uses(choice.rows.ravel(), uses, last_use) for choice in choices
            ]
            for choice, (rates, duplicate_indices) in zip(choices, update_params):
                _update_weights(choice, rates, duplicate_indices, weights, buffers)
    for chunk in chunks(len(weights), _ROWS_PER_BLOCK):
        base_weights, prior_uses = (
            _deserialize_block(blocks.pop(chunk.start)) if blocks else (0, 0)
        )
        yield pa.record_batch(
            _serialize_block(
                chunk.start,
                weights[chunk] - base_weights,
                uses[chunk].astype(np.int64) - prior_uses,
            )
        )


def _count_uses(
    rows: np.ndarray, uses: np.ndarray, last_use: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Increment ``uses`` for ``rows``; return signed learning rates and the indices of all but each row's last use."""
    uses_before = uses.take(rows)
    np.add.at(uses, rows, uses.dtype.type(1))
    uses_after = uses.take(rows)
    occurrences = uses_after - uses_before
    decayed_rates = -_RATE / np.sqrt(_HEAD_START + uses_after, dtype=np.float32)
    (repeated_indices,) = (occurrences > 1).nonzero()
    last_use.put(repeated_rows := rows.take(repeated_indices), repeated_indices)
    duplicate_indices = repeated_indices.compress(
        last_use.take(repeated_rows) != repeated_indices
    )
    return (
        np.maximum(decayed_rates, -_LARGEST_STEP / occurrences.astype(np.float32)),
        duplicate_indices,
    )


def _update_weights(
    choice: _Choice,
    rates: np.ndarray,
    duplicate_indices: np.ndarray,
    weights: np.ndarray,
    buffers: np.ndarray,
) -> None:
    """Add the gradient times the signed learning rate to each weight row used by ``choice``.

    Rows can repeat, and ``np.add.at`` is slow even on flattened pairs of floats. One update per row is
    therefore assigned directly, and only those at ``duplicate_indices`` are scatter-added.
    """
    gradient, bias, *feature_buffers = buffers[:, : len(choice.places)]
    scales = choice.weigh(weights, gradient, feature_buffers, bias)
    gradient *= scales.repeat(_FAN_OUT).reshape(gradient.shape)
    np.subtract.at(gradient.ravel(), choice.right_cells(), np.float32(1))

    row_view = weights.view(f"V{weights[0].nbytes}")
    for rows, feature_rates, current_weights in zip(
        choice.rows, rates.reshape(choice.rows.shape), feature_buffers
    ):
        updated_weights = _scale_rows(gradient, feature_rates)
        updated_weights += current_weights
        row_view.put(rows, updated_weights.view(row_view.dtype), "clip")

    deltas = _scale_rows(
        gradient.take(duplicate_indices % len(gradient), 0),
        rates.take(duplicate_indices),
    )
    pairs_per_row = _FAN_OUT // 2
    flat_indices = (
        choice.rows.take(duplicate_indices) - np.arange(len(duplicate_indices))
    ) * pairs_per_row
    flat_indices = flat_indices.repeat(pairs_per_row) + np.arange(
        len(duplicate_indices) * pairs_per_row
    )
    np.add.at(
        weights.ravel().view(np.complex64),
        flat_indices,
        deltas.ravel().view(np.complex64),
    )
