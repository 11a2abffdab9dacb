"""Language identification with a byte-level convolutional network.

The network embeds a fixed-length window of bytes, applies convolution filters of several widths,
max-pools each filter's output and produces class probabilities with a softmax. Windows cover the whole
text, and a document's probabilities are the mean over its windows, weighted by byte length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from shoptrail.llm.arrays import chunks, lengths_to_offsets, concat_ranges
from shoptrail.llm.frames import (
    ID_ONLY,
    Columns,
    annotate,
    carried,
    text,
    unpack_passthrough,
)
from shoptrail.llm.learning import optimize_adam, softmax
from shoptrail.llm.texts import Texts

UNDETERMINED = "und"

_WINDOW_SIZE = 128
_FILTER_WIDTHS = (2, 3, 5)
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_EMBEDDING_DIM = 8
_PAD_BYTE = 0xFF
_WINDOW_BATCH_SIZE = 96
_WINDOWS_PER_SAMPLED_TEXT = 4
_MAX_LANGUAGES = 1_000
_LETTER_PATTERN = r"\p{L}"


class ByteNetwork(NamedTuple):
    """Network weights. All filters share one matrix, with the narrower ones zero-padded at the end."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def drawn(
        cls, rng: np.random.Generator, filters_per_width: int, num_classes: int
    ) -> "ByteNetwork":
        """Create an untrained network with randomly initialized weights."""
        num_filters = filters_per_width * len(_FILTER_WIDTHS)
        weights = (
            rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
            rng.normal(0, 0.2, (_MAX_FILTER_WIDTH * _EMBEDDING_DIM, num_filters))
            * _width_mask(num_filters),
            np.zeros(num_filters),
            rng.normal(0, 0.1, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window, using small batches that fit in the CPU cache."""
        pooled = [
            self._convolve(windows[chunk])[1].max(0)
            for chunk in chunks(len(windows), 16)
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradients of the mean cross-entropy, backpropagated through each filter's argmax."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(0)
        window_idx = np.arange(len(windows))[:, None]
        hidden, grad_logits = self._classify(feature_maps.max(0))
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_hidden = (grad_logits @ self.output.T) * (hidden > 0)
        grad_filters = np.einsum(
            "wf,wfp->pf", grad_hidden, patches[max_positions, window_idx]
        ) * _width_mask(hidden.shape[1])
        patch_bytes = windows[
            window_idx[:, :, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ].ravel()
        grad_patches = (grad_hidden[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = np.stack(
            [np.bincount(patch_bytes, column, 256) for column in grad_patches.T], 1
        )
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            grad_hidden.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position and window."""
        embedded = self.embedding.take(windows, 0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, 1)[
            :, ::_EMBEDDING_DIM
        ].swapaxes(0, 1)
        feature_maps = (
            patches.reshape(-1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM) @ self.filters
        )
        return patches, feature_maps.reshape(_WINDOW_SIZE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.output + self.output_bias)


class LanguageModel(NamedTuple):
    """A trained network and the language label of each class."""

    network: ByteNetwork
    languages: list[str]


def fit_language_classifier(
    docs: DataFrame,
    max_windows: int = 60_000,
    filters_per_width: int = 16,
    steps: int = 700,
) -> LanguageModel:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    The network is fitted on at most ``max_windows`` distinct windows, taken from anywhere in the texts
    and roughly balanced across languages. Sampling is hash-based, so the result does not depend on
    row order. If no document qualifies, the model labels every text as undetermined.
    """
    sample = _sample_windows(docs, max_windows)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    network = ByteNetwork.drawn(rng, filters_per_width, max(len(languages), 1))
    if len(languages) > 1:
        windows, _, _ = _split_into_windows(Texts.of(sample["window"].combine_chunks()))
        sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
        batches = iter(
            rng.choice(len(labels), (steps, _WINDOW_BATCH_SIZE), p=sampling_probs)
        )

        def compute_gradients() -> ByteNetwork:
            batch = next(batches)
            return network.gradients(windows[batch], labels[batch])

        optimize_adam(network, compute_gradients, steps, rate=0.02)
    return LanguageModel(network, languages.tolist())


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Predict each document's most likely language (``lang_pred``) and its probability (``score``).

    Texts that are null, empty or contain no letters are labelled ``und`` with score 0. Ties are
    broken by language name in ascending order.
    """
    languages = pa.array(model.languages or [UNDETERMINED])

    def predict(texts: Texts) -> Columns:
        windows, sizes, offsets = _split_into_windows(texts)
        weighted_probs = (
            model.network.probabilities(windows) * np.maximum(sizes, 1.0)[:, None]
        )
        scores = np.add.reduceat(weighted_probs, offsets[:-1])
        return {
            "language": languages.take(scores.argmax(1)),
            "chance": scores.max(1) / scores.sum(1),
        }

    is_classifiable = text().rlike(_LETTER_PATTERN) & lit(bool(model.languages))
    rows = docs.select(carried(keep), is_classifiable.alias("decidable"), text())
    return unpack_passthrough(
        annotate(rows, predict, "language string, chance double"),
        lang_pred=f"if(decidable, language, '{UNDETERMINED}')",
        score="if(decidable, chance, 0d)",
    )


def _split_into_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows, their sizes excluding overlap and padding, and each text's window offset.

    Consecutive windows overlap by ``_MAX_FILTER_WIDTH - 1`` bytes.
    """
    window_counts = np.maximum(1, -(-np.diff(texts.offsets) // _WINDOW_SIZE))
    starts = np.repeat(
        texts.offsets[:-1], window_counts
    ) + _WINDOW_SIZE * concat_ranges(np.zeros_like(window_counts), window_counts)
    remaining = np.repeat(texts.offsets[1:], window_counts) - starts
    width = _WINDOW_SIZE + _MAX_FILTER_WIDTH - 1
    windows = sliding_window_view(np.pad(texts.lower().codes, (0, width)), width)[
        starts
    ]
    windows[np.arange(width) >= remaining[:, None]] = _PAD_BYTE
    return (
        windows,
        np.minimum(remaining, _WINDOW_SIZE),
        lengths_to_offsets(window_counts),
    )


def _width_mask(num_filters: int) -> np.ndarray:
    widths = np.repeat(_FILTER_WIDTHS, num_filters // len(_FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    )


def _sample_windows(docs: DataFrame, max_windows: int) -> pa.Table:
    """Sample ``lang`` and ``window`` rows, truncating every other window to simulate short texts."""
    labelled = docs.select(col("lang").cast("string"), text()).where("lang IS NOT NULL")
    lang_counts = labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values; is it the right column?"
        )
    texts_per_lang = max_windows / _WINDOWS_PER_SAMPLED_TEXT / max(len(lang_counts), 1)
    fractions = create_map(
        *(
            lit(item)
            for lang, count in lang_counts
            for item in (lang, texts_per_lang / count)
        )
    )
    sample_hash = pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40)
    size_expr = f"if(n % 2 = 0, {_WINDOW_SIZE}, 4 + int(pmod(xxhash64(n, seed), {_WINDOW_SIZE // 2})))"
    start_expr = (
        f"int(pmod(xxhash64(seed, n), greatest(1, length(bytes) - {size_expr} + 1)))"
    )
    return (
        labelled.where(
            (sample_hash < fractions.cast("map<string, double>")[col("lang")])
            & text().rlike(_LETTER_PATTERN)
        )
        .selectExpr("lang", "binary(text) AS bytes", "xxhash64(text) AS seed")
        .selectExpr("*", f"explode(sequence(1, {_WINDOWS_PER_SAMPLED_TEXT})) AS n")
        .selectExpr(
            "lang", f"substring(bytes, 1 + {start_expr}, {size_expr}) AS window"
        )
        .distinct()
        .orderBy(xxhash64("window"), "lang")
        .limit(max_windows)
        .toArrow()
    )
