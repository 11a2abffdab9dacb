"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Features cover a line's composition, that of the adjacent lines, and the length of the line and its
document. A document's score is the length-weighted mean of its lines' probabilities of being good,
so neither a clean header on junk nor a single noisy line in prose dominates the result.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shoptrail.llm.arrays import (
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_bounds,
)
from shoptrail.llm.crf import ChainModel, fit_crf
from shoptrail.llm.frames import (
    ID_ONLY,
    Columns,
    annotate,
    carried,
    text,
    unpack_passthrough,
)
from shoptrail.llm.texts import WHITESPACE, Texts

# Byte classes used for line features. All remaining bytes fall into an extra class for symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITESPACE,
    b".?",
    b",;:'\"()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = (2, 4, 6, 10, 20)

# A line's feature vector holds byte and word ratios, followed by three length features.
_NUM_RATIO_FEATURES = 2 * _NUM_BYTE_CLASSES + len(_WORD_LENGTH_BINS) + 3
_NUM_FEATURES = _NUM_RATIO_FEATURES + 3

# Ratios are noisy on short lines. At this word count, a line's ratios get half weight.
_FEW_WORDS = 16


class QualityModel(NamedTuple):
    """A trained CRF with the mean and scale used to standardise its line features."""

    chain: ChainModel
    centre: np.ndarray
    spread: np.ndarray


class _Lines(NamedTuple):
    """The non-blank lines of a batch. Text ``n`` has the lines ``offsets[n] .. offsets[n + 1] - 1``."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    lines_per_document: int = 32,
) -> QualityModel:
    """Fit a model on documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Training uses a hash-based sample of at most ``max_documents`` documents and at most
    ``lines_per_document`` evenly spaced lines from each. Lines inherit their document's label, and
    documents are concatenated in pairs so that the CRF also sees label transitions within a sequence.
    Null and invalid labels are ignored, and an id with both labels counts as bad. With no labels,
    every line is equally likely to be good or bad.
    """
    features, line_counts, doc_labels = _sample_lines(
        docs, labels, max_documents, lines_per_document
    )
    observed = features if len(features) else np.zeros((1, _NUM_FEATURES))
    mean = observed.mean(0)
    scale = observed.std(0) + 0.05
    is_start = run_start_mask(
        offsets_to_row_indices(lengths_to_offsets(line_counts)) // 2
    )
    crf_features = _add_context_features(
        _standardise_features(features, mean, scale), is_start
    )
    return QualityModel(
        fit_crf(crf_features, is_start, np.repeat(doc_labels, line_counts)), mean, scale
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Return each document's ``score`` from 0 to 1 and the ``line_scores`` of its non-blank lines.

    Null, empty and blank texts score 0.
    """
    return unpack_passthrough(
        _score_documents(docs, model, keep), score="score", line_scores="line_scores"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    return unpack_passthrough(
        _score_documents(docs, model, docs.columns).where(col("score") >= min_score)
    )


def _score_documents(
    docs: DataFrame, model: QualityModel, keep: Sequence[str]
) -> DataFrame:
    def score_batch(texts: Texts) -> Columns:
        lines = _lines(texts)
        doc_indices = offsets_to_row_indices(lines.offsets)
        is_start = run_start_mask(doc_indices)
        crf_features = _add_context_features(
            _standardise_features(lines.features, model.centre, model.spread), is_start
        )
        line_scores = np.minimum(model.chain.marginals(crf_features, is_start), 1)
        good_bytes = np.bincount(doc_indices, line_scores * lines.lengths, len(texts))
        total_bytes = np.bincount(doc_indices, lines.lengths, len(texts))
        return {
            "score": good_bytes / np.maximum(total_bytes, 1),
            "line_scores": to_list_array(line_scores, lines.offsets),
        }

    return annotate(
        docs.select(carried(keep), text()),
        score_batch,
        "score double, line_scores array<double>",
    )


def _lines(texts: Texts) -> _Lines:
    words = texts.words()
    byte_classes = texts.classify(_BYTE_TO_CLASS)
    line_breaks = np.union1d(np.flatnonzero(texts.codes == ord("\n")), texts.offsets)
    is_line_start = np.zeros(len(words.ids) + 1, bool)
    is_line_start[np.searchsorted(words.byte_starts, line_breaks)] = True
    first, last = run_bounds(is_line_start[:-1])
    starts = words.byte_starts[first]
    ends = words.byte_ends[last]
    word_counts = last - first + 1
    offsets = np.searchsorted(first, words.offsets)
    word_to_line = offsets_to_row_indices(lengths_to_offsets(word_counts))
    byte_to_line = offsets_to_row_indices(lengths_to_offsets(ends - starts))

    def compute_class_ratios(
        line_indices: np.ndarray, class_ids: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            line_indices * num_classes + class_ids, minlength=len(first) * num_classes
        ).reshape(-1, num_classes)
        return counts / counts.sum(1, keepdims=True)

    def compute_repeat_ratio(is_repeat: np.ndarray) -> np.ndarray:
        """Return each line's fraction of repeated words, ignoring one repeat as a possible typo."""
        return (
            np.maximum(np.bincount(word_to_line, is_repeat, len(first)) - 1, 0)
            / word_counts
        )

    sorted_word_keys = np.sort(word_to_line << 32 | words.ids)
    is_adjacent_repeat = ~(run_start_mask(words.ids) | is_line_start[:-1])
    length_bins = np.digitize(words.byte_ends - words.byte_starts, _WORD_LENGTH_BINS)
    features = [
        compute_class_ratios(
            byte_to_line,
            byte_classes[concat_ranges(starts, ends - starts)],
            _NUM_BYTE_CLASSES,
        ),
        compute_class_ratios(
            word_to_line, byte_classes[words.byte_ends - 1], _NUM_BYTE_CLASSES
        ),
        compute_class_ratios(word_to_line, length_bins, len(_WORD_LENGTH_BINS) + 1),
        compute_repeat_ratio(is_adjacent_repeat),
        compute_repeat_ratio(~run_start_mask(sorted_word_keys)),
        _FEW_WORDS / (_FEW_WORDS + words.per_text()[offsets_to_row_indices(offsets)]),
        np.log(word_counts),
        1 / word_counts,
    ]
    return _Lines(np.column_stack(features), ends - starts, offsets)


def _standardise_features(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardise features, shrinking ratios toward the mean more strongly for shorter lines."""
    standardised = (features - mean) / scale
    inverse_word_counts = features[:, -1:]
    standardised[:, :_NUM_RATIO_FEATURES] /= 1 + _FEW_WORDS * inverse_word_counts
    return standardised


def _add_context_features(features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Add a bias term and the down-weighted features of adjacent lines in the same sequence."""
    previous = np.roll(features, 1, 0) * ~is_start[:, None]
    following = np.roll(features * ~is_start[:, None], -1, 0)
    return np.column_stack(
        [np.ones(len(features)), features, previous / 4, following / 4]
    )


def _sample_lines(
    docs: DataFrame, labels: DataFrame, max_documents: int, lines_per_document: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sampled lines' features, the sampled line count per document, and the document labels."""

    def sample_batch(texts: Texts) -> Columns:
        lines = _lines(texts)
        line_counts = np.diff(lines.offsets)
        sample_sizes = np.minimum(line_counts, lines_per_document)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(sample_sizes))
        sample_indices = concat_ranges(np.zeros_like(sample_sizes), sample_sizes)
        line_indices = (
            lines.offsets[doc_indices]
            + sample_indices * line_counts[doc_indices] // sample_sizes[doc_indices]
        )
        return {
            "features": to_list_array(
                lines.features[line_indices].ravel(),
                lengths_to_offsets(sample_sizes * _NUM_FEATURES),
            )
        }

    sampled_labels = (
        labels.selectExpr("doc_id", "try_cast(quality AS int) AS quality")
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    ranked = labelled_docs.select(
        xxhash64("doc_id", "text").alias("rank"), "quality", "text"
    )
    sample = (
        annotate(ranked, sample_batch, "features array<double>")
        .orderBy("rank")
        .limit(max_documents)
    )
    table = sample.toArrow()
    features = table["features"].combine_chunks()
    counts = features.value_lengths().to_numpy() // _NUM_FEATURES
    return (
        features.flatten().to_numpy().reshape(-1, _NUM_FEATURES),
        counts,
        table["quality"].to_numpy(),
    )
