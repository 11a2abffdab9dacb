"""Tests for the conditional random field (CRF) and CRF-based document quality scoring."""

import itertools
import zlib

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.crf import ChainModel
from shoptrail.llm.quality import drop_low_quality, fit_quality, score_quality
from tests.llm.samples import make_documents_df, edge_case_rows, generate_text, words
from tests.support import assert_rows, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def good(seed: int, lines: int = 4, length: int = 25) -> str:
    return "\n".join(
        generate_text(length, (seed, n)).capitalize() + "." for n in range(lines)
    )


def junk(seed: int, lines: int = 4, length: int = 25) -> str:
    """Spam that is made up for the tests."""
    return "\n".join("$$ ".join(words(length, (seed, n))).upper() for n in range(lines))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (good if n % 2 else junk)(n, 1 + n % 5, 5 + n % 41)) for n in range(200)
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (0, 1),
        (1, 1),
        (3, None),
        (5, 7),
        (None, 1),
        (900, 0),
        (999, 1),
    ]
    return fit_quality(
        make_documents_df(spark, rows + edge_case_rows()),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(11, 3))
    labels = rng.integers(2, size=11)
    is_start = np.isin(np.arange(11), [0, 1, 8])
    crf = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    all_paths = np.array(list(itertools.product((0, 1), repeat=11)))

    def weight(paths: np.ndarray) -> np.ndarray:
        return np.exp(
            paths @ features @ crf.weights
            + crf.transitions[np.roll(paths, 1, -1), paths] @ ~is_start
        )

    assert crf.marginals(features, is_start) == pytest.approx(
        weight(all_paths) @ all_paths / weight(all_paths).sum()
    )
    loss = np.log(weight(all_paths).sum() / weight(labels))
    for params, gradient in zip(crf, crf.gradients(features, is_start, labels)):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            numerical_gradient = (
                np.log(weight(all_paths).sum() / weight(labels)) - loss
            ) / 1e-6
            params[index] -= 1e-6
            assert 11 * gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [good(1, 1, 6), junk(2, 1, 40), good(3, 1, 6), good(4, 1, 6)]
    result = score_quality(
        make_documents_df(spark, [(1, "\n\n".join(lines))]), model
    ).first()
    assert [round(score) for score in result.line_scores] == [1, 0, 1, 1]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=list(map(len, lines)))
    )
    assert result.score < 0.5


def test_edge_cases_get_valid_scores_and_blank_text_scores_zero(spark, model):
    scores = score_quality(
        make_documents_df(spark, edge_case_rows()), model, keep=["text", "score"]
    ).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(row.score == 0 for row in scores if not (row.text or "").strip())
    assert_rows(
        score_quality(make_documents_df(spark, [(1, None)]), model), [(1, 0.0, [])]
    )


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    good_rows = [(1, good(500)), (1, good(500)), (None, good(501, 2_000))]
    docs = make_documents_df(spark, [*good_rows, (2, junk(502)), (3, None)])
    result = drop_low_quality(docs, model)
    assert result.dtypes == docs.dtypes
    assert_rows(
        result.select("doc_id", "text", "score"),
        [(*row, "theirs") for row in good_rows],
    )


def test_model_fitted_without_labels_returns_neutral_scores(spark):
    untrained_model = fit_quality(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert score_quality(make_documents_df(spark, []), untrained_model).count() == 0
    assert_rows(
        score_quality(make_documents_df(spark, [(1, "a\nb")]), untrained_model),
        [(1, 0.5, [0.5, 0.5])],
    )


def test_query_is_accurate_on_held_out_labels(spark, corpus_dir, corpus, corpus_table):
    report = {
        row.doc_id: row for row in queries.quality_scores(spark, corpus_dir).collect()
    }
    assert {n: row.held_out for n, row in report.items()} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n, _ in corpus
    }
    for quality in (0, 1):
        class_rows = [
            report[row["doc_id"]]
            for row in corpus_table("labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            > 0.9
        )


def test_filter_keeps_prose_truncated_mid_sentence(
    spark, corpus_dir, corpus, corpus_table
):
    good_ids = {row["doc_id"] for row in corpus_table("labels") if row["quality"] == 1}
    excerpts = [
        (n, " ".join(text.split()[3:63]))
        for n, text in corpus
        if n in good_ids and len(text) > 200
    ]
    filtered = drop_low_quality(
        make_documents_df(spark, excerpts), queries.quality_model(spark, corpus_dir)
    )
    assert filtered.count() > 0.98 * len(excerpts)


def test_filter_keeps_short_sentences_with_one_repeated_word(
    spark, corpus_dir, corpus, corpus_table
):
    good_ids = {row["doc_id"] for row in corpus_table("labels") if row["quality"] == 1}
    prefixes = [
        (n, text.replace(".", "").split()[:6]) for n, text in corpus if n in good_ids
    ]
    rows = [(n, " ".join(prefix[:3] + prefix[2:]) + ".") for n, prefix in prefixes]
    filtered = drop_low_quality(
        make_documents_df(spark, rows), queries.quality_model(spark, corpus_dir)
    )
    assert filtered.count() > 0.99 * len(rows)


def test_filter_drops_short_spam_when_trained_on_similar_examples(spark, model):
    rows = [(n, (good if n % 2 else junk)(700 + n, 1, 8)) for n in range(20)]
    assert_rows(
        drop_low_quality(make_documents_df(spark, rows), model).select(
            "doc_id", "text"
        ),
        rows[1::2],
    )
