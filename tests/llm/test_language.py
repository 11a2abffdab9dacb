"""Tests for language identification."""

import zlib

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.language import (
    ByteNetwork,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

LABELLED_SCHEMA = "text string, lang string"

# Syllables for synthetic languages. The first two differ only in letter order.
SYLLABLES = {"ab": "ta ke lo mi ru", "ba": "at ek ol im ur", "cy": "да не по ми ру"}


def generate_language_text(lang: str, count: int, seed: int) -> str:
    return generate_text(count, seed, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    counts = {"ab": 3_000, "ba": 300, "cy": 10}
    rows = [
        (generate_language_text(lang, 40, n), lang)
        for lang, count in counts.items()
        for n in range(count)
    ]
    rows += [
        (None, "xx"),
        ("123", "yy"),
        (generate_language_text("ab", 9, 0), None),
        rows[0],
    ]
    return fit_language_classifier(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows)),
        max_windows=2_000,
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.drawn(rng, 2, 3))
    )
    windows = rng.integers(97, 123, (5, 132), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[index] += 1e-7
        assert gradient[index] == pytest.approx(
            (compute_loss() - base_loss) / 1e-7, rel=1e-3
        )


def test_classifies_unseen_texts_in_common_and_rare_languages(spark, model):
    assert model.languages == ["ab", "ba", "cy"]
    rows = [
        (generate_language_text(lang, 12, -n), lang)
        for lang in SYLLABLES
        for n in range(1, 30)
    ]
    rows += [(text.upper(), lang) for text, lang in rows if text.isascii()]
    predicted = identify_languages(
        make_df(spark, LABELLED_SCHEMA, rows), model, keep=["lang"]
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predicted)


def test_prediction_aggregates_over_entire_text(spark, model):
    text = f"{generate_language_text('ab', 5_000, 1)} {generate_language_text('ba', 15_000, 2)}"
    result = identify_languages(make_documents_df(spark, [(1, text)]), model).first()
    assert result.lang_pred == "ba" and result.score == pytest.approx(0.75, abs=0.05)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 3 = 15 😀"), (2, "語")]
    result = identify_languages(
        make_documents_df(spark, rows), model, keep=["text", "score"]
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[1:] == ("und", 0)
        )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("a", "en")], ("en", 1.0))]
)
def test_empty_and_single_language_training_sets(spark, rows, expected):
    fitted = fit_language_classifier(make_df(spark, LABELLED_SCHEMA, rows))
    assert identify_languages(make_documents_df(spark, []), fitted).count() == 0
    assert_rows(
        identify_languages(make_documents_df(spark, [(1, "word")]), fitted),
        [(1, *expected)],
    )


def test_report_is_accurate_on_held_out_documents(spark, corpus_dir, corpus_table):
    labels = {row["doc_id"]: row["lang"] for row in corpus_table("documents")}
    report = queries.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        > 0.97
    )
