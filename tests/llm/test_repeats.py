"""Tests for repeated passage removal."""

import random

import pytest

from shoptrail.llm import queries
from shoptrail.llm.repeats import remove_repeats
from tests.llm.brute_force import sha256, remove_repeated_passages
from tests.llm.samples import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows


def assert_matches_brute_force(spark, rows: list[tuple], window_size: int) -> None:
    result = remove_repeats(make_documents_df(spark, rows), window_size).select(
        "doc_id", "n_words", "n_removed", "text"
    )
    expected = remove_repeated_passages([text for _, text in rows], window_size)
    assert_rows(
        result, [(doc_id, *values) for (doc_id, _), values in zip(rows, expected)]
    )


def test_removes_maximal_repeats_at_or_above_length_threshold(spark):
    short = generate_text(34, "short")
    at_threshold = generate_text(35, "enough")
    long = generate_text(90, "long")
    rows = [
        (1, f"A {short} B {at_threshold} C"),
        (2, at_threshold.replace(" ", "\n\t") + f" D {short}"),
        (3, f"{long} E {long}"),
        (4, at_threshold.upper()),
    ]
    result = remove_repeats(make_documents_df(spark, rows)).sort("doc_id").collect()
    assert [list(map(tuple, row.repeats)) for row in result] == [
        [(36, 71)],
        [(0, 35)],
        [(0, 90), (91, 181)],
        [],
    ]
    assert [row.text for row in result] == [
        f"A {short} B C",
        f"D {short}",
        "E",
        at_threshold.upper(),
    ]


@pytest.mark.parametrize("size", [5, 13, 35])
def test_highly_repetitive_texts_match_brute_force(strained_spark, size):
    """Anchors recur in many different contexts, so most repeats are not shared with the pivot."""
    rng = random.Random(size)
    blocks = [generate_text(rng.randint(1, size // 2), n) for n in range(9)]
    rows = [(n, " ".join(rng.choices(blocks, k=rng.randrange(25)))) for n in range(120)]
    assert_matches_brute_force(strained_spark, rows, size)


def test_edge_cases_and_skewed_passages_match_brute_force(spark):
    skewed_rows = [
        (
            n,
            f"{generate_text(n % 50, n)} {generate_text(40, 'hot')} {generate_text(n % 7, -n)}",
        )
        for n in range(400)
    ]
    duplicates = [(400 + n, generate_text(80, "copy")) for n in range(300)]
    assert_matches_brute_force(
        spark, [*skewed_rows, *duplicates, *edge_case_rows()], 35
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a b"), (3, "a b")]])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 35)


def test_query_matches_brute_force_on_sample_corpus(spark, corpus_dir, corpus):
    cleaned = remove_repeated_passages([text for _, text in corpus])
    expected = [
        (doc_id, n, n_removed, sha256(text))
        for (doc_id, _), (n, n_removed, text) in zip(corpus, cleaned)
    ]
    assert_rows(queries.repeated_passages(spark, corpus_dir), expected)
