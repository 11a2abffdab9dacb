"""Tests for suffix arrays and benchmark contamination detection."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from shoptrail.llm.suffix_array import SuffixArray
from tests.llm.brute_force import contamination, sha256
from tests.llm.samples import make_documents_df, edge_case_rows, generate_text, words
from tests.support import assert_rows, make_df

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.lists(st.integers(0, 2), max_size=120)


@settings(deadline=None, database=None)
@given(SYMBOLS, st.integers(1, 3), SYMBOLS.filter(len))
def test_suffix_array_matches_linear_scan(body, repeats, pattern):
    symbols = body * repeats + [1 << 20]
    index = SuffixArray(np.array(symbols))
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )

    def find_prefix_offsets(length: int) -> list[int]:
        return [
            n
            for n in range(len(symbols))
            if symbols[n : n + length] == pattern[:length]
        ]

    lengths, offsets = index.longest_matches(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    assert lengths[0] == max(
        length for length in range(len(pattern) + 1) if find_prefix_offsets(length)
    )
    (low,), (high,) = index.slots(np.array(pattern), np.array([0]), lengths)
    assert (
        offsets[0] in find_prefix_offsets(lengths[0]) == sorted(index.order[low:high])
    )


@pytest.mark.parametrize("block_bytes", [700, 10**6])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)

    def generate_random_text(word_limit: int) -> str:
        return "".join(
            rng.choices(["a ", "B, ", "b\n", "é-"], k=rng.randrange(3, word_limit))
        )

    rows = [*((n, generate_random_text(60)) for n in range(150)), *edge_case_rows()]
    items = [
        *((n % 20, generate_random_text(12)) for n in range(25)),
        (30, "One!"),
        (30, "One!"),
        (31, "ha " * 30),
    ]
    items += [(32, None), (33, "..."), (None, generate_text(50, "no id"))]
    result = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        6,
        block_bytes=block_bytes,
    )
    item_ids_expr = "array_sort(array_distinct(cast(matches.item_id AS array<int>)))"
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            sorted(ids, key=lambda item: (item is None, item)),
            0 < 20 * n_hit >= n_words,
        )
        for (doc_id, _), (n_words, n_hit, ids) in zip(
            rows, contamination([text for _, text in rows], items, 6)
        )
    ]
    assert_rows(
        result.selectExpr("doc_id", "n_words", "n_hit", item_ids_expr, "contaminated"),
        expected,
    )


def test_drops_at_five_percent_overlap_without_matching_across_documents(spark):
    item_words = words(20, "item")
    rows = [
        (1, " ".join(words(247, 1) + item_words[:13])),
        (2, " ".join(words(248, 2) + item_words[:13])),
        (3, " ".join(item_words[:12])),
        (4, " ".join(item_words[12:])),
        *edge_case_rows(),
    ]
    docs = make_documents_df(spark, rows, partitions=1)
    clean = drop_contaminated(
        docs, make_df(spark, ITEMS_SCHEMA, [(0, " ".join(item_words))])
    )
    assert clean.dtypes == docs.dtypes
    assert_rows(clean.select("doc_id", "text"), rows[1:])


def test_finds_longest_match_across_shards(spark):
    docs = make_documents_df(
        spark, [(1, "x b c y"), (2, "y y B, c d z"), (3, "a b"), (4, None)]
    )
    items = make_df(spark, ITEMS_SCHEMA, [(7, "a b c d e"), (8, "nothing here")])
    assert_rows(longest_matches(docs, items), [("7", 3, 2, 2, 1)])


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert_rows(
        find_contamination(
            make_documents_df(spark, [(1, "a")]), make_df(spark, ITEMS_SCHEMA, [])
        ),
        [(1, [], 1, 0, False)],
    )


def test_contamination_report_on_sample_corpus(spark, corpus_dir, corpus, corpus_table):
    items = [(str(row["item_id"]), row["text"]) for row in corpus_table("benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(ids))),
            0 < 20 * n_hit >= n_words,
        )
        for (doc_id, _), (n_words, n_hit, ids) in zip(
            corpus, contamination([text for _, text in corpus], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, corpus_dir), expected)
