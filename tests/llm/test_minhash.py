"""Tests for MinHash near-duplicate detection."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import minhash, queries
from shoptrail.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from shoptrail.llm.texts import Texts
from tests.llm.brute_force import near_duplicates
from tests.llm.samples import make_documents_df, edge_case_rows, generate_text, words
from tests.support import assert_rows


def make_numbered_text(start: int, end: int, prefix: object = "w") -> str:
    return " ".join(f"{prefix}.{n}" for n in range(start, end))


@pytest.mark.parametrize("bits", [1, 2, 4, 16])
def test_jaccard_estimate_corrects_for_hash_collisions(spark, bits):
    hasher = MinHash(bits=bits)
    texts = [
        make_numbered_text(start, start + 154, trial)
        for trial in range(60)
        for start in (0, 50, 500)
    ]
    signatures = np.array(
        hasher.sketch(Texts.of(pa.array(texts)))["signature"].to_pylist()
    )
    assert signatures.shape[1] == -(-200 * bits // 64)
    means = [
        hasher.estimate(signatures[::3], signatures[offset::3]).mean()
        for offset in range(3)
    ]
    assert means == pytest.approx([1, 0.5, 0], abs=0.03)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    at_threshold = [
        (1, make_numbered_text(0, 104)),
        (2, make_numbered_text(0, 79).upper()),
    ]
    just_below = [
        (3, make_numbered_text(0, 104, "x")),
        (4, make_numbered_text(0, 78, "x")),
    ]
    chain = [(50 - n, make_numbered_text(10 * n, 10 * n + 104, "y")) for n in range(30)]
    groups = near_duplicate_groups(
        make_documents_df(spark, at_threshold + just_below + chain)
    )
    expected = [
        (1, 100, 1, True),
        (2, 75, 1, False),
        (3, 100, 3, True),
        (4, 74, 4, True),
    ]
    assert_rows(
        groups, expected + [(doc_id, 100, 21, doc_id == 21) for doc_id, _ in chain]
    )


def test_large_clusters_near_threshold_match_brute_force(strained_spark, monkeypatch):
    monkeypatch.setattr(minhash, "_FIRST_TILE", 4)
    monkeypatch.setattr(minhash, "_SECOND_TILE", 16)
    rng, rows = random.Random(0), edge_case_rows()
    for n in range(300):
        edited = words(120, n % 2)
        for position in rng.sample(range(120), rng.randint(1, 6)):
            edited[position] = "edit"
        rows.append((n, " ".join(edited)))
    assert_rows(
        near_duplicate_groups(make_documents_df(strained_spark, rows)),
        near_duplicates(rows),
    )


def test_finds_pairs_when_neither_document_matches_bucket_centre(spark, monkeypatch):
    """With a single bucket and a tiny first tile size, most pairs are only compared in the second pass."""
    monkeypatch.setattr(minhash, "_FIRST_TILE", 1)
    hasher = MinHash(bands=1, rows_per_band=1)
    rows = [
        (n, f"{generate_text(200, 'common')} {generate_text(60, n // 2)} {n}")
        for n in range(20)
    ]
    buckets = hasher.sketch(Texts.of(pa.array([text for _, text in rows])))[
        "buckets"
    ].to_pylist()
    bucket_rows = [
        row
        for row, bucket in zip(rows, buckets)
        if bucket == max(buckets, key=buckets.count)
    ]
    assert len(bucket_rows) >= 8
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, bucket_rows), hasher),
        near_duplicates(bucket_rows),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    similar_rows = [
        (5, generate_text(90, 1)),
        (5, generate_text(90, 1) + " x"),
        (None, generate_text(90, 2)),
        (None, generate_text(90, 2) + " x"),
    ]
    docs = make_documents_df(
        spark,
        [
            *edge_case_rows(),
            *similar_rows,
            *((10 + n, generate_text(30, "hot")) for n in range(500)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        5,
        None,
        10,
        900,
        901,
        902,
        903,
        904,
        906,
        907,
        908,
        909,
        910,
        911,
        912,
        912,
        None,
        None,
    ]
    assert_rows(
        deduplicated.select("doc_id", "key"),
        [(doc_id, "theirs") for doc_id in expected],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, rows)), near_duplicates(rows)
    )


def test_query_matches_brute_force_on_sample_corpus(spark, corpus_dir, corpus):
    assert_rows(
        queries.near_duplicate_documents(spark, corpus_dir), near_duplicates(corpus)
    )
