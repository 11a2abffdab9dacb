"""Finding and redacting secrets. Every credential here is made up for the tests."""

import random

import pytest
from pyspark.sql.functions import array, col, expr, inline, lit

from shoptrail.llm import queries
from shoptrail.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    compute_rejection_thresholds,
)
from shoptrail.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.brute_force import pattern_spans, sha256
from tests.llm.samples import CONFLICTING_COLUMNS, make_documents_df, edge_case_rows
from tests.support import assert_rows, make_df, physical_plan

HEX = "3f9a0c71be52d84e6a1b07c9"
ACCESS = "AKIA" + "MADEUP00" * 2
BARE = "q7Vx2LmZ9aTr4KpW8nBc3YhD6sJf"
NON_RANDOM_STRINGS = [
    "internationalization",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "12345678901234567890123",
    "release-notes-for-version-2-of-the-shop",
    "test_that_orders_are_summed_per_user_2024",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "x1x1x1x1x1x1x1x1x1x1x1x1Z",
    "AbstractSingletonProxyFactoryBeanPostProcessor",
    "-" * 40,
]


def collect_secrets(spark, texts: list[str | None]) -> list[list[tuple]]:
    rows = find_secrets(make_documents_df(spark, list(enumerate(texts)))).collect()
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def generate_random_keys(count: int, length: int) -> list[str]:
    rng = random.Random(length)
    return [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ALPHABETS.values()
        for _ in range(count)
    ]


def test_pattern_spans_match_python_regex(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        *"=:\"' \n😀é",
        "short",
        HEX,
        ACCESS,
    ]
    rng = random.Random(0)
    texts = [
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
        *(text for _, text in edge_case_rows()),
        "token=token = abcdefgh",
        f"{HEX[1:]} {ACCESS[:-1]} secret:12345 secret:123456",
        f"😀 {HEX} " * 5_000,
    ]
    pattern_matches = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secrets(spark, texts)
    ]
    assert pattern_matches == list(map(pattern_spans, texts))


def test_detects_random_keys_without_context_and_ignores_non_random_strings(spark):
    keys = generate_random_keys(60, 24) + generate_random_keys(60, 64)
    spans = collect_secrets(
        spark, [f"é {token}." for token in keys + NON_RANDOM_STRINGS]
    )
    detected = [
        ("random", 2, 2 + len(key)) in doc_spans for key, doc_spans in zip(keys, spans)
    ]
    assert sum(detected) > 0.98 * len(keys)
    assert spans[len(keys) :] == [[]] * len(NON_RANDOM_STRINGS)


@pytest.mark.parametrize("length", [20, 40, 300])
def test_p_values_are_calibrated_for_random_keys(spark, length):
    keys = make_df(
        spark, "token string", [(key,) for key in generate_random_keys(250, length)]
    )
    p_values = (
        keys.select(run_randomness_tests(col("token"))["p_value"].alias("p"))
        .dropna()
        .toPandas()
        .p
    )
    assert 0.01 < (p_values < 0.05).mean() < 0.07
    assert (p_values < 0.01).mean() < 0.02


def test_randomness_tests_reject_biased_sorted_and_alternating_tokens(spark):
    biased = "0ff00f0fff000f0f" * 4
    ascending = "".join(sorted(ALPHABETS["hex"] * 4))
    alternating = "08192a3b4c5d6e7f" * 4
    tokens = make_df(spark, "token string", [(biased,), (ascending,), (alternating,)])
    assert all(
        row[0].p_value < 1e-6
        for row in tokens.select(run_randomness_tests(col("token"))).collect()
    )


def test_thresholds_follow_benjamini_hochberg_in_each_stratum(spark):
    rng = random.Random(1)
    biased = [
        "a1" + "".join(rng.choices(ALPHABETS["hex"], range(1, 17), k=62))
        for _ in range(200)
    ]
    tokens = make_df(
        spark,
        "token string",
        [(token,) for token in biased + generate_random_keys(100, 64)],
    )
    outcomes = tokens.select(
        inline(array(run_randomness_tests(col("token"))))
    ).toPandas()
    thresholds = compute_rejection_thresholds(tokens.union(tokens.limit(50)), 0.05)
    assert "hex 12" in thresholds
    for stratum, p_values in outcomes.groupby("stratum").p_value:
        ranked = enumerate(sorted(p_values), 1)
        exact_rejections = max(
            (rank for rank, p in ranked if p <= 0.05 * rank / len(p_values)), default=0
        )
        assert (
            0.9 * exact_rejections - 1
            <= (p_values <= thresholds.get(stratum, 0)).sum()
            <= exact_rejections
        )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    redactions = {
        f'😀 token = "{HEX}" é {ACCESS}': '😀 #" é #',
        f"{HEX} and {BARE}, {HEX}{ACCESS}.": "# and #, #.",
        HEX: "#",
    }
    docs = make_documents_df(
        spark, [*enumerate(redactions), *edge_case_rows()]
    ).withColumn("size", lit(-1))
    redacted = redact_secrets(docs, "#", length_column="size")
    assert redacted.dtypes == docs.dtypes
    passthrough_values = ["theirs"] * len(CONFLICTING_COLUMNS)
    expected = [
        (n, text, *passthrough_values, len(text))
        for n, text in enumerate(redactions.values())
    ]
    assert_rows(
        redacted,
        expected + [(*row, *passthrough_values, -1) for row in edge_case_rows()],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(make_documents_df(spark, [])).collect()
        == redact_secrets(make_documents_df(spark, [])).collect()
        == []
    )


def test_query_matches_brute_force_without_python_udfs(spark, corpus_dir, corpus):
    report = queries.secret_spans(spark, corpus_dir)
    expected = []
    for doc_id, text in corpus:
        spans = pattern_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join("%s:%d:%d" % span for span in spans)),
                bool(spans),
            )
        )
    assert_rows(report.withColumn("spans", expr("spans != ''")), expected)
    assert not any(
        keyword in physical_plan(report) for keyword in ("Python", "Arrow", "Pandas")
    )
