"""Tests for the pipeline that turns raw documents into training tokens."""

import pytest

import corpus_pipeline
from shoptrail.llm.bpe import decode
from shoptrail.storage.scratch import materialize
from tests.llm.brute_force import contamination, near_duplicates, pattern_spans
from tests.llm.samples import make_documents_df, edge_case_rows


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, corpus, corpus_table, tokenizer
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered = [
        (row.doc_id, row.text)
        for row in corpus_pipeline.filter_quality(spark, docs, corpus_dir).collect()
    ]
    deduplicated = [
        row
        for row, (*_, is_kept) in zip(filtered, near_duplicates(filtered))
        if is_kept
    ]
    benchmark_items = [
        (row["item_id"], row["text"]) for row in corpus_table("benchmark")
    ]
    overlaps = contamination([text for _, text in deduplicated], benchmark_items)
    clean = dict(
        row
        for row, (n_words, n_hits, _) in zip(deduplicated, overlaps)
        if not 0 < 20 * n_hits >= n_words
    )
    assert (
        len(corpus) > len(filtered) > len(deduplicated) > len(clean) > len(corpus) / 2
    )

    decoded = dict(decode(corpus_pipeline.run(spark, corpus_dir), tokenizer).collect())
    assert decoded.keys() == clean.keys()
    changed_ids = {doc_id for doc_id in clean if decoded[doc_id] != clean[doc_id]}
    assert changed_ids and changed_ids == {
        doc_id for doc_id in clean if pattern_spans(clean[doc_id])
    }
    assert not any(map(pattern_spans, decoded.values()))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, corpus, name, stage
):
    rows = [*edge_case_rows(), *corpus[:5], *corpus[:5]]
    docs = materialize(
        make_documents_df(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars"), "odd"
    )
    result = materialize(stage(spark, docs, corpus_dir), name)
    assert 0 < result.count() <= docs.count()
    assert name == "tokens" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
