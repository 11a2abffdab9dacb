"""Tests that results stay correct when every task reading the input fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shoptrail.llm.maxent import fit_language_model, score_texts
from shoptrail.llm.minhash import near_duplicate_groups
from shoptrail.llm.repeats import remove_repeats
from shoptrail.llm.warc import read_archives, write_archives
from tests.llm.brute_force import (
    near_duplicates,
    unigram_scores,
    remove_repeated_passages,
)
from tests.llm.samples import generate_text
from tests.support import assert_rows, make_df, create_isolated_session

pytestmark = pytest.mark.slow

ROWS = [(n, f"{generate_text(60, n % 40)} {n % 50}") for n in range(60)]
IDS, TEXTS = zip(*ROWS)


@pytest.fixture(scope="module")
def unreliable_docs(spark) -> DataFrame:
    """Return documents whose task emits all rows in small batches, then fails on its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This failure is made up for the test")

    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    docs = make_df(session, "doc_id bigint, text string", ROWS).coalesce(1)
    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_retry_archives_each_page_exactly_once(spark, unreliable_docs, tmp_path):
    pages = unreliable_docs.selectExpr(
        "doc_id AS page_id", "'https://example.test/' AS url", "text AS html"
    )
    assert write_archives(pages, str(tmp_path)) == len(ROWS)
    assert_rows(
        read_archives(spark, str(tmp_path)).selectExpr("page_id", "string(payload)"),
        ROWS,
    )


def test_retry_does_not_flag_text_as_its_own_duplicate(unreliable_docs):
    result = remove_repeats(unreliable_docs).select(
        "doc_id", "n_words", "n_removed", "text"
    )
    assert_rows(
        result,
        [
            (doc_id, *values)
            for doc_id, values in zip(IDS, remove_repeated_passages(TEXTS))
        ],
    )


def test_retry_preserves_near_duplicate_groups(unreliable_docs):
    assert_rows(near_duplicate_groups(unreliable_docs), near_duplicates(ROWS))


def test_retry_does_not_double_count_tokens(unreliable_docs):
    scores = score_texts(
        unreliable_docs, fit_language_model(unreliable_docs, table_bits=10, stages=1)
    )
    assert_rows(
        scores.drop("score"),
        [
            (doc_id, *values)
            for doc_id, values in zip(IDS, unigram_scores(TEXTS, TEXTS))
        ],
    )
