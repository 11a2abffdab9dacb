"""Tests that compare corpus queries with their SQL equivalents in DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.sql import get_sql_statement
from tests.llm.samples import edge_case_rows, generate_text
from tests.support import assert_same_table, run_duckdb

QUERIES_WITH_SQL = [
    "archive_round_trip",
    "benchmark_contamination",
    "repeated_passages",
    "near_duplicate_documents",
]


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write edge-case documents and pages, plus benchmark items, some of them shorter than a window."""
    data_dir, (ids, texts) = tmp_path_factory.mktemp("odd-corpus"), zip(
        *edge_case_rows(), (1, "ha " * 5_000)
    )
    benchmark_items = [
        generate_text(20, "twice"),
        generate_text(5, "twice"),
        "One!",
        "",
        None,
    ]
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": [f"https://example.test/{n}" for n in ids],
            "html": texts,
        },
        "benchmark": {"item_id": [9, 10, 11, 12, 13], "text": benchmark_items},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["corpus_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_query_matches_duckdb(request, spark, report, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        getattr(queries, report)(spark, data_dir),
        run_duckdb(data_dir, get_sql_statement(report)),
    )


def test_model_based_query_has_no_sql_equivalent():
    assert get_sql_statement("quality_scores") is None
