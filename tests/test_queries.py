"""Tests comparing queries with their DuckDB reference SQL on sample and edge-case data, plus empty-input checks."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.queries import all_queries
from shoptrail.queries.sql import get_query_sql
from tests.support import assert_same_table, physical_plan, run_duckdb

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
QUERIES_WITH_SKEW_HANDLING = [
    "user_tier_history",
    "orders_with_tier_as_of",
    "rfm_scores",
    "repeat_purchase_gaps",
    "revenue_concentration",
    "page_transitions",
    "last_touch_attribution",
    "products_viewed_together",
    "frequent_event_sequences",
    "stitched_user_stats",
]
QUERIES_WITH_CASTS = [
    "user_stats",
    "order_quarantine",
    "csv_file_validation",
    "daily_kpis",
]
SINGLE_USER_ROW_COUNTS = {
    "user_segments": 1,
    "purchase_propensity": 1,
    "churn_risk": 0,
    "customer_value_forecast": 1,
    "product_recommendations": 0,
    "daily_revenue_forecast": 14,
    "unusual_session_scores": 1,
    "page_importance": 1,
    "markov_attribution": 1,
}
NON_SCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def build_query_params(names, shop, session="spark", marks=()):
    return [pytest.param(name, shop, session, marks=marks) for name in names]


def assert_plan_is_scalable(df):
    plan = physical_plan(df)
    assert [operator for operator in NON_SCALABLE_OPERATORS if operator in plan] == []


def run(name, data_dir, spark):
    result_df = QUERIES[name](spark, data_dir)
    assert_plan_is_scalable(result_df)
    return result_df.toArrow()


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every intermediate Parquet write for non-scalable operators."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_plan_is_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def results(request, checked_writes):
    """Map each selected test case to a future. Small queries leave cores idle, so several run concurrently."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["shop"], case["session"]): pool.submit(
            run,
            case["name"],
            request.getfixturevalue(case["shop"]),
            request.getfixturevalue(case["session"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "shop", "session"),
    build_query_params(QUERIES_WITH_SQL, "awkward_shop")
    + build_query_params(QUERIES_WITH_SKEW_HANDLING, "awkward_shop", "strained_spark")
    + build_query_params(QUERIES_WITH_CASTS, "awkward_shop", "non_ansi_spark")
    + build_query_params(QUERIES_WITH_SQL, "sample_shop", marks=pytest.mark.slow),
)
def test_query_matches_reference_sql(request, results, name, shop, session):
    expected = run_duckdb(request.getfixturevalue(shop), get_query_sql(name))
    assert_same_table(results[name, shop, session].result(), expected)


@pytest.mark.parametrize(
    ("name", "shop", "session"),
    build_query_params(QUERIES, "empty_shop", marks=pytest.mark.slow),
)
def test_query_handles_empty_tables(results, name, shop, session):
    expected_row_counts = {"source_quality_report": 4, "daily_revenue_forecast": 14}
    assert len(results[name, shop, session].result()) == expected_row_counts.get(
        name, 0
    )


@pytest.mark.parametrize(
    ("name", "shop", "session"),
    build_query_params(SINGLE_USER_ROW_COUNTS, "monotonous_shop"),
)
def test_models_handle_zero_variance_input(results, name, shop, session):
    result = results[name, shop, session].result()
    assert len(result.drop_null()) == SINGLE_USER_ROW_COUNTS[name]
