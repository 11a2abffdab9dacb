"""The facts and the user snapshot on rows worked out by hand. The people are made up for the tests."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from shoptrail.functions.times import utc_today
from shoptrail.plans.user_stats import build_tables, preview, diff_snapshots, user_stats
from shoptrail.sources.catalog import ORDERS, PAGES, TRACKS, MissingColumnsError
from shoptrail.sources.messages import MessageTables
from tests.support import (
    assert_rows,
    assert_same_table,
    physical_plan,
    make_raw_df,
    utc,
)

DAY = date(2024, 1, 10)

# Values follow each source's required column order: anonymous ID, user ID, email, session ID, timestamp, etc.
ROWS_BY_SOURCE = {
    PAGES: [
        ("a1", "u1", "Ann@X.test", "s1", "2024-01-01 10:00:00", "/home"),
        ("a1", "u1", "ann@x.test", "s1", "2024-01-01 10:05:00", "/cart"),
        ("a2", None, None, "s2", "2024-01-02 00:00:00", "/home"),
        ("a3", "u2", None, None, "bad-ts", "/home"),
    ],
    TRACKS: [
        ("a1", "u1", "ANN@x.test", "s3", "2024-01-03 23:59:59", "Add To Cart"),
        ("a4", None, None, "s4", "2024-01-04 12:00:00", "Search"),
        ("a5", None, "bob@x.test", "s5", "2024-01-05 08:00:00", "Search"),
        ("a6", "u3", "c@x.test", "s6", "2024-01-06 00:00:00", "Search"),
    ],
    ORDERS: [
        ("a1", "u1", "ann@X.TEST", "s3", "2024-01-03 23:59:59", "100", "50.0", "2"),
        ("a1", "u1", "ann@X.TEST", "s3", "2024-01-04 00:00:00", "100", "50.0", "2"),
        ("a9", None, None, "s2", "2024-01-02 01:00:00", "101", "10.5", "3.7"),
        ("a9", "u9", "z@x.test", "s9", "2024-01-06 00:00:00", "102", "99", "1"),
        ("a5", None, "BOB@x.test", "s5", "2024-01-07 09:00:00", "103", "abc", "x"),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    return [
        make_raw_df(
            spark,
            source,
            *(dict(zip(source.required, row, strict=True)) for row in rows)
        )
        for source, rows in ROWS_BY_SOURCE.items()
    ]


@pytest.fixture(scope="module")
def tables(raw):
    return build_tables(*raw, DAY)


def test_totals_and_ratios(tables):
    metric_columns = (
        "total_sessions",
        "total_events",
        "total_revenue",
        "total_orders",
        "aov",
        "conversion_rate",
    )
    assert_rows(
        tables.user_stats.select("user_key", *metric_columns),
        [
            ("u1||ann@x.test", 2, 3, 100.0, 1, 100.0, 0.5),
            ("u2||", 0, 1, None, None, None, 0.0),
            ("u3||c@x.test", 1, 1, None, None, None, None),
            ("||", 2, 2, 10.5, 1, 10.5, 0.5),
            ("||bob@x.test", 1, 1, None, 1, None, 1.0),
        ],
    )


def test_recency(tables):
    metric_columns = ("days_since_last_event", "days_since_last_order", "snapshot_date")
    assert_rows(
        tables.user_stats.select("user_key", *metric_columns),
        [
            ("u1||ann@x.test", 7, 6, DAY),
            ("u2||", None, None, DAY),
            ("u3||c@x.test", 4, None, DAY),
            ("||", 6, 8, DAY),
            ("||bob@x.test", 5, 3, DAY),
        ],
    )


def test_first_and_last_timestamps(tables):
    timestamps_df = preview(tables.user_stats, 1).select(
        tables.user_stats.colRegex("`.*_timestamp`")
    )
    expected = [
        "2024-01-01 10:00:00",
        "2024-01-03 23:59:59",
        "2024-01-03 23:59:59",
        "2024-01-04 00:00:00",
    ]
    assert_rows(timestamps_df, [tuple(map(utc, expected))])


def test_fact_tables_preserve_all_rows(tables):
    assert_rows(
        tables.fact_events.groupBy("event_name").agg(
            count("*"), count("url"), count("event_date")
        ),
        [("page_view", 4, 4, 3), ("Search", 3, 0, 3), ("Add To Cart", 1, 0, 1)],
    )
    assert_rows(
        tables.fact_orders.select("order_id", "order_value", "items_purchased"),
        [
            ("100", 50.0, 2),
            ("100", 50.0, 2),
            ("101", 10.5, 3),
            ("102", 99.0, 1),
            ("103", None, None),
        ],
    )


def test_snapshot_date_defaults_to_today(raw):
    start_date = utc_today()
    assert build_tables(*raw).user_stats.first().snapshot_date in (
        start_date,
        utc_today(),
    )


def test_missing_required_columns_fail_fast(raw):
    pages_df, tracks_df, orders_df = raw
    with pytest.raises(
        MissingColumnsError,
        match="order_completed lacks the columns email, order_value",
    ):
        build_tables(pages_df, tracks_df, orders_df.drop("order_value", "email"))


def test_user_stats_ignore_extra_columns_and_row_and_column_order(raw, tables):
    shuffled_dfs = (
        df.select(lit("x").alias("user_key"), *reversed(source.required)).repartition(3)
        for source, df in zip(ROWS_BY_SOURCE, raw, strict=True)
    )
    assert_same_table(build_tables(*shuffled_dfs, DAY).user_stats, tables.user_stats)


def test_build_tables_accepts_already_typed_columns(raw):
    typed_columns = {"user_id": expr("try_cast(substr(user_id, 2) AS int)")}
    pages_df, tracks_df, orders_df = (df.withColumns(typed_columns) for df in raw)
    orders_df = orders_df.withColumn(
        "order_value", col("order_value").try_cast("double")
    )
    stats_df = preview(build_tables(pages_df, tracks_df, orders_df, DAY).user_stats, 2)
    assert_rows(
        stats_df.select("user_key", "total_revenue"),
        [("1||ann@x.test", 100.0), ("2||", None)],
    )


def test_snapshot_diff_includes_deleted_users(tables):
    stats_df = tables.user_stats
    changes_df = diff_snapshots(
        stats_df.where("user_key != 'u2||'"), stats_df.where("user_key != '||'")
    )
    assert_rows(
        changes_df.select("user_key", "change_type"),
        [("u2||", "insert"), ("||", "delete")],
    )


def test_snapshot_totals_reconcile_with_events_and_matched_order_revenue(
    spark, awkward_shop
):
    messages = MessageTables(spark, awkward_shop)
    users_df = messages.events.select("user_key").distinct()
    expected_revenue = (
        messages.orders.join(users_df, "user_key").agg(F.sum("order_value")).first()[0]
    )
    assert_rows(
        user_stats(messages.events, messages.orders).agg(
            count("*"), F.sum("total_events"), F.sum("total_revenue")
        ),
        [(users_df.count(), messages.events.count(), expected_revenue)],
    )


def test_plan_has_two_shuffles_no_join_and_prunes_unused_columns(spark, sample_shop):
    messages = MessageTables(spark, sample_shop)
    plan = physical_plan(user_stats(messages.events, messages.orders))
    assert plan.count("Exchange hashpartitioning") == 2
    assert [
        token
        for token in ("Join", "SortAggregate", "page_url", "search_text")
        if token in plan
    ] == []
