"""Tests that compare sketch-based and iterative queries with exact results."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shoptrail.plans import sketches
from shoptrail.queries import behaviour, estimates
from shoptrail.queries.sql import get_query_sql
from tests.brute_force import stationary_scores, success_without
from tests.support import (
    query_typed_views,
    assert_rows,
    collect_sorted_rows,
    run_duckdb,
)


@pytest.fixture(
    params=["awkward_shop", pytest.param("sample_shop", marks=pytest.mark.slow)]
)
def shop(request):
    return request.getfixturevalue(request.param)


def approx_count(exact: int, scale: int | None = None):
    """Match ``exact`` within 5% of ``scale`` (default: ``exact``), with a minimum tolerance of 2."""
    return pytest.approx(exact, abs=max(2, 0.05 * (scale or exact)))


def test_active_users(spark, shop):
    exact = query_typed_views(
        shop,
        """SELECT period, date_trunc(period, ts)::DATE, count(*),
                  count(DISTINCT user_key), count(DISTINCT session_id)
           FROM shop_events, (VALUES ('day'), ('week'), ('month')) AS periods(period)
           WHERE ts IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (*period, approx_count(users), approx_count(sessions))
        for *period, users, sessions in exact
    ]
    assert collect_sorted_rows(estimates.approx_active_users(spark, shop)) == expected


def test_order_value_quantiles(spark, shop):
    amounts_by_period = dict(
        query_typed_views(
            shop,
            """SELECT period, list(amount)
               FROM (SELECT amount, unnest(['all', coalesce(strftime(ts, '%Y-%m'), 'unknown')]) AS period
                     FROM shop_orders WHERE isfinite(amount))
               GROUP BY period""",
        )
    )
    rows = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, shop))
    assert len(rows) == 5 * len(amounts_by_period)
    for period, percentile, count, estimate in rows:
        amounts = np.array(amounts_by_period[period])
        assert count == len(amounts)
        assert estimate in amounts
        assert (
            np.mean(amounts < estimate) - 0.005
            <= percentile / 100
            <= np.mean(amounts <= estimate) + 0.005
        )


def test_heavy_hitters(spark, shop):
    expected = query_typed_views(
        shop,
        """SELECT dimension, value, count(*) AS row_count, (SELECT count(*) FROM shop_events) AS total
           FROM (SELECT unnest(['user_key', 'anonymous_id', 'session_id']) AS dimension,
                        unnest([user_key, anonymous_id, session_id]) AS value FROM shop_events)
           WHERE value IS NOT NULL GROUP BY dimension, value HAVING row_count >= 0.005 * total""",
    )
    assert_rows(estimates.approx_heavy_hitters(spark, shop), expected)


def test_audience_overlap(spark, shop):
    sql = """SELECT campaign_source, list(anonymous_id) FROM views
                 WHERE anonymous_id IS NOT NULL GROUP BY campaign_source"""
    audiences = {
        source: set(devices)
        for source, devices in query_typed_views(shop, sql)
        if source is not None
    }
    expected = {
        (a, b): (
            approx_count(len(ids_a | ids_b)),
            approx_count(len(ids_a & ids_b), len(ids_a | ids_b)),
        )
        for a, ids_a in audiences.items()
        for b, ids_b in audiences.items()
        if a < b
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_audience_overlap(spark, shop))
    } == expected


def test_audience_overlap_beyond_sketch_capacity(spark):
    def make_audience(source, start, end):
        devices = spark.range(start, end).selectExpr("string(id) AS anonymous_id")
        return devices.withColumn("campaign_source", lit(source))

    overlap = sketches.audience_overlap(
        make_audience("ads", 0, 200_000).union(make_audience("mail", 150_000, 300_000))
    )
    assert collect_sorted_rows(overlap) == [
        ("ads", "mail", approx_count(300_000), approx_count(50_000, 300_000))
    ]


def test_page_importance(spark, shop):
    paths_sql = "SELECT DISTINCT path FROM views WHERE ts IS NOT NULL AND session_id IS NOT NULL"
    nodes = [path for (path,) in query_typed_views(shop, paths_sql) if path is not None]
    weights = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_duckdb(shop, get_query_sql("page_transitions"))
        )
    }
    assert_rows(
        behaviour.page_importance(spark, shop),
        stationary_scores(nodes, weights, 0.85).items(),
        1e-8,
    )


def test_markov_attribution(spark, shop):
    journeys = query_typed_views(
        shop,
        """SELECT list(campaign_source ORDER BY ts, campaign_source), first_order IS NOT NULL
           FROM (SELECT DISTINCT user_key, ts, campaign_source FROM views
                 WHERE user_key != '||' AND ts IS NOT NULL AND campaign_source IS NOT NULL)
           LEFT JOIN (SELECT user_key, min(ts) AS first_order FROM shop_orders GROUP BY 1) USING (user_key)
           WHERE first_order IS NULL OR ts <= first_order GROUP BY user_key, first_order""",
    )
    visits = Counter(source for sources, _ in journeys for source in sources)
    starts = Counter(sources[0] for sources, _ in journeys)
    transitions = Counter(edge for sources, _ in journeys for edge in pairwise(sources))
    conversions = Counter(sources[-1] for sources, converted in journeys if converted)
    chain = (
        {source: count / len(journeys) for source, count in starts.items()},
        {edge: count / visits[edge[0]] for edge, count in transitions.items()},
        {source: count / visits[source] for source, count in conversions.items()},
    )
    baseline_rate = success_without(None, *chain)
    expected = []
    for source in visits:
        rate_without_source = success_without(source, *chain)
        n_journeys = sum(source in sources for sources, _ in journeys)
        expected.append(
            (
                source,
                n_journeys,
                baseline_rate,
                rate_without_source,
                1 - rate_without_source / baseline_rate,
            )
        )
    assert_rows(behaviour.markov_attribution(spark, shop), expected)
