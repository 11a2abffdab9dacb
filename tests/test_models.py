"""Tests for model accuracy against baselines on a holdout period, and for data leakage from that period."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.functions.times import utc_midnight
from shoptrail.models import next_month
from shoptrail.models.daily_revenue import forecast_daily_revenue
from shoptrail.models.recommendations import recommend_products
from shoptrail.models.segments import segment_users
from shoptrail.models.unusual_sessions import score_sessions
from shoptrail.queries.dates import FORECAST_START, LAST_MONTH_START
from shoptrail.session import run_concurrently
from shoptrail.sources.catalog import ORDERS, PAGES, TRACKS
from shoptrail.sources.messages import COUPON_APPLIED, MessageTables, union_events
from tests.brute_force import area_under_roc
from tests.support import (
    query_typed_views,
    assert_rows,
    data_folder,
    make_messages_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def large_shop():
    """Return the path to a dataset with enough users for meaningful accuracy comparisons."""
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def history(spark, large_shop):
    return MessageTables(spark, large_shop)


@pytest.fixture(scope="module")
def awkward(spark, awkward_shop):
    return MessageTables(spark, awkward_shop)


@pytest.mark.slow
def test_propensity_auc_beats_past_orders_baseline(history):
    backtest = next_month.purchase_propensity(
        history.events, history.orders, LAST_MONTH_START
    )
    users = backtest.predictions.toPandas()
    auc = area_under_roc(users.score, users.ordered)
    assert auc > area_under_roc(users.past_order_rows, users.ordered)
    assert users.score.mean() == pytest.approx(users.ordered.mean(), abs=0.05)
    assert backtest.quality["auc"] == pytest.approx(auc, abs=0.001)


@pytest.mark.slow
def test_churn_risk_auc_beats_recent_events_baseline(history):
    users = next_month.churn_risk(
        history.events, history.orders, LAST_MONTH_START
    ).predictions.toPandas()
    assert area_under_roc(users.risk, users.churned) > area_under_roc(
        -users.recent_events, users.churned
    )
    assert users.risk.mean() == pytest.approx(users.churned.mean(), abs=0.1)


@pytest.mark.slow
def test_customer_value_beats_previous_month_baseline(history):
    backtest = next_month.customer_value(
        history.events, history.orders, LAST_MONTH_START
    )
    buyers = backtest.predictions.toPandas()
    predicted = buyers.predicted_revenue
    previous = buyers.previous_revenue
    actual = buyers.actual_revenue
    assert predicted.corr(actual) > 0
    assert (predicted - actual).abs().mean() < (previous - actual).abs().mean()
    assert 0.5 < predicted.sum() / actual.sum() < 2


@pytest.mark.slow
def test_revenue_forecast_mae_is_within_tolerance_of_recent_mean_baseline(
    history, large_shop
):
    backtest = forecast_daily_revenue(history.orders, FORECAST_START)
    expected_sql = """SELECT ts::DATE, sum(amount) FILTER (isfinite(amount)) FROM shop_orders
                WHERE ts::DATE BETWEEN '2024-01-18' AND '2024-01-31' GROUP BY 1"""
    daily_revenue = backtest.predictions.select("forecast_date", "actual_revenue")
    assert_rows(daily_revenue, query_typed_views(large_shop, expected_sql))
    assert (
        backtest.quality["mean_absolute_error"]
        <= 1.1 * backtest.quality["baseline_error"]
    )


@pytest.mark.parametrize(
    "shop", ["awkward_shop", pytest.param("large_shop", marks=pytest.mark.slow)]
)
def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    request, spark, shop
):
    data_dir = request.getfixturevalue(shop)
    seen, holdout = defaultdict(set), defaultdict(set)
    for user, product, is_history in query_typed_views(
        data_dir,
        """SELECT DISTINCT user_key, product_id, ts < '2024-01-01' FROM actions
           WHERE user_key != '||' AND product_id IS NOT NULL AND ts < '2024-02-01'""",
    ):
        (seen if is_history else holdout)[user].add(product)
    user_counts = Counter(product for products in seen.values() for product in products)
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    backtest = recommend_products(
        MessageTables(spark, data_dir).tracks, LAST_MONTH_START
    )
    recommended = defaultdict(list)
    for row in backtest.predictions.orderBy("position").collect():
        recommended[row.user_key].append(row)

    hits = baseline_hits = 0
    for user in seen:
        unseen = [product for product in popular_products if product not in seen[user]]
        products, scores = {row.product_id for row in recommended[user]}, [
            row.score for row in recommended[user]
        ]
        assert [row.position for row in recommended[user]] == list(
            range(1, len(unseen[:5]) + 1)
        )
        assert len(products.intersection(unseen)) == len(scores)
        assert scores == sorted(scores, reverse=True)
        hits += len(holdout[user] & products)
        baseline_hits += len(holdout[user].intersection(unseen[:5]))
    assert recommended.keys() == seen.keys()
    assert backtest.quality["hits"] == hits
    assert hits > baseline_hits or shop == "awkward_shop"


@pytest.mark.parametrize(
    "shop", ["awkward_shop", pytest.param("large_shop", marks=pytest.mark.slow)]
)
def test_segment_inertia_does_not_exceed_quantile_baseline(request, spark, shop):
    tables = MessageTables(spark, request.getfixturevalue(shop))
    users = segment_users(tables.events, tables.orders).toPandas()
    log_features = np.log1p(users.filter(like="total_").clip(lower=0).to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(users.segment) == set(range(5))

    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == users.segment) >= 0.95

    quantile_buckets = np.array_split(points[points.sum(axis=1).argsort()], 5)
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in quantile_buckets
    )
    assert ((points - centroids[users.segment]) ** 2).sum() <= baseline_inertia


@pytest.mark.parametrize(
    ("model", "inputs", "outcome"),
    [
        (next_month.purchase_propensity, ["events", "orders"], "ordered"),
        (next_month.churn_risk, ["events", "orders"], "churned"),
        (next_month.customer_value, ["events", "orders"], "actual_revenue"),
        (forecast_daily_revenue, ["orders"], "actual_revenue"),
        (recommend_products, ["tracks"], "none"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward, model, inputs, outcome
):
    full_dfs = [getattr(awkward, name) for name in inputs]
    train_dfs = [
        df.where(col("timestamp") < utc_midnight(LAST_MONTH_START)) for df in full_dfs
    ]

    def predict(include_holdout):
        return model(
            *(full_dfs if include_holdout else train_dfs), LAST_MONTH_START
        ).predictions.drop(outcome)

    predictions = run_concurrently(spark, predict, [True, False])
    expected = collect_sorted_rows(predictions[False])
    assert_rows(predictions[True], expected, tolerance=1e-6)
    assert expected
    assert all(0 <= row[-1] < np.inf for row in expected)


@pytest.mark.parametrize(
    ("model", "columns", "population"),
    [
        (
            next_month.purchase_propensity,
            "count(*) FILTER (buys AND past), bool_or(buys AND next)",
            "acts AND past",
        ),
        (
            next_month.churn_risk,
            "count(*) FILTER (acts AND recent), NOT bool_or(acts AND next)",
            "acts AND recent",
        ),
        (
            next_month.customer_value,
            "sum(if(recent, spent, 0)), sum(if(next, spent, 0))",
            "buys AND past",
        ),
    ],
)
def test_users_baselines_and_labels_match_raw_tables(
    awkward, awkward_shop, model, columns, population
):
    expected_sql = f"""
        SELECT user_key, {columns} FROM (
            SELECT user_key, source = 'order_completed' AS buys, NOT buys AS acts,
                   if(isfinite(amount), amount, 0) AS spent,
                   ts < '2024-01-01' AS past, past AND ts >= '2023-12-01' AS recent,
                   NOT past AND ts < '2024-02-01' AS next
            FROM messages WHERE source != 'identifies' AND user_key != '||' AND ts IS NOT NULL
        ) GROUP BY user_key HAVING bool_or({population})
    """
    scored_df = model(awkward.events, awkward.orders, LAST_MONTH_START).predictions
    assert_rows(
        scored_df.select(scored_df.columns[:-1]),
        query_typed_views(awkward_shop, expected_sql),
    )


def test_year_old_training_data_affects_predictions(spark):
    def make_orders_df(days: list[date]):
        rows = (
            {
                "user_id": str(day.day % 3),
                "timestamp": f"{day} 10:00:00",
                "order_value": "10",
            }
            for day in days
        )
        return make_messages_df(spark, ORDERS, *rows)

    recent_days = [LAST_MONTH_START - timedelta(offset) for offset in range(1, 57)]
    old_mondays = [
        LAST_MONTH_START - timedelta(weeks=offset) for offset in range(53, 57)
    ]
    events = union_events(
        make_messages_df(spark, PAGES), make_messages_df(spark, TRACKS)
    )
    forecasts, customer_values = [], []
    for orders in (
        make_orders_df(recent_days),
        make_orders_df(recent_days + 20 * old_mondays),
    ):
        forecasts.append(
            forecast_daily_revenue(orders, LAST_MONTH_START)
            .predictions.first()
            .predicted_revenue
        )
        customer_values.append(
            collect_sorted_rows(
                next_month.customer_value(events, orders, LAST_MONTH_START).predictions
            )[0][-1]
        )
    assert forecasts[0] == pytest.approx(10) and forecasts[1] > 12
    assert customer_values[0] != pytest.approx(customer_values[1], rel=1e-3)


def test_injected_anomalies_are_flagged_with_expected_reason(spark, sample_shop):
    def make_session_rows(session_id, count, **columns):
        """Abusive traffic, made up for the test. A ``{}`` in a value stands for the message's number."""
        template = {
            "context_session_id": session_id,
            "timestamp": "2024-01-05 10:00:00",
            **columns,
        }
        return [
            {name: value.format(index) for name, value in template.items()}
            for index in range(count)
        ]

    views = make_session_rows("crawler", 600) + make_session_rows(
        "shared", 12, user_id="user {}", anonymous_id="device {}"
    )
    coupons = make_session_rows("abuse", 30, event_name=COUPON_APPLIED)
    purchases = make_session_rows("abuse", 30, order_id="order {}", order_value="9000")
    events = union_events(
        make_messages_df(spark, PAGES, *views),
        make_messages_df(spark, TRACKS, *coupons),
    )
    tables = MessageTables(spark, sample_shop)
    scores = score_sessions(
        tables.events.unionByName(events),
        tables.orders.unionByName(make_messages_df(spark, ORDERS, *purchases)),
    )
    reason_by_session = {
        row.session_id: row.main_sign if row.is_unusual else None
        for row in scores.collect()
    }
    reasons = [
        reason_by_session[session_id] for session_id in ("crawler", "shared", "abuse")
    ]
    assert reasons == ["crawling", "shared_account", "order_abuse"]

    shared_terminal_sql = "SELECT DISTINCT session_id FROM views WHERE user_id = (SELECT mode(user_id) FROM views)"
    shared_terminal_reasons = [
        reason_by_session.pop(session_id)
        for (session_id,) in query_typed_views(sample_shop, shared_terminal_sql)
        if session_id
    ]
    assert (
        np.mean([reason == "shared_account" for reason in shared_terminal_reasons])
        > 0.5
    )
    assert np.mean([reason is not None for reason in reason_by_session.values()]) < 0.03
