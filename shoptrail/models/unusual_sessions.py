"""Session anomaly detection based on empirical tail probabilities.

Follows ECOD (Li et al., 2022): the model is each feature's empirical distribution, and a value's
surprisal is ``-log10`` of the fraction of sessions at or above it. The method is unsupervised and
explainable. Sessions are weighted so that every visitor has the same total weight, which stops a
shared terminal or crawler with a third of the traffic from dominating the baseline.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import finite_or_null
from shoptrail.functions.times import SECONDS_PER_DAY, seconds_between, time_bucket
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.sources.catalog import PAGES, TRACKS
from shoptrail.sources.messages import COUPON_APPLIED
from shoptrail.storage.scratch import materialize

# Features for each anomaly signal. Higher values are always more suspicious.
_SIGNAL_FEATURES = {
    "crawling": ("page_views", "views_per_minute", "views_per_action"),
    "shared_account": ("accounts", "devices", "sessions_that_day", "sessions_in_all"),
    "order_abuse": ("orders", "coupons", "largest_amount"),
}
_FEATURES = tuple(
    feature for features in _SIGNAL_FEATURES.values() for feature in features
)

_SENDER_IDS = ("user_id", "anonymous_id")

# Distributions are stored as histograms. The full range of a double needs only 4,096 bins.
_BINS_PER_DOUBLING = 4
_BINS_PER_SURPRISAL = 20


def score_sessions(
    events: DataFrame, orders: DataFrame, contamination: float = 0.005
) -> DataFrame:
    """Return one row per session with its features, signal scores, highest ``score`` and top signal.

    A signal's raw score is the sum of its features' surprisals. Correlated features inflate that
    sum, so the final score is the surprisal of the raw score: for every signal, 3 means one visitor
    in 1,000. ``is_unusual`` flags sessions in the top ``contamination`` fraction of any signal.
    """
    sessions = _build_session_features(events, orders)
    surprisals = _with_surprisal(
        sessions,
        {
            f"{name}_surprise": _BINS_PER_DOUBLING * log2(1 + col(name))
            for name in _FEATURES
        },
    )
    raw_scores = {
        f"{signal}_score": _BINS_PER_SURPRISAL
        * sum(col(f"{name}_surprise") for name in features)
        for signal, features in _SIGNAL_FEATURES.items()
    }
    signals = (
        F.expr(f"struct({signal}_score AS score, '{signal}' AS main_sign)")
        for signal in _SIGNAL_FEATURES
    )
    return (
        _with_surprisal(surprisals, raw_scores)
        .select(
            "session_id", *_FEATURES, *raw_scores, inline(array(greatest(*signals)))
        )
        .withColumn("is_unusual", col("score") >= -math.log10(contamination))
    )


def _build_session_features(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each session's features and ``weight``. Visitors are keyed by account, else by device."""
    per_sender = (
        union_by_name(events, orders)
        .where("session_id IS NOT NULL")
        .groupBy("session_id", *_SENDER_IDS, "order_id")
        .agg(
            F.expr(f"count_if(source = '{PAGES.table}') AS page_views"),
            F.expr(f"count_if(source = '{TRACKS.table}') AS actions"),
            F.expr(f"count_if(event_name = '{COUPON_APPLIED}') AS coupons"),
            F.max(F.abs(finite_or_null("order_value"))).alias("amount"),
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
        )
    )
    # Hash the IDs, because a string in the aggregation buffer forces a sort-based aggregate.
    hashed_ids = (
        F.min(when(isnotnull(name), xxhash64(lit(name), name))) for name in _SENDER_IDS
    )
    minutes = (
        coalesce(seconds_between(F.min("start_time"), F.max("end_time")), lit(0)) / 60
    )
    sessions = per_sender.groupBy("session_id").agg(
        coalesce(*hashed_ids, xxhash64("session_id")).alias("visitor"),
        coalesce(time_bucket(F.min("start_time"), SECONDS_PER_DAY), lit(0)).alias(
            "day"
        ),
        F.expr("sum(page_views) AS page_views"),
        (F.sum("page_views") / (minutes + 1)).alias("views_per_minute"),
        F.expr("sum(page_views) / (sum(actions) + 1) AS views_per_action"),
        F.expr("count(DISTINCT user_id) AS accounts"),
        F.expr("count(DISTINCT anonymous_id) AS devices"),
        F.expr("count(DISTINCT order_id) AS orders"),
        F.expr("sum(coupons) AS coupons"),
        F.expr("ifnull(max(amount), 0) AS largest_amount"),
    )
    sessions = materialize(sessions, "sessions")
    visitor_days = (
        sessions.groupBy("visitor", "day")
        .agg(count("*").alias("sessions_that_day"))
        .withColumn(
            "sessions_in_all",
            F.sum("sessions_that_day").over(Window.partitionBy("visitor")),
        )
        .withColumn("weight", 1 / col("sessions_in_all"))
    )
    features = lookup_join(sessions, visitor_days, ["visitor", "day"], "inner")
    return materialize(features.select("session_id", "weight", *_FEATURES), "features")


def _with_surprisal(df: DataFrame, bin_exprs: Mapping[str, Column]) -> DataFrame:
    """Bin each non-negative expression and add ``-log10`` of the weight fraction in the row's bin or above."""
    binned = df.withColumns(
        {name: expr.cast("int") for name, expr in bin_exprs.items()}
    )
    bins = (
        binned.unpivot("weight", list(bin_exprs), "name", "bin")
        .groupBy("name", "bin")
        .sum("weight")
    )
    histograms: dict[str, dict[int, float]] = defaultdict(dict)
    for name, bin_index, weight in bins.collect():
        histograms[name][bin_index] = weight

    def lookup_surprisal(name: str) -> Column:
        weights = histograms[name] or {0: 1.0}
        tail_weights = list(
            accumulate(
                weights.get(bin_index, 0) for bin_index in range(max(weights), -1, -1)
            )
        )
        literals = ", ".join(
            f"{math.log10(tail_weights[-1] / weight)!r}D"
            for weight in reversed(tail_weights)
        )
        return F.expr(f"array({literals})[{name}]")

    return binned.withColumns({name: lookup_surprisal(name) for name in bin_exprs})
