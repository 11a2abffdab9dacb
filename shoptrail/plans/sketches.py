"""Approximate aggregates using fixed-size, mergeable sketches to avoid large shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import finite_or_null
from shoptrail.functions.times import utc_date
from shoptrail.operators.pairs import tiled_pairs
from shoptrail.sources.messages import filter_not_null, filter_valid_timestamps
from shoptrail.storage.scratch import materialize

# Sketches hold up to 2^14 entries, for a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14


def daily_activity_sketches(events: DataFrame) -> DataFrame:
    """Compute daily event counts and HLL sketches of users and sessions (a few kilobytes per day)."""
    return (
        filter_valid_timestamps(events)
        .groupBy(utc_date("timestamp").alias("activity_date"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(_hash_for_sketch("user_key"), _LOG_SKETCH_SIZE).alias(
                "users"
            ),
            hll_sketch_agg(_hash_for_sketch("session_id"), _LOG_SKETCH_SIZE).alias(
                "sessions"
            ),
        )
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge activity sketches by ``keys``. A user present in multiple sketches is counted once."""
    return sketches.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("sessions").alias("sessions"),
    )


def active_users_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and user and session estimates by day, week and month."""
    periods = daily_sketches.selectExpr(
        "*",
        """stack(3,
            'day', activity_date,
            'week', trunc(activity_date, 'week'),
            'month', trunc(activity_date, 'month')
        ) AS (period, period_start)""",
    )
    return merge_sketches(periods, "period", "period_start").withColumns(
        {name: hll_sketch_estimate(name) for name in ("users", "sessions")}
    )


def order_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of finite order values per month, for null timestamps, and overall."""
    month = coalesce(date_format(utc_date("timestamp"), "yyyy-MM"), lit("unknown"))
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        orders.where(finite_or_null("order_value").isNotNull())
        .select(explode(array(month, lit("all"))).alias("period"), "order_value")
        .groupBy("period")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("order_value", probabilities, int(1 / rank_error)).alias(
                "estimate"
            ),
        )
        .withColumn("percent", lit(list(percentiles)))
        .selectExpr("period", "value_count", "inline(arrays_zip(percent, estimate))")
        .select("period", "percent", "value_count", "estimate")
    )


def heavy_hitters(
    events: DataFrame,
    dimensions: Sequence[str] = ("user_key", "anonymous_id", "session_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values of each dimension that occur in at least ``min_share`` of all events.

    The first pass keeps ``2 / min_share`` counters per dimension, which guarantees no false
    negatives. The second pass counts only those candidates, avoiding a full shuffle by value.
    """
    values = events.select(*dimensions)
    candidates = values.freqItems(list(dimensions), min_share / 2).first()
    candidate_structs = [
        struct(
            lit(name).alias("dimension"),
            when(col(name).isin(frequent_items), col(name)).alias("value"),
        )
        for name, frequent_items in zip(dimensions, candidates, strict=True)
    ]
    total = values.count()
    return (
        values.select(inline(array(*candidate_structs)))
        .where("value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(
            count("*").alias("estimated_events"),
            lit(total).cast("bigint").alias("total_events"),
        )
        .where(expr("estimated_events / total_events") >= min_share)
    )


def audience_overlap(pages: DataFrame) -> DataFrame:
    """Estimate the device union and intersection sizes for each pair of campaign sources.

    Page views are aggregated into one theta sketch per source, so only the sketches are paired.
    """
    audiences = materialize(
        filter_not_null(pages, "campaign_source", "anonymous_id")
        .groupBy(col("campaign_source").alias("item"))
        .agg(
            theta_sketch_agg(_hash_for_sketch("anonymous_id"), _LOG_SKETCH_SIZE).alias(
                "devices"
            )
        ),
        "audiences",
    )
    sources = audiences.selectExpr(
        "*", "0 AS group", f"{audiences.count()} AS group_size"
    )
    union_size = theta_sketch_estimate(
        theta_union("a.devices", "b.devices", _LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.devices", "b.devices")
    )
    return tiled_pairs(sources, tile_size=32).select(
        col("a.item").alias("source_a"),
        col("b.item").alias("source_b"),
        union_size.alias("combined"),
        least(intersection_size, union_size).alias("shared"),
    )


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null strings, because sketches would otherwise ignore empty strings like nulls."""
    return when(isnotnull(column), xxhash64(column))
