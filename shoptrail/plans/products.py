"""Product analytics: conversion funnels, co-viewed products and frequent action sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide, when

from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.operators.pairs import recurring_pairs
from shoptrail.operators.subsequences import find_frequent_subsequences
from shoptrail.sources.messages import (
    ADD_TO_CART,
    PRODUCT_VIEWED,
    filter_not_null,
    filter_valid_timestamps,
)
from shoptrail.storage.scratch import materialize


def product_funnel(tracks: DataFrame, orders: DataFrame) -> DataFrame:
    """Count sessions per product at each step of the view, add-to-cart and order funnel.

    A step counts if it occurs in the same second as the previous step or later. Sessions that add a
    product to the cart but never after viewing it are ``carted_unviewed``. Orders do not list their
    products, so ``ordered`` is the closest available proxy for sales.
    """
    is_view, is_add_to_cart = (
        col("event_name") == name for name in (PRODUCT_VIEWED, ADD_TO_CART)
    )
    keys = ["session_id", "product_id"]
    event_time = col("timestamp")
    funnel_events = filter_valid_timestamps(
        tracks.where(is_view | is_add_to_cart), *keys
    ).select(*keys, "event_name", "timestamp")
    first_views = (
        funnel_events.where(is_view)
        .groupBy(*keys)
        .agg(F.min(event_time).alias("viewed"))
    )
    session_funnels = (
        union_by_name(
            first_views,
            lookup_join(funnel_events.where(is_add_to_cart), first_views, keys),
        )
        .groupBy(*keys)
        .agg(
            F.min("viewed").alias("viewed"),
            F.min(when(event_time >= col("viewed"), event_time)).alias("added"),
            count(event_time).alias("additions"),
        )
    )
    last_orders = orders.groupBy("session_id").agg(
        F.max("timestamp").alias("last_order")
    )
    return (
        lookup_join(session_funnels, last_orders, ["session_id"])
        .groupBy("product_id")
        .agg(
            count("viewed").alias("viewed"),
            count("added").alias("carted"),
            count_if(col("added") <= col("last_order")).alias("ordered"),
            expr("count_if(additions > 0 AND added IS NULL) AS carted_unviewed"),
        )
        .withColumns(
            {
                "cart_rate": try_divide("carted", "viewed"),
                "order_rate": try_divide("ordered", "carted"),
            }
        )
    )


def viewed_together(tracks: DataFrame) -> DataFrame:
    """Return product pairs co-viewed in at least two sessions, with their lift."""
    views = filter_not_null(tracks, "session_id", "product_id").where(
        col("event_name") == PRODUCT_VIEWED
    )
    session_products = materialize(
        views.selectExpr("session_id AS group", "product_id AS item").distinct(),
        "views",
    )
    session_count = session_products.select("group").distinct().count()
    return recurring_pairs(session_products).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "groups_both AS sessions_both",
        "groups_a AS sessions_a",
        "groups_b AS sessions_b",
        f"groups_both * {session_count}D / (double(groups_a) * groups_b) AS lift",
    )


def frequent_action_sequences(
    tracks: DataFrame, min_support: float = 0.01, max_length: int = 4
) -> DataFrame:
    """Find sequences of two or more actions, gaps allowed, in at least ``min_support`` of sessions."""
    actions = (
        filter_valid_timestamps(tracks, "session_id", "event_name")
        .groupBy("message_id")
        .agg(
            expr(
                "min_by(struct(session_id, timestamp, event_name), received_at) AS first"
            )
        )
        .selectExpr(
            "first.session_id AS sequence_id",
            "first.event_name AS item",
            "first.timestamp AS timestamp",
            "message_id",
        )
    )
    patterns = find_frequent_subsequences(
        actions, ["timestamp", "message_id"], min_support, max_length
    )
    step_exprs = (
        f"get(pattern, {index}) AS step_{index + 1}" for index in range(max_length)
    )
    return patterns.where("size(pattern) > 1").selectExpr(
        *step_exprs, "sequences AS sessions", "support"
    )
