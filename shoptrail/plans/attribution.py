"""Attribute orders to campaign sources. A touchpoint is a page view with a campaign source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.numbers import finite_or_null, sum_or_zero
from shoptrail.functions.times import SECONDS_PER_DAY, seconds_between
from shoptrail.operators.as_of import join_as_of
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.operators.markov import removal_probabilities
from shoptrail.operators.ordered import previous, with_running_aggregates
from shoptrail.operators.timelines import leading_sums, trailing_sums
from shoptrail.plans.revenue import get_first_order_times
from shoptrail.sources.messages import (
    MESSAGE_ORDER,
    filter_identified,
    filter_valid_timestamps,
)
from shoptrail.storage.scratch import materialize

DIRECT_SOURCE = "(direct)"


def attribute_first_touch(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate users and their subsequent orders and revenue by first-touch campaign source."""
    first_touches = (
        _get_touchpoints(pages)
        .groupBy("user_key")
        .agg(
            F.min("timestamp").alias("touch_time"),
            min_by("campaign_source", struct(*MESSAGE_ORDER)).alias("campaign_source"),
        )
    )
    first_touches = materialize(first_touches, "acquired")
    order_totals = (
        lookup_join(
            filter_valid_timestamps(filter_identified(orders)),
            first_touches,
            ["user_key"],
            "inner",
        )
        .where("timestamp >= touch_time")
        .groupBy("user_key")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum(finite_or_null("order_value")).alias("revenue"),
        )
    )
    return (
        first_touches.join(order_totals, "user_key", "left")
        .groupBy("campaign_source")
        .agg(
            count("*").alias("users"),
            count("orders").alias("buyers"),
            sum_or_zero("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_user", col("revenue") / col("users"))
    )


def attribute_last_touch(
    pages: DataFrame, orders: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Join each order row to the buyer's latest touchpoint within ``lookback_days``, if any."""
    joined = join_as_of(
        orders.select("message_id", "order_id", "user_key", "timestamp", "order_value"),
        _get_touchpoints(pages),
        key="user_key",
        time="timestamp",
        values=["campaign_source"],
        tie_break=["message_id", "received_at"],
    )
    within_lookback = (
        seconds_between("as_of.timestamp", "timestamp")
        <= lookback_days * SECONDS_PER_DAY
    )
    return joined.withColumn("touch", when(within_lookback, col("as_of"))).selectExpr(
        "message_id",
        "order_id",
        "user_key",
        "timestamp AS order_time",
        "order_value",
        "touch.campaign_source AS campaign_source",
        "touch.timestamp AS touch_time",
    )


def attribute_linear(
    pages: DataFrame, orders: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Sum credit per source, splitting each order row equally among touchpoints in its lookback window.

    Two rolling sums avoid joining orders to touchpoints: a trailing sum counts the touchpoints
    before each order, and a leading sum totals the order shares after each touchpoint.
    """
    lookback_seconds = lookback_days * SECONDS_PER_DAY
    epoch_second = "unix_seconds(timestamp) AS second"
    touchpoints = _get_touchpoints(pages).selectExpr(
        "user_key", epoch_second, "campaign_source"
    )
    purchases = orders.selectExpr(
        "user_key", epoch_second, "order_value", "true AS is_order"
    )
    timeline = (
        union_by_name(touchpoints, purchases)
        .groupBy("user_key", "second")
        .agg(
            collect_set("campaign_source").alias("sources"),
            count("is_order").alias("orders"),
            F.sum("order_value").alias("revenue"),
        )
    )
    with_touch_counts = trailing_sums(
        timeline, "user_key", lookback_seconds, touches=size("sources")
    )
    with_shares = leading_sums(
        with_touch_counts,
        "user_key",
        lookback_seconds,
        order_share=try_divide("orders", "touches"),
        revenue_share=try_divide("revenue", "touches"),
    )
    credits = with_shares.selectExpr(
        f"explode(if(touches = 0, array('{DIRECT_SOURCE}'), sources)) AS campaign_source",
        "if(touches = 0, orders, order_share) AS orders",
        "if(touches = 0, revenue, revenue_share) AS revenue",
    )
    return (
        credits.where("orders > 0")
        .groupBy("campaign_source")
        .agg(
            F.sum("orders").alias("credited_orders"),
            sum_or_zero("revenue").alias("credited_revenue"),
        )
    )


def attribute_markov(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each source's removal effect: the relative drop in conversion probability without it.

    A journey is a user's touchpoints up to their first order. Its transitions define a Markov chain
    over the sources, ending in a conversion if the user ordered.
    """
    touchpoints = (
        _get_touchpoints(pages)
        .selectExpr("user_key", "timestamp", "campaign_source AS state")
        .distinct()
    )
    journeys = materialize(
        lookup_join(touchpoints, get_first_order_times(orders), ["user_key"])
        .where("first_order_time IS NULL OR timestamp <= first_order_time")
        .selectExpr(
            "user_key", "timestamp", "state", "first_order_time IS NOT NULL AS won"
        ),
        "journeys",
    )
    transition_counts = materialize(
        with_running_aggregates(
            journeys, "user_key", ["timestamp", "state"], before=previous("state")
        )
        .selectExpr("before.state AS state", "state AS target", "won")
        .groupBy("state", "target")
        .agg(count("*").alias("steps"), count_if("won").alias("won_steps")),
        "steps",
    )
    journey_count = transition_counts.selectExpr(
        "ifnull(sum(if(state IS NULL, steps, 0)), 0)"
    ).first()[0]

    # A state's conversions equal its incoming minus outgoing transitions in converting journeys.
    flows = transition_counts.selectExpr(
        "stack(2, target, steps, if(state IS NULL, steps, 0L), won_steps, state, 0L, 0L, -won_steps)"
        " AS (state, visits, starts, wins)"
    )
    states = (
        flows.where("state IS NOT NULL")
        .groupBy("state")
        .agg(
            expr("sum(visits) AS visits"),
            expr(f"sum(starts) / {journey_count} AS start"),
            expr("sum(wins) / sum(visits) AS win"),
        )
    )
    transition_probs = lookup_join(
        transition_counts, states, ["state"], "inner"
    ).selectExpr("state", "target", "steps / visits AS probability")
    journeys_per_state = journeys.groupBy("state").agg(
        count_distinct("user_key").alias("journeys")
    )
    return journeys_per_state.join(
        removal_probabilities(states, transition_probs), "state"
    ).selectExpr(
        "state AS campaign_source",
        "journeys",
        "base_probability",
        "probability_without",
        "1 - try_divide(probability_without, base_probability) AS removal_effect",
    )


def _get_touchpoints(pages: DataFrame) -> DataFrame:
    return filter_valid_timestamps(filter_identified(pages), "campaign_source")
