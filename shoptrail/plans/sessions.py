"""Session metrics, funnels and conversion rates, based on client-assigned session ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from shoptrail.functions.text import search_term
from shoptrail.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    time_bucket,
    utc_date,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.navigation import get_session_page_views
from shoptrail.sources.catalog import PAGES
from shoptrail.sources.messages import (
    ADD_TO_CART,
    CHECKOUT_STARTED,
    MESSAGE_ORDER,
    PRODUCT_VIEWED,
    SEARCH,
    filter_valid_timestamps,
)

# Funnel events in step order, keyed by output column name. Placing an order is the final step.
_FUNNEL_ACTIONS = {
    "viewed": PRODUCT_VIEWED,
    "carted": ADD_TO_CART,
    "checked_out": CHECKOUT_STARTED,
}
_FUNNEL_STEPS = (*_FUNNEL_ACTIONS, "ordered")


def session_summary(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the duration, event counts, entry and exit pages and sales of each session with events."""
    is_view = col("source") == PAGES.table
    sortable_view = when(
        is_view & isnotnull("timestamp"), struct(*MESSAGE_ORDER, "page_url")
    )
    sessions = (
        events.where("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            seconds_between(F.min("timestamp"), F.max("timestamp")).alias(
                "duration_seconds"
            ),
            count_if(is_view).alias("page_count"),
            count_if(~is_view).alias("track_count"),
            F.min(sortable_view)["page_url"].alias("entry_url"),
            F.max(sortable_view)["page_url"].alias("exit_url"),
        )
    )
    sales = orders.groupBy("session_id").agg(
        count_distinct("order_id").alias("orders"),
        F.sum("order_value").alias("revenue"),
    )
    return sessions.join(sales, "session_id", "left").withColumns(
        {name: expr(f"ifnull({name}, 0)") for name in ("orders", "revenue")}
    )


def purchase_funnel(tracks: DataFrame, orders: DataFrame) -> DataFrame:
    """Count sessions that view, cart, check out and order in sequence, by date of first product view.

    All steps are computed in a single pass. Session events are bucketed by hour and deduplicated
    by second and step. Each bucket is reduced to a transition table that maps every starting state
    to the state reached. Applying these tables in time order gives the session's final state.
    """
    step_count = len(_FUNNEL_STEPS)
    names = list(_FUNNEL_ACTIONS.values())
    actions = tracks.where(col("event_name").isin(names)).select(
        "session_id",
        "timestamp",
        (array_position(lit(names), col("event_name")) - 1).alias("step"),
    )
    purchases = orders.selectExpr(
        "session_id", "timestamp", f"{step_count - 1}L AS step"
    )
    hourly_transitions = (
        filter_valid_timestamps(actions.unionByName(purchases), "session_id")
        .groupBy("session_id", time_bucket("timestamp", SECONDS_PER_HOUR).alias("hour"))
        .agg(
            expr(
                f"sort_array(collect_set(unix_seconds(timestamp) * {step_count} + step)) AS marks"
            ),
            expr("min(if(step = 0, timestamp, NULL)) AS entered"),
        )
        .selectExpr(
            "session_id",
            "hour",
            "entered",
            f"""transform(sequence(0, {step_count}), start -> aggregate(
                marks, start, (done, mark) -> done + int(pmod(mark, {step_count}) = done)
            )) AS progress""",
        )
    )
    sessions = hourly_transitions.groupBy("session_id").agg(
        expr("min(entered) AS entered"),
        expr(
            "aggregate(sort_array(collect_list(struct(hour, progress))), 0,"
            " (done, next) -> next.progress[done]) AS done"
        ),
    )
    return (
        sessions.where("entered IS NOT NULL")
        .groupBy(utc_date("entered").alias("funnel_date"))
        .agg(
            *(
                expr(f"count_if(done > {step}) AS {name}")
                for step, name in enumerate(_FUNNEL_STEPS)
            )
        )
        .withColumn("completion_rate", expr("ordered / viewed"))
    )


def landing_page_conversion(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the session count, bounce rate and conversion rate per landing page."""
    landings = (
        get_session_page_views(pages)
        .groupBy("session_id")
        .agg(
            min_by("path", struct(*MESSAGE_ORDER)).alias("landing_path"),
            expr("min(message_id) = max(message_id) AS bounced"),
        )
    )
    converted_sessions = (
        orders.select("session_id").distinct().withColumn("ordered", lit(True))
    )
    return (
        landings.join(converted_sessions, "session_id", "left")
        .groupBy("landing_path")
        .agg(
            count("*").alias("sessions"),
            count_if("bounced").alias("bounces"),
            count("ordered").alias("converted"),
        )
        .selectExpr(
            "*",
            "bounces / sessions AS bounce_rate",
            "converted / sessions AS conversion_rate",
        )
    )


def search_term_conversion(tracks: DataFrame, orders: DataFrame) -> DataFrame:
    """Count searches, sessions and sessions that converted after the search, per search term."""
    searches = (
        tracks.where(col("event_name") == SEARCH)
        .select(
            search_term("search_text").alias("term"),
            "message_id",
            "session_id",
            "timestamp",
        )
        .where("term != ''")
    )
    last_orders = orders.groupBy("session_id").agg(
        F.max("timestamp").alias("last_order")
    )
    return (
        lookup_join(searches, last_orders, ["session_id"])
        .groupBy("term")
        .agg(
            expr("count(DISTINCT message_id) AS searches"),
            expr("count(DISTINCT session_id) AS sessions"),
            expr(
                "count(DISTINCT session_id) FILTER (WHERE timestamp <= last_order) AS converted"
            ),
        )
        .withColumn(
            "conversion_rate", expr("ifnull(try_divide(converted, sessions), 0)")
        )
    )
