"""Purchase frequency and revenue distribution across buyers and over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    date_diff,
    desc,
    first,
    grouping_id,
    lead,
    lit,
    product,
    trunc,
    when,
)

from shoptrail.functions.identity import is_identified
from shoptrail.functions.numbers import finite_or_null, sum_or_zero
from shoptrail.functions.times import seconds_between, utc_date, utc_month
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import (
    RunningSum,
    previous,
    row_number,
    with_running_aggregates,
)
from shoptrail.sources.messages import filter_identified, filter_valid_timestamps
from shoptrail.storage.scratch import materialize

# Ranking expression for each score. Recency is negated so that higher is always better.
_RFM_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def get_first_order_times(orders: DataFrame) -> DataFrame:
    """Return the ``first_order_time`` of each identified buyer."""
    buyers = filter_valid_timestamps(filter_identified(orders)).groupBy("user_key")
    return buyers.agg(F.min("timestamp").alias("first_order_time"))


def rfm_scores(orders: DataFrame, as_of: date, num_bins: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``num_bins`` by the fraction of buyers ranked strictly lower.

    Only the distinct values of each measure are ranked. This yields a lower bound for each
    score (at most ``3 * num_bins`` thresholds), so buyers can then be scored without a shuffle.
    """
    buyers = materialize(
        filter_valid_timestamps(filter_identified(orders))
        .groupBy("user_key")
        .agg(
            date_diff(lit(as_of), utc_date(F.max("timestamp"))).alias("recency_days"),
            count_distinct("order_id").alias("frequency"),
            F.round(sum_or_zero(finite_or_null("order_value")), 2).alias("monetary"),
        ),
        "buyers",
    )
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in _RFM_MEASURES.items()
    )
    by_value = buyers.selectExpr(f"stack(3, {stack_args}) AS (measure, value)").groupBy(
        "measure", "value"
    )
    count_below = RunningSum(col("count"), include_current=False)
    thresholds = (
        with_running_aggregates(
            by_value.count(), "measure", ["value"], worse=count_below
        )
        .groupBy(
            "measure", F.expr(f"1 + {num_bins} * worse DIV {buyers.count()} AS score")
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        value = F.expr(_RFM_MEASURES[name])
        candidates = (
            when(value >= row.lowest, row.score)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *candidates))

    return buyers.withColumns({name: compute_score(name) for name in _RFM_MEASURES})


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank buyers with positive revenue, highest first, with cumulative buyer and revenue shares."""
    buyers = materialize(
        filter_identified(orders)
        .groupBy("user_key")
        .agg(F.round(F.sum("order_value"), 2).alias("revenue"))
        .where(finite_or_null("revenue") > 0),
        "buyers",
    )
    buyer_count, total_revenue = buyers.selectExpr(
        "count(*)", "ifnull(sum(revenue), 0)"
    ).first()
    sort_keys = [desc("revenue"), "user_key"]
    ranked = with_running_aggregates(
        buyers,
        None,
        sort_keys,
        position=row_number(),
        earned=RunningSum(col("revenue")),
    )
    return ranked.select(
        "user_key",
        "revenue",
        "position",
        (col("position") / buyer_count).alias("buyer_share"),
        (col("earned") / total_revenue).alias("revenue_share"),
    )


def cohort_lifetime_value(orders: DataFrame) -> DataFrame:
    """Compute cumulative revenue per buyer by first-order month and month offset."""
    window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        filter_valid_timestamps(filter_identified(orders))
        .groupBy("user_key", utc_month("timestamp").alias("month"))
        .agg(F.sum("order_value").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_key")))
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS month_offset"),
        )
        .agg(count("*").alias("buyers"), sum_or_zero("revenue").alias("revenue"))
        .withColumns(
            {
                "cohort_size": first("buyers").over(window),
                "earned": F.sum("revenue").over(window),
            }
        )
        .selectExpr(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "buyers",
            "revenue",
            "earned / cohort_size AS lifetime_value",
        )
    )


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Number each identified buyer's orders and add the seconds since the previous order."""
    numbered = with_running_aggregates(
        _deduplicate_orders(orders),
        "user_key",
        ["order_time", "order_id"],
        order_number=row_number(),
        before=previous("order_time"),
    )
    gap = seconds_between("before.order_time", "order_time")
    return numbered.withColumn("seconds_since_previous", gap).drop("before")


def repurchase_curves(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of each monthly cohort that repurchases within ``days`` days.

    Recent buyers have had less time to repurchase, so a simple ratio would understate the rate.
    The Kaplan-Meier estimator corrects for this by right-censoring each buyer at ``as_of``.
    Each window partition (a buyer or a cohort) holds at most one row per day.
    """
    by_day = Window.partitionBy("user_key").orderBy("day")
    buyers = (
        _deduplicate_orders(orders)
        .select("user_key", utc_date("order_time").alias("day"))
        .where(col("day") < as_of)
        .distinct()
        .withColumns(
            {
                "number": F.row_number().over(by_day),
                "next_day": lead("day").over(by_day),
            }
        )
        .where("number = 1")
    )
    durations = buyers.groupBy(
        trunc("day", "month").alias("cohort_month"),
        date_diff(coalesce("next_day", lit(as_of)), "day").alias("days"),
    ).agg(count("*").alias("buyers"), count("next_day").alias("returned"))

    cohort_window = Window.partitionBy("cohort_month")
    survival_prob = product(1 - col("returned") / col("waiting")).over(
        cohort_window.orderBy("days")
    )
    return (
        durations.withColumn(
            "waiting", F.sum("buyers").over(cohort_window.orderBy(desc("days")))
        )
        .where("returned > 0")
        .select(
            "cohort_month",
            "days",
            "waiting",
            "returned",
            (1 - survival_prob).alias("returned_share"),
        )
    )


def time_to_first_order(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each buyer's elapsed time, session count and event count up to their first order."""
    buyers = get_first_order_times(orders)
    visits = filter_valid_timestamps(filter_identified(events)).select(
        "user_key", "session_id", "timestamp"
    )
    prior_activity = (
        lookup_join(visits, buyers, ["user_key"], "inner")
        .where("timestamp <= first_order_time")
        .groupBy("user_key")
        .agg(
            count("*").alias("events_before"),
            count_distinct("session_id").alias("sessions_before"),
            F.min("timestamp").alias("first_event_time"),
        )
    )
    return (
        buyers.join(prior_activity, "user_key", "left")
        .fillna(0, ["events_before", "sessions_before"])
        .withColumn(
            "seconds_to_order", seconds_between("first_event_time", "first_order_time")
        )
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of orders, buyers and revenue by month, device and identification status.

    ``rolled_up`` is the grouping id, with one bit per aggregated dimension. It distinguishes
    subtotal rows from null dimension values.
    """
    return (
        orders.withColumns(
            {"order_month": utc_month("timestamp"), "identified": is_identified()}
        )
        .cube("order_month", "device_type", "identified")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("order_id").alias("orders"),
            count_distinct("user_key").alias("buyers"),
            F.sum("order_value").alias("revenue"),
        )
        .selectExpr(
            "rolled_up", "* EXCEPT (rolled_up)", "try_divide(revenue, orders) AS aov"
        )
    )


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per identified buyer and order id, with its earliest ``order_time``."""
    per_order = filter_valid_timestamps(filter_identified(orders), "order_id").groupBy(
        "user_key", "order_id"
    )
    return per_order.agg(F.min("timestamp").alias("order_time"))
