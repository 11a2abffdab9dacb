"""Detection of bot-like activity and traffic anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit, unix_seconds

from shoptrail.functions.times import SECONDS_PER_HOUR, time_bucket
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.timelines import leading_sums
from shoptrail.sources.messages import filter_valid_timestamps
from shoptrail.storage.scratch import materialize


def burst_visitors(
    pages: DataFrame, min_views: int = 30, window_seconds: int = 60
) -> DataFrame:
    """Find devices with at least ``min_views`` distinct page views within ``window_seconds``.

    A sliding window overlaps at most two tumbling windows of the same length, one of which holds
    at least half of its views. A cheap count per tumbling window therefore prunes nearly all
    devices before the exact sliding-window count.
    """
    candidates = materialize(
        filter_valid_timestamps(pages, "anonymous_id")
        .groupBy("anonymous_id", time_bucket("timestamp", window_seconds))
        .count()
        .where(2 * col("count") >= min_views)
        .select("anonymous_id")
        .distinct(),
        "suspects",
    )
    views_per_second = (
        filter_valid_timestamps(
            lookup_join(pages, candidates, ["anonymous_id"], "left_semi")
        )
        .groupBy("anonymous_id", unix_seconds("timestamp").alias("second"))
        .agg(count_distinct("message_id").alias("views"))
    )
    return (
        leading_sums(
            views_per_second, "anonymous_id", window_seconds - 1, burst=col("views")
        )
        .groupBy("anonymous_id")
        .agg(
            expr("max(burst) AS peak_views"),
            expr(
                "timestamp_seconds(max_by(second, struct(burst, -second))) AS peak_start"
            ),
            expr("sum(views) AS total_views"),
        )
        .where(col("peak_views") >= min_views)
    )


def hourly_anomalies(events: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Compute a z-score for each hour of each active day against the same hour on preceding days.

    Hours without events count as 0. They do not affect the rolling sums, so inactive days need no
    rows. The sums use decimal arithmetic, so constant counts have a standard deviation of exactly 0.
    """
    hourly_counts = (
        filter_valid_timestamps(events)
        .groupBy(time_bucket("timestamp", SECONDS_PER_HOUR).alias("slot"))
        .count()
        .groupBy(expr("floor(slot / 24) AS day"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(pmod(slot, 24), count))) AS counts"
            )
        )
        .selectExpr("day", "counts", "explode(sequence(0L, 23L)) AS hour")
        .selectExpr("day", "hour", "ifnull(try_element_at(counts, hour), 0) AS events")
    )
    baseline_window = (
        Window.partitionBy("hour").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    decimal_count = col("events").cast("decimal(15, 0)")
    sums = {"total": decimal_count, "squares": decimal_count * decimal_count}
    return (
        hourly_counts.withColumns(
            {
                name: coalesce(F.sum(value).over(baseline_window), lit(0))
                for name, value in sums.items()
            }
        )
        .selectExpr(
            f"timestamp_seconds((day * 24 + hour) * {SECONDS_PER_HOUR}) AS hour_start",
            "events",
            f"double(total) / {baseline_days} AS expected",
            f"sqrt(double({baseline_days} * squares - total * total)"
            f" / {baseline_days * (baseline_days - 1)}) AS deviation",
        )
        .withColumn("z_score", expr("try_divide(events - expected, deviation)"))
    )
