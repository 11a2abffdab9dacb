"""Page view rankings and page-to-page transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_distinct,
    desc,
    first,
    row_number,
)

from shoptrail.functions.text import url_path
from shoptrail.functions.times import seconds_between, utc_date
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import previous, with_running_aggregates
from shoptrail.operators.pagerank import pagerank
from shoptrail.sources.messages import MESSAGE_ORDER, filter_valid_timestamps
from shoptrail.storage.scratch import materialize


def get_session_page_views(pages: DataFrame) -> DataFrame:
    """Return page views that have a session, a valid timestamp and a URL, with the URL's ``path``."""
    valid_views = filter_valid_timestamps(pages, "session_id", "page_url")
    return valid_views.select(
        "session_id", *MESSAGE_ORDER, url_path("page_url").alias("path")
    )


def top_pages_daily(pages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` paths by views, with their user counts and share of daily views.

    The daily total is ranked along with the paths and sorts first. Spark applies the per-day rank
    limit before the shuffle, so no single task processes all of a day's paths.
    """
    path_stats = (
        filter_valid_timestamps(pages, "page_url")
        .groupBy(
            utc_date("timestamp").alias("view_date"), url_path("page_url").alias("path")
        )
        .agg(count("*").alias("views"), count_distinct("user_key").alias("users"))
    )
    with_totals = path_stats.groupingSets(
        [["view_date", "path"], ["view_date"]], "view_date", "path"
    ).agg(F.sum("views").alias("views"), F.max("users").alias("users"))
    rank_window = Window.partitionBy("view_date").orderBy(
        desc("views"), asc_nulls_first("path")
    )
    return (
        with_totals.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n + 1)
        .withColumn("view_share", col("views") / first("views").over(rank_window))
        .where("path IS NOT NULL")
        .selectExpr(
            "view_date", "place - 1 AS position", "path", "views", "users", "view_share"
        )
    )


def page_transitions(pages: DataFrame) -> DataFrame:
    """Count in-session transitions between different paths, with their probability and mean duration."""
    transitions = _count_incoming_transitions(pages).where("from_path IS NOT NULL")
    outgoing_totals = transitions.groupBy("from_path").agg(
        F.sum("transitions").alias("leaving")
    )
    return lookup_join(transitions, outgoing_totals, ["from_path"], "inner").selectExpr(
        "from_path",
        "to_path",
        "transitions",
        "transitions / leaving AS probability",
        "mean_seconds",
    )


def page_importance(pages: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each path's PageRank, weighting edges by observed transition counts."""
    transitions = _count_incoming_transitions(pages)
    nodes = transitions.selectExpr("to_path AS node").distinct()
    edges = transitions.where("from_path IS NOT NULL").selectExpr(
        "from_path AS source", "to_path AS target", "transitions AS weight"
    )
    return pagerank(nodes, edges, damping).withColumnRenamed("node", "path")


def _count_incoming_transitions(pages: DataFrame) -> DataFrame:
    """Count transitions for each pair of different paths. A null ``from_path`` marks a session start."""
    views = with_running_aggregates(
        get_session_page_views(pages),
        "session_id",
        MESSAGE_ORDER,
        before=previous("path", "timestamp"),
    )
    transitions = (
        views.where("path IS DISTINCT FROM before.path")
        .groupBy(col("before.path").alias("from_path"), col("path").alias("to_path"))
        .agg(
            count("*").alias("transitions"),
            avg(seconds_between("before.timestamp", "timestamp")).alias("mean_seconds"),
        )
    )
    return materialize(transitions, "arrivals")
