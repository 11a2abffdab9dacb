"""Identity resolution: group directly or transitively linked devices, emails and accounts into persons."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get

from shoptrail.functions.identity import DEVICE_PREFIX, identifiers
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup_join, union_by_name


def resolve_persons(messages: Iterable[DataFrame]) -> DataFrame:
    """Map each ``identifier`` in the messages to its ``person_id`` and that person's identifier count."""
    identity_dfs = (df.select("user_id", "email", "anonymous_id") for df in messages)
    edges = (
        union_by_name(*identity_dfs)
        .distinct()
        .select(identifiers().alias("ids"))
        .selectExpr("ids", "explode(if(size(ids) > 1, slice(ids, 2, 2), ids)) AS b")
        .selectExpr("ids[0] AS a", "b")
    )
    return connected_components(edges).toDF(
        "identifier", "person_id", "identifier_count"
    )


def person_stats(events: DataFrame, orders: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute snapshot totals for each person with events, using the output of :func:`resolve_persons`.

    Messages are pre-aggregated by identity and session or order, so far fewer rows are joined.
    """
    identity_columns = ("user_id", "email", "anonymous_id")
    session_totals = events.groupBy(*identity_columns, "session_id").agg(
        count("*").alias("events")
    )
    order_totals = orders.groupBy(*identity_columns, "order_id").agg(
        F.sum("order_value").alias("revenue")
    )
    activity = union_by_name(session_totals, order_totals)
    keyed_activity = activity.withColumn("identifier", get(identifiers(), 0)).drop(
        *identity_columns
    )
    return (
        lookup_join(keyed_activity, persons, ["identifier"], "inner")
        .groupBy("person_id")
        .agg(
            expr("sum(events) AS total_events"),
            expr(
                f"sum(events * int(identifier LIKE '{DEVICE_PREFIX}%')) AS anonymous_events"
            ),
            expr("count(DISTINCT session_id) AS total_sessions"),
            expr(
                "if(bool_or(events IS NULL), count(DISTINCT order_id), NULL) AS total_orders"
            ),
            expr("sum(revenue) AS total_revenue"),
        )
        .where("total_events IS NOT NULL")
    )
