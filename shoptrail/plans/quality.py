"""Data quality reports for ingested messages and their impact on downstream metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from shoptrail.functions.identity import ANONYMOUS_KEY, is_identified, user_key
from shoptrail.functions.numbers import amount, finite_or_null, item_count, sum_or_zero
from shoptrail.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_timestamp,
    seconds_between,
    utc_date,
)
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.plans.user_stats import flag_users_with_events
from shoptrail.sources.catalog import ORDERS, Source


def source_quality(raw_sources: Mapping[Source, DataFrame]) -> DataFrame:
    """Count duplicates, missing ids and unparseable values, returning one row per source."""
    reports = (
        _compute_quality_metrics(source, raw_df)
        for source, raw_df in raw_sources.items()
    )
    return union_by_name(*reports)


def time_losses(
    raw_df: DataFrame, source: Source, lenient_times: bool = False
) -> DataFrame:
    """Return one row with a source's ``total_rows``, ``missing_times`` and ``unreadable_times``."""
    parsed = raw_df.select(
        "timestamp", _parse_raw_timestamp(raw_df, lenient_times).alias("time")
    )
    return parsed.selectExpr(
        f"'{source.table}' AS source",
        "count(*) AS total_rows",
        "count_if(timestamp IS NULL) AS missing_times",
        "count(timestamp) - count(time) AS unreadable_times",
    )


def compare_timestamp_parsing(raw_sources: Mapping[Source, DataFrame]) -> DataFrame:
    """Parse each timestamp in strict and lenient mode to show which sources need lenient parsing."""
    parsed_dfs = (
        raw_df.select(
            lit(source.table).alias("source"),
            "message_id",
            _parse_raw_timestamp(raw_df).alias("strict_time"),
            _parse_raw_timestamp(raw_df, lenient=True).alias("lenient_time"),
        )
        for source, raw_df in raw_sources.items()
    )
    return union_by_name(*parsed_dfs).withColumn("event_date", utc_date("lenient_time"))


def validate_orders(raw_df: DataFrame) -> DataFrame:
    """Add ``failed_checks``: the missing or invalid columns, comma-separated, or null if all pass."""
    ORDERS.check(raw_df)
    parsed_cols = {
        "order_id": expr("nullif(string(order_id), '')"),
        "timestamp": _parse_raw_timestamp(raw_df),
        "order_value": finite_or_null(amount(expr("string(order_value)"))),
        "items_purchased": item_count(expr("string(items_purchased)")),
    }
    failed = concat_ws(
        ",", *(when(value.isNull(), name) for name, value in parsed_cols.items())
    )
    return raw_df.withColumn("failed_checks", nullif(failed, lit("")))


def arrival_delays(messages: Mapping[Source, DataFrame]) -> DataFrame:
    """Count rows per source and arrival date, bucketed by the delay from event time to arrival."""
    delays = (
        df.select(
            lit(source.table).alias("source"),
            utc_date("received_at").alias("received_date"),
            seconds_between("timestamp", "received_at").alias("delay"),
        )
        for source, df in messages.items()
    )
    delay = col("delay")
    return (
        union_by_name(*delays)
        .groupBy("source", "received_date")
        .agg(
            count_if(delay.isNull()).alias("untimed"),
            count_if(delay < 0).alias("early"),
            count_if(delay.between(0, SECONDS_PER_HOUR)).alias("within_hour"),
            count_if(delay.between(SECONDS_PER_HOUR + 1, SECONDS_PER_DAY)).alias(
                "within_day"
            ),
            count_if(delay > SECONDS_PER_DAY).alias("later"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def reconcile_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate all order rows by buyer type and by whether they duplicate an earlier order id.

    Snapshot revenue equals the sum of all buckets except ``no_events``, including duplicates.
    """
    deliveries = orders.groupBy(
        "order_id",
        struct("received_at", "message_id").alias("delivery"),
        "user_key",
        "order_value",
    ).agg(count("*").alias("copies"))
    first_deliveries = deliveries.groupBy("order_id").agg(
        F.min("delivery").alias("original")
    )
    flagged_counts = (
        lookup_join(deliveries, first_deliveries, ["order_id"])
        .withColumn(
            "firsts", expr("if(order_id IS NULL, copies, int(delivery = original))")
        )
        .selectExpr(
            "user_key",
            "order_value",
            "stack(2, false, firsts, true, copies - firsts) AS (is_repeat, row_count)",
        )
        .where("row_count > 0")
    )
    per_buyer = flagged_counts.groupBy("user_key", "is_repeat").agg(
        expr("sum(row_count) AS order_rows"),
        expr("sum(if(order_value IS NULL, row_count, 0)) AS rows_without_value"),
        expr("sum(order_value * row_count) AS revenue"),
    )
    bucket = (
        when(~col("has_events"), "no_events")
        .when(is_identified(), "identified")
        .otherwise("anonymous")
    )
    return (
        flag_users_with_events(per_buyer, events)
        .groupBy(bucket.alias("bucket"), "is_repeat")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("order_rows", "rows_without_value", "revenue")
            )
        )
    )


def find_split_accounts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return accounts that map to multiple user keys, with the most frequent key for each."""
    account_keys = events.select("user_id", "user_key").unionByName(
        orders.select("user_id", "user_key")
    )
    return (
        account_keys.where("user_id IS NOT NULL")
        .groupBy("user_id", "user_key")
        .agg(count("*").alias("key_rows"))
        .groupBy("user_id")
        .agg(
            expr("count(*) AS key_count"),
            expr("sum(key_rows) AS row_count"),
            expr("min_by(user_key, struct(-key_rows, user_key)) AS main_key"),
            expr("max(key_rows) / sum(key_rows) AS main_share"),
        )
        .where("key_count > 1")
    )


def _parse_raw_timestamp(raw_df: DataFrame, lenient: bool = False) -> Column:
    return parse_timestamp(
        raw_df["timestamp"], raw_df.schema["timestamp"].dataType, lenient
    )


def _compute_quality_metrics(source: Source, raw_df: DataFrame) -> DataFrame:
    if source == ORDERS:
        unparseable_count = count("order_value") - count(amount(col("order_value")))
    else:
        unparseable_count = lit(None).cast("bigint")
    return raw_df.withColumn("time", _parse_raw_timestamp(raw_df)).select(
        lit(source.table).alias("source"),
        expr("count(*) AS total_rows"),
        expr("count(*) - count(DISTINCT message_id) AS repeated_rows"),
        expr("count_if(timestamp IS NULL) AS missing_times"),
        expr("count(timestamp) - count(time) AS unreadable_times"),
        count_if(user_key() == ANONYMOUS_KEY).alias("anonymous_rows"),
        expr("count_if(context_session_id IS NULL) AS missing_sessions"),
        unparseable_count.alias("unreadable_values"),
        expr("min(time) AS first_time"),
        expr("max(time) AS last_time"),
    )
