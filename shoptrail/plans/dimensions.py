"""Dimension tables for the event and order facts.

Dimensions use natural keys, which the facts contain or can derive (``user_key`` from account and
email, ``path`` from the URL). Fact loads therefore need no key lookup, and keys are stable
across loads. Every non-null key in the facts has exactly one dimension row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shoptrail.functions.identity import is_identified, with_user_key
from shoptrail.functions.text import url_path
from shoptrail.functions.times import utc_date
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.plans.profiles import (
    merge_profiles,
    drop_trait_versions,
    build_versioned_traits,
)
from shoptrail.sources.messages import filter_not_null, union_with_orders
from shoptrail.storage.scratch import materialize

# Usage metrics for each dimension member, mapped to the aggregate function that rolls them up.
_USAGE_AGGREGATES = {
    "first_seen": F.min,
    "last_seen": F.max,
    "event_rows": F.sum,
    "order_rows": F.sum,
}


def build_dimension_tables(
    events: DataFrame, orders: DataFrame, identifies: DataFrame
) -> dict[str, DataFrame]:
    """Return the dimensions by table name, with columns ordered as key, attributes, usage metrics.

    The facts are pre-aggregated once by user and device, and once by date and event name. Each
    aggregate feeds two dimensions, so the five tables need only three scans.
    """
    facts = union_with_orders(events, orders).withColumns(
        {
            "first_seen": col("timestamp"),
            "last_seen": col("timestamp"),
            "event_rows": expr("bigint(NOT is_order)"),
            "order_rows": expr("bigint(is_order)"),
        }
    )
    identity_usage = materialize(
        _aggregate_usage(facts, ["user_id", "email", "anonymous_id", "device_type"]),
        "senders",
    )
    daily_usage = materialize(
        _aggregate_usage(
            facts, [utc_date("timestamp").alias("calendar_date"), "event_name"]
        ),
        "days",
    )
    return {
        "dim_user": _build_user_dimension(with_user_key(identity_usage), identifies),
        "dim_device": _build_device_dimension(identity_usage),
        "dim_date": _build_date_dimension(daily_usage),
        "dim_page": _build_page_dimension(facts),
        "dim_event_type": _build_event_type_dimension(daily_usage),
    }


def list_dimension_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all dimensions into one searchable table, with each member's attributes as JSON."""

    def select_members(name: str, table: DataFrame) -> DataFrame:
        key, *attributes = (
            column for column in table.columns if column not in _USAGE_AGGREGATES
        )
        return table.selectExpr(
            f"'{name}' AS dimension",
            f"string({key}) AS member_key",
            f"to_json(struct({', '.join(attributes)})) AS attributes",
            *_USAGE_AGGREGATES,
        )

    return union_by_name(
        *(select_members(name, table) for name, table in tables.items())
    )


def _aggregate_usage(
    df: DataFrame, keys: Sequence[Column | str], *attributes: Column
) -> DataFrame:
    """Aggregate the usage metrics in ``df`` by ``keys``."""
    return df.groupBy(*keys).agg(
        *attributes,
        *(agg_func(name).alias(name) for name, agg_func in _USAGE_AGGREGATES.items()),
    )


def _build_user_dimension(
    identity_usage: DataFrame, identifies: DataFrame
) -> DataFrame:
    """Return one row per user key with its account's current profile."""
    identity = expr("max(struct(user_id, lower(email) AS email)) AS sender")
    users = _aggregate_usage(identity_usage, ["user_key"], identity).select(
        "*", "sender.*"
    )
    profiles = drop_trait_versions(merge_profiles(build_versioned_traits(identifies)))
    traits = ("full_name", "country", "loyalty_tier")
    return lookup_join(users, profiles.select("user_id", *traits), ["user_id"]).select(
        "user_key",
        "user_id",
        "email",
        is_identified().alias("is_identified"),
        *traits,
        *_USAGE_AGGREGATES,
    )


def _build_device_dimension(identity_usage: DataFrame) -> DataFrame:
    """Return one row per device with its latest reported type and whether multiple accounts used it."""
    return _aggregate_usage(
        filter_not_null(identity_usage, "anonymous_id"),
        ["anonymous_id"],
        expr(
            "max_by(device_type, struct(last_seen, device_type))"
            " FILTER (WHERE device_type IS NOT NULL) AS device_type"
        ),
        expr("min(user_id) IS DISTINCT FROM max(user_id) AS is_shared"),
    )


def _build_date_dimension(daily_usage: DataFrame) -> DataFrame:
    """Return one row per date with its calendar attributes."""
    return _aggregate_usage(
        filter_not_null(daily_usage, "calendar_date"), ["calendar_date"]
    ).selectExpr(
        "calendar_date",
        "year(calendar_date) AS year",
        "quarter(calendar_date) AS quarter",
        "trunc(calendar_date, 'month') AS month_start",
        "trunc(calendar_date, 'week') AS week_start",
        "weekday(calendar_date) + 1 AS iso_weekday",
        "weekday(calendar_date) >= 5 AS is_weekend",
        *_USAGE_AGGREGATES,
    )


def _build_page_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per path with its first segment as ``section`` and segment count as ``depth``."""
    return _aggregate_usage(
        filter_not_null(facts, "page_url"), [url_path("page_url").alias("path")]
    ).selectExpr(
        "path",
        "regexp_substr(path, '[^/]+') AS section",
        "regexp_count(path, '[^/]+') AS depth",
        *_USAGE_AGGREGATES,
    )


def _build_event_type_dimension(daily_usage: DataFrame) -> DataFrame:
    """Return one row per event name with a ``canonical_name`` for grouping spelling variants."""
    return _aggregate_usage(
        filter_not_null(daily_usage, "event_name"), ["event_name"]
    ).selectExpr(
        "event_name",
        "regexp_replace(lower(trim(event_name)), '[ _-]+', '_') AS canonical_name",
        *_USAGE_AGGREGATES,
    )
