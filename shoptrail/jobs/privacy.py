"""Jobs for erasing user data from the warehouse and exporting pseudonymized messages."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, lower, sha2, unhex, when

from shoptrail.functions.identity import is_identified, user_key
from shoptrail.functions.text import url_path
from shoptrail.jobs.warehouse import FACT_EVENTS, FACT_ORDERS, USER_STATS, Warehouse
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.sources.catalog import ORDERS
from shoptrail.sources.messages import filter_identified, union_with_orders
from shoptrail.storage.scratch import materialize, scratch_scope
from shoptrail.storage.writers import write_and_reload

# Join keys for erasing facts. The user key is ambiguous because a user id may contain the key separator.
_IDENTITY_COLUMNS = ("account", "address")


def erase_users(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete the users listed in ``requests`` by rewriting the affected date partitions.

    A fact is deleted if a request matches its ``user_id`` exactly or its ``email`` case-insensitively;
    null and empty values never match. A snapshot row is deleted if it shares a matching fact's user key.
    Snapshots are rewritten first, while their keys can still be derived from the facts, so an
    interrupted run is safe to retry.
    """
    events, orders, snapshots = tables = [
        warehouse.dated(spec) for spec in (FACT_EVENTS, FACT_ORDERS, USER_STATS)
    ]
    for table in tables:
        table.finish_rewrites()

    with scratch_scope():
        matched_facts = _match_erasure_requests(
            union_with_orders(events.read(), orders.read()), requests
        )
        erasure_targets = materialize(
            matched_facts.select(
                "is_order", events.date_column, orders.date_column, *_IDENTITY_COLUMNS
            ),
            "erased",
        )
        identities = materialize(
            erasure_targets.select(*_IDENTITY_COLUMNS).distinct(), "senders"
        )
        user_keys = identities.toDF("user_id", "email").select(
            user_key().alias("user_key")
        )
        dates = snapshots.dates_of(
            snapshots.read().join(user_keys, "user_key", "left_semi")
        )
        snapshots.rewrite(
            snapshots.read(dates).join(user_keys, "user_key", "left_anti"), dates
        )
        for table, predicate in ((events, "NOT is_order"), (orders, "is_order")):
            df = table.read(dates := table.dates_of(erasure_targets.where(predicate)))
            table.rewrite(
                lookup_join(
                    _with_identity_columns(df),
                    identities,
                    _IDENTITY_COLUMNS,
                    "left_anti",
                ).select(*df.columns),
                dates,
            )


def export_pseudonymous(
    events: DataFrame, orders: DataFrame, secret: str, path: str
) -> DataFrame:
    """Pseudonymize user, device and session ids in all messages, overwrite ``path`` and return the export.

    Each token is an HMAC-SHA-256 of the value, so it is deterministic and cannot be guessed without
    ``secret``. URL query strings are stripped because they often contain ids. Keys derived from the
    secret appear in Spark's query plans, so protect this job's event logs like the secret itself.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    pseudonymized_df = union_by_name(
        events, orders.withColumn("source", lit(ORDERS.table))
    ).select(
        "source",
        "message_id",
        "received_at",
        "timestamp",
        "event_name",
        url_path("page_url").alias("path"),
        "order_value",
        _pseudonymize(when(is_identified(), col("user_key")), "user", secret),
        _pseudonymize(col("anonymous_id"), "device", secret),
        _pseudonymize(col("session_id"), "session", secret),
    )
    return write_and_reload(pseudonymized_df, path)


def _with_identity_columns(df: DataFrame) -> DataFrame:
    """Add the ``account`` and ``address`` join keys for matching facts to requests; nulls become empty strings."""
    return df.withColumns(
        {
            "account": expr("ifnull(user_id, '')"),
            "address": expr("ifnull(lower(email), '')"),
        }
    )


def _match_erasure_requests(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the facts that match a request by user id or email, with identity columns added."""
    facts = _with_identity_columns(filter_identified(facts))
    for join_key in _IDENTITY_COLUMNS:
        requested_ids = (
            _with_identity_columns(requests)
            .selectExpr(join_key, f"true AS by_{join_key}")
            .where(f"{join_key} != ''")
        )
        facts = lookup_join(facts, requested_ids.distinct(), [join_key])
    return facts.where("by_account OR by_address")


def _pseudonymize(value: Column, id_type: str, secret: str) -> Column:
    """Compute an HMAC token with a separate key per id type, so equal ids of different types cannot be linked."""
    key = hashlib.sha512(f"{id_type}:{secret}".encode()).digest()
    digest = value.cast("binary")
    # HMAC inner and outer padding (ipad and opad in RFC 2104).
    for padding in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ padding for byte in key)), digest), 256)
        )
    return lower(F.hex(digest)).alias(f"{id_type}_token")
