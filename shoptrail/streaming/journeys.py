"""Streaming sessions, checkouts and carts, whose results late data can split, merge or retract.

Spark's session windows and outer joins only emit results finalized by a watermark. These jobs instead
write provisional results after every micro-batch and update them as more data arrives.

A session or cart is stored once for each ``day`` it overlaps. A batch can therefore find every affected
row by looking up its own days, without scanning the full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    floor,
    sequence,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import SECONDS_PER_DAY, seconds_between, time_bucket
from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.operators.timelines import assign_run_ids
from shoptrail.sources.catalog import ORDERS, PAGES, TRACKS
from shoptrail.sources.messages import (
    ADD_TO_CART,
    CHECKOUT_STARTED,
    Messages,
    filter_valid_timestamps,
)
from shoptrail.storage.scratch import cached, materialize
from shoptrail.storage.tables import DELETED, BatchTable, KeyedTable
from shoptrail.streaming.runtime import (
    Schedule,
    deduplicate_stream,
    optimized_join_state,
)

_SESSION_SPAN = ("start_time", "end_time")
_CART_SPAN = ("first_add_time", "last_add_time")


class GapSessions:
    """Sessionize events per device, splitting on inactivity gaps longer than ``max_pause`` seconds."""

    sources = (PAGES, TRACKS)

    def __init__(self, spark: SparkSession, path: str, max_pause: int = 1_800):
        self.table = KeyedTable(
            spark, path, ["day", "anonymous_id", "start_time"], ["day", "anonymous_id"]
        )
        self.max_pause = max_pause

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start or resume the job."""
        event_spans = filter_valid_timestamps(
            streams.events, "anonymous_id"
        ).selectExpr(
            "anonymous_id",
            "timestamp AS start_time",
            "timestamp AS end_time",
            "1L AS events",
            f"bigint(source = '{PAGES.table}') AS page_count",
        )
        return schedule.each_batch_into(self.table, event_spans, self._merge)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return _keep_start_day_rows(self.table.read(), "start_time")

    def _merge(self, event_spans: DataFrame, batch_id: int) -> None:
        """Merge the batch's spans with each device's nearby sessions, without rereading past events."""
        bucketed = event_spans.withColumn(
            "run", time_bucket("start_time", self.max_pause)
        )
        with cached(_merge_spans(bucketed)) as new_spans:
            matched = self.table.read_matching(
                _explode_by_day(new_spans, *_SESSION_SPAN, margin=self.max_pause)
            )
            spans, existing = new_spans, None
            if matched is not None:
                candidates = matched.drop("day").distinct()
                spans, existing = new_spans.unionByName(candidates), _explode_by_day(
                    candidates, *_SESSION_SPAN
                )
            sessions = _merge_spans(
                assign_run_ids(spans, "anonymous_id", self.max_pause)
            )
            self.table.rewrite(
                existing, _explode_by_day(sessions, *_SESSION_SPAN), batch_id
            )


class CheckoutOutcomes:
    """Left join each checkout to the orders that follow in its session within ``max_wait`` seconds."""

    sources = (TRACKS, ORDERS)

    def __init__(self, spark: SparkSession, path: str, max_wait: int = 1_800):
        self.table = KeyedTable(
            spark, path, ["session_id", "checkout_time", "order_id", "order_time"]
        )
        self.max_wait = max_wait

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start or resume the job.

        The stream-stream join is keyed by session and time bucket. This reduces skew from long sessions
        and compares each order only with checkouts in the same or the previous bucket.
        """
        checkouts = deduplicate_stream(
            filter_valid_timestamps(streams.tracks, "session_id")
            .where(col("event_name") == CHECKOUT_STARTED)
            .selectExpr("session_id", "timestamp AS checkout_time")
        )
        valid_orders = filter_valid_timestamps(streams.orders, "session_id", "order_id")
        orders = deduplicate_stream(
            valid_orders.selectExpr("session_id", "order_id", "timestamp AS order_time")
        )
        order_bucket = time_bucket("order_time", self.max_wait)
        matches = (
            checkouts.withColumn("slot", time_bucket("checkout_time", self.max_wait))
            .join(
                orders.withColumn(
                    "slot", explode(array(order_bucket - 1, order_bucket))
                ),
                ["session_id", "slot"],
            )
            .where(
                seconds_between("checkout_time", "order_time").between(0, self.max_wait)
            )
            .drop("slot")
        )
        updates = union_by_name(matches, checkouts)
        with optimized_join_state(updates.sparkSession):
            return schedule.upsert(updates, self.table, "append", _with_placeholders)

    def read(self) -> DataFrame:
        """Return all checkouts with their current outcome."""
        seconds_to_order = seconds_between("checkout_time", "order_time")
        return self.table.read().withColumn("seconds_to_order", seconds_to_order)


class AbandonedCarts:
    """Detect runs of add-to-cart events not followed by a same-session order within ``max_wait`` seconds.

    A cart is reported from its first addition and retracted when its order arrives. Consumers that
    send reminders should filter for rows whose ``last_add_time`` is older than ``max_wait``.
    """

    sources = (TRACKS, ORDERS)

    def __init__(self, spark: SparkSession, path: str, max_wait: int = 3_600):
        lookup_keys = ["day", "session_id"]
        self.table = KeyedTable(
            spark, f"{path}/carts", [*lookup_keys, "first_add_time"], lookup_keys
        )
        self.steps = BatchTable(spark, f"{path}/steps", lookup_keys)
        self.max_wait = max_wait

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start or resume the job."""
        additions = streams.tracks.where(col("event_name") == ADD_TO_CART).selectExpr(
            "session_id", "timestamp", "false AS is_order", "message_id", "product_id"
        )
        orders = streams.orders.selectExpr(
            "session_id", "timestamp", "true AS is_order"
        )
        events = union_by_name(additions, orders)
        return schedule.each_batch_into(
            self.table, filter_valid_timestamps(events, "session_id"), self._merge
        )

    def read(self) -> DataFrame:
        """Return the carts that have no matching order yet."""
        return (
            _keep_start_day_rows(self.table.read(), "first_add_time")
            .where("abandoned")
            .drop("abandoned")
        )

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        """Store the batch's events, then recompute the carts that overlap the affected days.

        The other days those carts span are also read. Partial carts found only on those days are dropped.
        """
        with cached(events):
            self.steps.write(
                _explode_by_day(events, "timestamp", "timestamp"), batch_id
            )
            events_by_day = _explode_by_day(
                events, "timestamp", "timestamp", margin=self.max_wait
            )
            keys = history_keys = events_by_day.select(*self.steps.found_by).distinct()
            existing = self.table.read_matching(keys)
            if existing is not None:
                affected_carts = materialize(existing.drop("day").distinct(), "carts")
                existing = _explode_by_day(affected_carts, *_CART_SPAN)
                history_keys = union_by_name(
                    keys,
                    _explode_by_day(affected_carts, *_CART_SPAN, margin=self.max_wait),
                )
            history = self.steps.read_matching(history_keys)
            carts = _build_carts(
                events if history is None else materialize(history, "steps"),
                self.max_wait,
            )
            updated = (
                _explode_by_day(carts, *_CART_SPAN)
                .join(keys, keys.columns, "left_semi")
                .drop("day")
                .distinct()
            )
            self.table.rewrite(
                existing, _explode_by_day(updated, *_CART_SPAN), batch_id
            )


def _explode_by_day(
    spans: DataFrame, start_column: str, end_column: str, margin: int = 0
) -> DataFrame:
    """Explode each span into one row per ``day`` it overlaps, padding both ends by ``margin`` seconds."""
    start_seconds = unix_seconds(start_column) - margin
    end_seconds = unix_seconds(end_column) + margin
    days = sequence(
        floor(start_seconds / SECONDS_PER_DAY), floor(end_seconds / SECONDS_PER_DAY)
    )
    return spans.withColumn("day", explode(days))


def _keep_start_day_rows(spans_by_day: DataFrame, start_column: str) -> DataFrame:
    return spans_by_day.where(
        col("day") == time_bucket(start_column, SECONDS_PER_DAY)
    ).drop("day")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one per device and ``run``."""
    merged = spans.groupBy("anonymous_id", "run").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("events").alias("events"),
        F.sum("page_count").alias("page_count"),
    )
    return merged.drop("run")


def _with_placeholders(news: DataFrame) -> DataFrame:
    """Add a null-order placeholder row for each new checkout and mark it deleted once an order matches."""
    rows = news.selectExpr(
        "session_id",
        "checkout_time",
        "stack(2, order_id, order_time, false, NULL, NULL, order_id IS NOT NULL)"
        " AS (order_id, order_time, matched)",
    )
    return rows.groupBy("session_id", "checkout_time", "order_id", "order_time").agg(
        bool_or("matched").alias(DELETED)
    )


def _build_carts(events: DataFrame, max_wait: int) -> DataFrame:
    """Group events into carts with an ``abandoned`` flag, using time buckets of ``max_wait`` seconds."""
    bucketed = events.withColumn("slot", time_bucket("timestamp", max_wait))
    spans = bucketed.groupBy("session_id", "slot", "is_order").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time")
    )
    runs = assign_run_ids(spans.where("NOT is_order"), "session_id", max_wait)
    carts = (
        lookup_join(
            bucketed.where("NOT is_order"), runs, ["session_id", "slot"], "inner"
        )
        .groupBy("session_id", "run")
        .agg(
            F.min("timestamp").alias("first_add_time"),
            F.max("timestamp").alias("last_add_time"),
            count_distinct("message_id").alias("additions"),
            count_distinct("product_id").alias("products"),
            F.max("slot").alias("slot"),
        )
    )

    # To detect a conversion, it is enough to check the last order in the cart's bucket and the first in the next.
    candidates = (
        spans.where("is_order")
        .selectExpr(
            "session_id",
            "stack(2, slot, end_time, slot - 1, start_time) AS (slot, order_time)",
        )
        .groupBy("session_id", "slot")
        .agg(collect_list("order_time").alias("orders"))
    )
    has_order = exists(
        "orders",
        lambda time: seconds_between("last_add_time", time).between(0, max_wait),
    )
    flagged = carts.join(candidates, ["session_id", "slot"], "left").withColumn(
        "abandoned", ~has_order.eqNullSafe(True)
    )
    return flagged.drop("run", "slot", "orders")
