"""Parse raw messages into the typed DataFrames that every query plan starts from.

Parsing never drops rows or fails on malformed values. It supports both batch and streaming DataFrames.
"""

from collections.abc import Callable, Collection
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shoptrail.functions.identity import user_key
from shoptrail.functions.numbers import amount, item_count
from shoptrail.functions.times import parse_timestamp
from shoptrail.operators.joins import union_by_name
from shoptrail.sources.catalog import (
    DELIVERY_COLUMNS,
    IDENTIFIES,
    ORDERS,
    PAGES,
    TRACKS,
    Source,
)

# Recognized event names. They are matched exactly.
PAGE_VIEW = "page_view"
SEARCH = "Search"
PRODUCT_VIEWED = "Product Viewed"
ADD_TO_CART = "Add To Cart"
CHECKOUT_STARTED = "Checkout Started"
COUPON_APPLIED = "Coupon Applied"

# Messages can fall in the same second; the collector's message ID and the arrival time break ties.
MESSAGE_ORDER = ("timestamp", "message_id", "received_at")


def typed(raw_df: DataFrame, source: Source, lenient_times: bool = False) -> DataFrame:
    """Add ``user_key`` to raw messages, and parse ``timestamp`` and, for orders, the numeric columns.

    The ``context_`` prefix is stripped from column names, unknown columns are ignored, and missing optional
    columns are null. IDs remain strings, so ``007`` and ``7`` differ. Unparseable values become null.
    """
    source.check(raw_df)
    column_types = {field.name: field.dataType for field in raw_df.schema}

    def build_select_expr(name: str) -> str:
        if name == "timestamp" and name in column_types:
            return name
        return f"string({name if name in column_types else 'NULL'}) AS {name.removeprefix('context_')}"

    projected_df = raw_df.selectExpr(
        *map(build_select_expr, source.text_columns),
        *(name for name in DELIVERY_COLUMNS if name in column_types),
    )
    derived_columns = {
        "user_key": user_key(),
        "timestamp": parse_timestamp(
            projected_df["timestamp"],
            projected_df.schema["timestamp"].dataType,
            lenient_times,
        ),
    }
    if "message_id" in column_types:
        derived_columns["message_id"] = expr("try_cast(message_id AS bigint)")
    if "received_at" in column_types:
        derived_columns["received_at"] = parse_timestamp(
            projected_df["received_at"], column_types["received_at"], lenient=True
        )
    if source == ORDERS:
        derived_columns["order_value"] = amount(projected_df["order_value"])
        derived_columns["items_purchased"] = item_count(projected_df["items_purchased"])
    return projected_df.withColumns(derived_columns)


def union_events(pages_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Union typed page views and track events, recording each row's table in ``source``."""
    page_events_df = pages_df.withColumns(
        {"source": lit(PAGES.table), "event_name": lit(PAGE_VIEW)}
    )
    track_events_df = tracks_df.withColumn("source", lit(TRACKS.table))
    return union_by_name(page_events_df, track_events_df)


def union_with_orders(events_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Union typed events and orders, adding an ``is_order`` flag."""
    return union_by_name(
        events_df.withColumn("is_order", lit(False)),
        orders_df.withColumn("is_order", lit(True)),
    )


def filter_not_null(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return messages_df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_valid_timestamps(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Keep typed messages with a valid timestamp and non-null values in all ``columns``.

    Spark would push a timestamp filter below the parsing projection and parse each value twice. A
    generator blocks that pushdown, while filters on other columns are still pushed down.
    """
    parsed_df = messages_df.withColumn("timestamp", expr("explode(array(timestamp))"))
    return filter_not_null(parsed_df, "timestamp", *columns)


def filter_identified(messages_df: DataFrame) -> DataFrame:
    """Keep typed messages with a user ID or an email, i.e. all except those with the anonymous user key."""
    return messages_df.where("user_id != '' OR email != ''")


class Messages:
    """Access to the shop's raw and typed messages by source, as batch or streaming DataFrames.

    ``read_source`` returns a source's raw DataFrame; it is called once per source, on first use. Timestamps
    are parsed strictly, except for the sources listed in ``lenient_times``.
    """

    def __init__(
        self,
        read_source: Callable[[Source], DataFrame],
        lenient_times: Collection[Source] = (),
    ):
        self._open_source = cache(read_source)
        self.lenient_times = lenient_times

    def raw(self, source: Source) -> DataFrame:
        """Return a source's raw rows after validating their schema."""
        df = self._open_source(source)
        source.check(df)
        return df

    def typed(self, source: Source) -> DataFrame:
        """Return a source's typed rows."""
        return typed(self.raw(source), source, source in self.lenient_times)

    def where(self, condition: Column) -> "Messages":
        """Filter every source by a condition on its raw columns."""
        return Messages(
            lambda source: self.raw(source).where(condition), self.lenient_times
        )

    @cached_property
    def pages(self) -> DataFrame:
        """Typed page views."""
        return self.typed(PAGES)

    @cached_property
    def tracks(self) -> DataFrame:
        """Typed track events."""
        return self.typed(TRACKS)

    @cached_property
    def orders(self) -> DataFrame:
        """Typed order messages."""
        return self.typed(ORDERS)

    @cached_property
    def identifies(self) -> DataFrame:
        """Typed identify (sign-in) messages."""
        return self.typed(IDENTIFIES)

    @cached_property
    def events(self) -> DataFrame:
        """The union of typed page views and track events."""
        return union_events(self.pages, self.tracks)


class MessageTables(Messages):
    """Messages read from a directory with one ``<table>.parquet`` per source."""

    def __init__(
        self, spark: SparkSession, folder: str, lenient_times: Collection[Source] = ()
    ):
        super().__init__(
            lambda source: spark.read.parquet(source.table_path(folder)), lenient_times
        )
