"""Source definitions for the four message types delivered by the shop's collector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

_SENDER_COLUMNS = (
    "anonymous_id",
    "user_id",
    "email",
    "context_session_id",
    "timestamp",
)

# Ingestion metadata that the collector adds to each delivery. Often missing from CSV exports.
DELIVERY_COLUMNS = {"message_id": "bigint", "received_at": "timestamp"}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string such as ``name type, name type``."""
    return [column.split()[0] for column in schema.split(",")]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class Source:
    """The table name, export folder and string columns of a message type."""

    table: str
    export_folder: str
    required: tuple[str, ...]
    optional: tuple[str, ...]

    @property
    def text_columns(self) -> tuple[str, ...]:
        """All columns sent by the client, both required and optional."""
        return self.required + self.optional

    @property
    def schema(self) -> str:
        """The declared schema of the raw table, as a DDL string."""
        column_types = {
            **dict.fromkeys(self.text_columns, "string"),
            **DELIVERY_COLUMNS,
        }
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def table_path(self, data_dir: str) -> str:
        """Return the path of the raw table under ``data_dir``."""
        return f"{data_dir}/{self.table}.parquet"

    def check(self, raw_df: DataFrame) -> None:
        """Raise :class:`MissingColumnsError` unless ``raw_df`` has all required columns."""
        missing = sorted(set(self.required) - set(raw_df.columns))
        if missing:
            raise MissingColumnsError(
                f"{self.table} lacks the columns {', '.join(missing)}"
            )


PAGES = Source(
    table="page_views",
    export_folder="pages",
    required=(*_SENDER_COLUMNS, "page_url"),
    optional=("context_campaign_source", "context_device_type"),
)
TRACKS = Source(
    table="track_events",
    export_folder="tracks",
    required=(*_SENDER_COLUMNS, "event_name"),
    optional=("product_id", "search_text"),
)
ORDERS = Source(
    table="order_completed",
    export_folder="order_completed",
    required=(*_SENDER_COLUMNS, "order_id", "order_value", "items_purchased"),
    optional=("context_device_type",),
)
IDENTIFIES = Source(
    table="identifies",
    export_folder="identifies",
    required=(),
    optional=(*_SENDER_COLUMNS, "full_name", "country", "loyalty_tier"),
)

FACT_SOURCES = (PAGES, TRACKS, ORDERS)
ALL_SOURCES = (*FACT_SOURCES, IDENTIFIES)
