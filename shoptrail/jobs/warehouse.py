"""Warehouse of fact tables, user snapshots and dimension tables under one root directory."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from shoptrail.functions.identity import with_user_key
from shoptrail.plans.dimensions import build_dimension_tables
from shoptrail.plans.facts import (
    FACT_EVENTS_SCHEMA,
    FACT_ORDERS_SCHEMA,
    fact_events,
    fact_orders,
)
from shoptrail.plans.user_stats import (
    USER_STATS_SCHEMA,
    build_historical_snapshots,
    user_stats,
)
from shoptrail.storage.dated import DatePartitionedTable
from shoptrail.storage.files import Location
from shoptrail.storage.writers import replace_dates, replace_table, write_and_reload_all


@dataclass(frozen=True)
class Table:
    """Name, schema and date partition column of a Parquet table in the warehouse."""

    name: str
    schema: str
    date_column: str


FACT_EVENTS = Table("fact_events", FACT_EVENTS_SCHEMA, "event_date")
FACT_ORDERS = Table("fact_orders", FACT_ORDERS_SCHEMA, "order_date")
USER_STATS = Table("user_stats", USER_STATS_SCHEMA, "snapshot_date")


class Warehouse:
    """Loads and reads the tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: Table) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{table.name}"

    def dated(self, table: Table) -> DatePartitionedTable:
        """Return a handle for partition-level operations on a table."""
        return DatePartitionedTable(
            self.spark, self.path(table), table.schema, table.date_column
        )

    def read(self, table: Table) -> DataFrame:
        """Read all partitions of a table."""
        return self.dated(table).read()

    def read_snapshot(self, snapshot_date: date) -> DataFrame:
        """Read the user snapshot for ``snapshot_date``."""
        return self.read(USER_STATS).where(col(USER_STATS.date_column) == snapshot_date)

    def write_facts(self, events: DataFrame, orders: DataFrame) -> None:
        """Overwrite both fact tables."""
        for table, facts in _build_facts(events, orders).items():
            replace_table(facts, self.path(table), table.date_column)

    def write_snapshot(
        self, events: DataFrame, orders: DataFrame, snapshot_date: date
    ) -> None:
        """Build the snapshot for ``snapshot_date`` and overwrite only that partition."""
        self._replace_snapshots(
            user_stats(events, orders, snapshot_date), [snapshot_date]
        )

    def backfill_snapshots(
        self, events: DataFrame, orders: DataFrame, dates: Sequence[date]
    ) -> None:
        """Overwrite the partitions for ``dates`` with point-in-time snapshots as of each date."""
        self._replace_snapshots(
            build_historical_snapshots(events, orders, dates), dates
        )

    def write_dimensions(
        self, events: DataFrame, orders: DataFrame, identifies: DataFrame
    ) -> dict[str, DataFrame]:
        """Overwrite the dimension tables and return the written tables, keyed by name."""
        return write_and_reload_all(
            build_dimension_tables(events, orders, identifies), self.folder
        )

    def load(
        self, events: DataFrame, orders: DataFrame, snapshot_date: date, load_id: str
    ) -> list[Table]:
        """Run all pending :meth:`load_steps` and return the tables they wrote."""
        return list(self.load_steps(events, orders, snapshot_date, load_id))

    def load_steps(
        self, events: DataFrame, orders: DataFrame, snapshot_date: date, load_id: str
    ) -> Iterator[Table]:
        """Write both fact tables, then the snapshot from the stored facts, yielding each table once written.

        Each completed table gets a success marker for ``load_id``, so a retry with the same id
        writes only the incomplete tables. The marker is stored alongside the data files, so it is
        removed when another load overwrites them.
        """
        for table, facts in _build_facts(events, orders).items():
            marker = self._marker(self.path(table), load_id)
            if not marker.exists():
                replace_table(facts, self.path(table), table.date_column)
                marker.make_marker()
                yield table

        partition_path = f"{self.path(USER_STATS)}/{USER_STATS.date_column}={snapshot_date.isoformat()}"
        marker = self._marker(partition_path, load_id)
        if not marker.exists():
            self.write_snapshot(
                self.read(FACT_EVENTS), self.read(FACT_ORDERS), snapshot_date
            )
            marker.make_marker()
            yield USER_STATS

    def audit(self) -> DataFrame:
        """Return the row count, distinct users and revenue per partition of the fact and snapshot tables.

        Events, by far the largest table, are aggregated separately so row counts can come from Parquet footers.
        """

        def read_audit_columns(table: Table, revenue_expr: str) -> DataFrame:
            return with_user_key(self.read(table)).selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.date_column} AS partition_date",
                "user_key",
                f"double({revenue_expr}) AS revenue",
            )

        def aggregate_metrics(df: DataFrame, *group_keys: str) -> DataFrame:
            return df.groupBy(*group_keys).agg(
                count("*").alias("row_count"),
                count_distinct("user_key").alias("user_keys"),
                F.sum("revenue").alias("revenue"),
            )

        revenue_df = read_audit_columns(FACT_ORDERS, "order_value").unionByName(
            read_audit_columns(USER_STATS, "total_revenue")
        )
        event_metrics = aggregate_metrics(
            read_audit_columns(FACT_EVENTS, "NULL"), "partition_date"
        )
        return aggregate_metrics(
            revenue_df, "table_name", "partition_date"
        ).unionByName(event_metrics.withColumn("table_name", lit(FACT_EVENTS.name)))

    def _replace_snapshots(self, snapshots: DataFrame, dates: Sequence[date]) -> None:
        replace_dates(snapshots, self.path(USER_STATS), USER_STATS.date_column, dates)

    def _marker(self, folder: str, load_id: str) -> Location:
        return Location(self.spark, f"{folder}/_LOADED_{quote(load_id, safe='')}")


def _build_facts(events: DataFrame, orders: DataFrame) -> dict[Table, DataFrame]:
    return {FACT_EVENTS: fact_events(events), FACT_ORDERS: fact_orders(orders)}
