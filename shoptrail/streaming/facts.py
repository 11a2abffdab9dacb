"""Append-only streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.plans.facts import (
    FACT_EVENTS_SCHEMA,
    FACT_ORDERS_SCHEMA,
    fact_events,
    fact_orders,
)
from shoptrail.sources.catalog import ORDERS, PAGES, TRACKS, column_names
from shoptrail.sources.csv_exports import CsvExport
from shoptrail.sources.listing import list_files
from shoptrail.sources.messages import Messages, typed
from shoptrail.storage.files import Location
from shoptrail.storage.tables import BatchTable
from shoptrail.storage.writers import read_table, replace_table
from shoptrail.streaming.runtime import Schedule

_ORDER_MESSAGES_SCHEMA = "message_id bigint, order_id string, user_key string, timestamp timestamp, order_value double"


class LiveEventFacts:
    """Append event facts from the page and track streams.

    Partitioning with ``by_date`` suits large, infrequent batches. Late data spreads each batch over
    weeks of partitions, so frequent batches would create many small files.
    """

    sources = (PAGES, TRACKS)

    def __init__(self, spark: SparkSession, path: str, by_date: bool = False):
        self.spark = spark
        self.path = path
        self.partition_columns = ["event_date"] if by_date else []

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start or resume the job."""
        return schedule.append(
            fact_events(streams.events), self.path, self.partition_columns
        )

    def read(self) -> DataFrame:
        """Return the event facts from all committed batches."""
        return read_table(self.spark, self.path, FACT_EVENTS_SCHEMA)


class OrdersOnce:
    """Deduplicate order messages on all columns except ``received_at``, appending each when first seen."""

    sources = (ORDERS,)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start or resume the job."""
        deduplicated = streams.raw(ORDERS).drop("received_at").dropDuplicates()
        orders = typed(deduplicated, ORDERS, ORDERS in streams.lenient_times)
        return schedule.append(
            orders.select(*column_names(_ORDER_MESSAGES_SCHEMA)), self.path
        )

    def read(self) -> DataFrame:
        """Return the deduplicated order messages written so far."""
        return read_table(self.spark, self.path, _ORDER_MESSAGES_SCHEMA)


class OrderFiles:
    """Incrementally load order facts from a directory, ingesting each CSV file exactly once.

    Spark's file source ignores some file names, so the stream serves only as a trigger. On each
    trigger, Spark tasks list the directory and files not yet in the job's ledger are loaded, at most
    ``max_files_per_batch`` at a time. Large files are split. Files must appear atomically, for
    example through an object store upload or a rename.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_batch: int = 10_000
    ):
        self.spark = spark
        self.facts_path = f"{path}/facts"
        self.refused_path = f"{path}/refused"
        self.loaded_path = f"{path}/loaded"
        self.ledger = BatchTable(spark, f"{path}/files")
        self.max_files_per_batch = max_files_per_batch

    def start(self, folder: str, schedule: Schedule) -> StreamingQuery:
        """Start or resume watching ``folder``."""
        schedule.check_output(self.spark, self.facts_path)
        for path in (self.facts_path, self.refused_path):
            Location(self.spark, path).make_folder()
        rate_reader = self.spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return schedule.each_batch(
            rate_reader.load(), lambda *_: self._catch_up(folder)
        )

    def read(self) -> DataFrame:
        """Return the order facts from all loaded files."""
        return read_table(self.spark, self.facts_path, FACT_ORDERS_SCHEMA)

    def refused(self) -> DataFrame:
        """Return the rejected files and their missing required columns."""
        return read_table(
            self.spark, self.refused_path, "file string, missing_columns string"
        )

    def _catch_up(self, folder: str) -> None:
        """Load pending files, recording each batch in the ledger first so a retry uses the same files."""
        csv_files = list_files(self.spark, [folder]).where(col("file").endswith(".csv"))
        while True:
            pending_files = csv_files
            batch_id = self.ledger.version()
            if batch_id:
                self._load_once(folder, batch_id)
                pending_files = csv_files.join(self.ledger.read(), "file", "left_anti")
            if pending_files.isEmpty():
                return
            batch_files = pending_files.orderBy("modified_at", "file").limit(
                self.max_files_per_batch
            )
            self.ledger.write(
                batch_files.withColumn("batch", lit(batch_id + 1)), batch_id + 1
            )

    def _load_once(self, folder: str, batch_id: int) -> None:
        """Load a batch idempotently: a retry overwrites only that batch's partition."""
        success_marker = Location(self.spark, f"{self.loaded_path}/{batch_id}")
        if not success_marker.exists():
            export = CsvExport(
                self.spark,
                folder,
                ORDERS,
                only=self.ledger.read().where(col("batch") == batch_id),
            )
            replace_table(
                fact_orders(typed(export.rows(), ORDERS)),
                f"{self.facts_path}/batch={batch_id}",
            )
            replace_table(export.refused, f"{self.refused_path}/batch={batch_id}")
            success_marker.make_marker()
