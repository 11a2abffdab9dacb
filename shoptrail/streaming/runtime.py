"""Read message streams and start streaming queries with exactly-once output."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.session import default_settings
from shoptrail.sources.catalog import Source
from shoptrail.sources.messages import Messages
from shoptrail.storage.files import Location
from shoptrail.storage.scratch import scratch_scope
from shoptrail.storage.tables import KeyedTable

BatchHandler = Callable[[DataFrame, int], None]

# By default, a file source ignores files more than a week older than the newest it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# State is unbounded without a watermark, so keep it on disk and checkpoint only the changelog.
_STATE_SETTINGS = {
    _STATE_STORE_SETTING: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_JOIN_STATE_SETTINGS = {
    # Keep both sides of a join in one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Tracking row counts costs a read before every write, and another when the write is replayed on restart.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def check_output(self, spark: SparkSession, path: str) -> None:
        """Reject non-empty output for a new checkpoint, whose batch IDs would collide with existing ones."""
        if (
            Location(spark, path).count()
            and not Location(spark, self.checkpoint).count()
        ):
            raise FileExistsError(
                f"{path} was not written from the checkpoint {self.checkpoint}"
            )

    def append(
        self, stream: DataFrame, path: str, partition_columns: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append a stream to a Parquet table."""
        self.check_output(stream.sparkSession, path)
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(stream.sparkSession, writer.partitionBy(*partition_columns))

    def each_batch(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID, with at-least-once semantics."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def each_batch_into(
        self,
        table: KeyedTable,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch not yet committed to ``table``."""

        def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # Spark advances its state only when the batch's rows are consumed.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                handler(batch_df, batch_id)

        self.check_output(stream.sparkSession, table.path)
        return self.each_batch(stream, write_if_uncommitted, mode)

    def upsert(
        self,
        stream: DataFrame,
        table: KeyedTable,
        mode: str = "update",
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and upsert the result into a keyed table."""
        return self.each_batch_into(
            table,
            stream,
            lambda batch_df, batch_id: table.write(transform(batch_df), batch_id),
            mode,
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(spark, _STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


class MessageStreams(Messages):
    """Read the message tables in a directory as streams that pick up new Parquet files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lenient_times: Collection[Source] = (),
        max_batch_bytes: int = 64 * 2**30,
    ):
        def read_stream(source: Source) -> DataFrame:
            reader = spark.readStream.options(
                **NO_FILE_AGE_LIMIT, maxBytesPerTrigger=max_batch_bytes
            )
            return reader.schema(source.schema).parquet(source.table_path(folder))

        super().__init__(read_stream, lenient_times)


class StreamingJob(Protocol):
    """Interface for message stream jobs, each constructed from a Spark session and an output path."""

    sources: Sequence[Source]

    def start(self, streams: Messages, schedule: Schedule) -> StreamingQuery:
        """Start the job, or resume it from the schedule's checkpoint."""

    def read(self) -> DataFrame:
        """Return the job's current output."""


def optimized_join_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce RocksDB state overhead for stream-stream joins started in this context.

    Progress reports include the state size in bytes, but no row count. Existing checkpoints keep their
    original state format, and sessions configured with another state store provider are unaffected.
    """
    uses_rocksdb = spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB) == _ROCKSDB
    return default_settings(spark, _JOIN_STATE_SETTINGS if uses_rocksdb else {})


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` has no partial aggregation, so it shuffles every duplicate of a row
    to one task. Deduplicating within each Arrow batch first acts as a map-side combine.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
