"""Replay historical data through a streaming job in arrival order.

This shows what the job would have produced. The job stops after each arrival batch and resumes
from its checkpoint for the next, as it would under a scheduler.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import run_concurrently, small_file_settings
from shoptrail.sources.arrivals import arrival_batches
from shoptrail.sources.catalog import Source
from shoptrail.sources.messages import Messages
from shoptrail.sources.object_store import write_objects
from shoptrail.storage.files import Location
from shoptrail.storage.scratch import scratch_folder, scratch_scope
from shoptrail.streaming.facts import OrderFiles
from shoptrail.streaming.runtime import MessageStreams, Schedule, StreamingJob


def replay_messages(
    spark: SparkSession, job: StreamingJob, history: Messages, cutoffs: Sequence[date]
) -> None:
    """Replay all messages from the job's sources, split into batches at ``cutoffs``."""
    with scratch_scope():
        folder = scratch_folder(spark, "replay")
        streams = MessageStreams(spark, folder, history.lenient_times)
        for batch_filter in arrival_batches(cutoffs).values():
            _deliver(spark, history.where(batch_filter), job.sources, folder)
            job.start(streams, Schedule(f"{folder}/checkpoint")).awaitTermination()


def replay_objects(
    spark: SparkSession, job: OrderFiles, objects: DataFrame, cutoffs: Sequence[date]
) -> None:
    """Replay archived objects as files in the job's input directory, batched by ``updated_at``."""
    with scratch_scope(), small_file_settings(spark):
        folder = scratch_folder(spark, "replay")
        input_path = f"{folder}/inbox"
        Location(spark, input_path).make_folder()
        for batch_filter in arrival_batches(cutoffs, "updated_at").values():
            write_objects(objects.where(batch_filter), input_path)
            job.start(input_path, Schedule(f"{folder}/checkpoint")).awaitTermination()


def _deliver(
    spark: SparkSession, messages: Messages, sources: Sequence[Source], folder: str
) -> None:
    def append_messages(source: Source) -> None:
        messages.raw(source).write.mode("append").parquet(source.table_path(folder))

    run_concurrently(spark, append_messages, sources)
