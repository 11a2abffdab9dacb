"""Queries that replay the full history through a streaming job and return its stored output."""

from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries.dates import DELIVERY_CUTOFFS, SNAPSHOT_DATE
from shoptrail.sources.catalog import ORDERS
from shoptrail.sources.messages import MessageTables
from shoptrail.sources.object_store import in_folders, read_archive
from shoptrail.storage.scratch import scratch_folder
from shoptrail.streaming.facts import LiveEventFacts, OrderFiles, OrdersOnce
from shoptrail.streaming.journeys import AbandonedCarts, CheckoutOutcomes, GapSessions
from shoptrail.streaming.replay import replay_messages, replay_objects
from shoptrail.streaming.runtime import StreamingJob
from shoptrail.streaming.totals import HourlyEvents, LiveUserStats, SlidingRevenue

Job = TypeVar("Job", bound=StreamingJob)


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order facts from CSV files as they arrive."""
    job = OrderFiles(spark, scratch_folder(spark, "live"))
    files = in_folders(read_archive(spark, data_dir), [ORDERS.export_folder])
    replay_objects(spark, job, files, DELIVERY_CUTOFFS)
    return job.read()


def stream_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append event facts from the page view and track event streams."""
    return _run_replay(LiveEventFacts, spark, data_dir).read()


def stream_orders_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, emitting each message on first arrival."""
    return _run_replay(OrdersOnce, spark, data_dir).read()


def stream_user_stats(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the user snapshot, updated incrementally from three streams."""
    return _run_replay(LiveUserStats, spark, data_dir).read(snapshot_date)


def stream_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per hour and event name."""
    return _run_replay(HourlyEvents, spark, data_dir).read()


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales over a one-hour window that slides every 15 minutes."""
    return _run_replay(SlidingRevenue, spark, data_dir).read()


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per device with a 30-minute inactivity gap."""
    return _run_replay(GapSessions, spark, data_dir).read()


def stream_checkout_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each checkout to the orders placed in the next 30 minutes, keeping unmatched checkouts."""
    return _run_replay(CheckoutOutcomes, spark, data_dir).read()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect carts with no order within an hour of the last add-to-cart event."""
    return _run_replay(AbandonedCarts, spark, data_dir).read()


def _run_replay(job_type: type[Job], spark: SparkSession, data_dir: str) -> Job:
    job = job_type(spark, scratch_folder(spark, "live"))
    replay_messages(spark, job, MessageTables(spark, data_dir), DELIVERY_CUTOFFS)
    return job
