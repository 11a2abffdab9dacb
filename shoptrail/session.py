"""Helpers for Spark session creation, temporary configuration and concurrent job submission."""

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_settings_lock = threading.Lock()
_setting_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def create_session(
    app_name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UTC time zone and ``settings`` applied.

    The library's results do not depend on the session's time zone, ANSI mode or overwrite mode,
    so callers can also use their own session.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site adds milliseconds to every column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap, including across threads. Settings are reference counted and are unset
    when the last context using them exits.
    """
    with _settings_lock:
        ref_counts = _setting_ref_counts.setdefault(spark, Counter())
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                ref_counts.setdefault(key, 0)
        managed_keys = [key for key in settings if key in ref_counts]
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _settings_lock:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    del ref_counts[key]
                    spark.conf.unset(key)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark so each task lists many folders and reads hundreds of small files instead of 32."""
    return default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                core_count(spark)
            ),
            "spark.sql.files.openCostInBytes": "256k",
        },
    )


def aggregate_pushdown_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable Parquet aggregate pushdown so per-partition counts read only file footers.

    The table must be both opened and counted inside the context.
    """
    return default_settings(
        spark,
        {
            # Spark's default list minus Parquet, because only the V2 reader supports aggregate pushdown.
            "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
            "spark.sql.parquet.aggregatePushdown": "true",
        },
    )


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run in parallel."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to independent items in a thread pool, overlapping their Spark jobs to use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
