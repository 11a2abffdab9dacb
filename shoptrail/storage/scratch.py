"""Intermediate results, stored in the cluster's checkpoint directory to survive executor loss."""

import atexit
import functools
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import default_settings
from shoptrail.storage.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folder_by_table: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``.

    Outside a :func:`scratch_scope`, what is written there stays, like Spark's own checkpoints.
    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    return _create_managed_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within a block on exit. Consume their DataFrames before then."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and return a scan of that table.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics,
    so that it broadcasts the result only if it is small.
    """
    spark = frame.sparkSession
    folder = _create_managed_folder(spark, purpose)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(folder.path)
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    _folder_by_table[materialized_df] = folder
    return materialized_df


def ensure_materialized(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame for cheap repeated reads, unless it is already a scratch table."""
    return frame if frame in _folder_by_table else materialize(frame, purpose)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _folder_by_table.pop(table).remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _create_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_root()
    folder = ManagedFolder(spark, f"{root.rstrip('/')}/shoptrail", purpose)
    if scope := _active_scope.get():
        scope.callback(folder.remove)
    return folder


@functools.cache
def _local_root() -> str:
    folder = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
