"""Shared Spark session and test data fixtures."""

import pytest
from pyspark.sql import SparkSession

from shoptrail.operators.ordered import HOT_KEY_ROWS_SETTING
from shoptrail.session import create_session
from shoptrail.sources.catalog import ALL_SOURCES
from tests.awkward_shop import write_edge_case_tables
from tests.support import (
    data_folder,
    create_isolated_session,
    write_files,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone, since results must not depend on the session time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = create_session(
        "shoptrail-tests",
        {
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large inputs with a low hot-key threshold and no auto-broadcast joins."""
    return create_isolated_session(
        spark,
        {
            HOT_KEY_ROWS_SETTING: 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 7,
        },
    )


@pytest.fixture(scope="session")
def non_ansi_spark(spark: SparkSession) -> SparkSession:
    """Create a session with ANSI mode disabled, so invalid casts return null instead of failing."""
    return create_isolated_session(spark, {"spark.sql.ansi.enabled": False})


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to the sample dataset: six months of messages from a small shop."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case tables with ties, boundary values, duplicates, nulls and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The CSV exports of one buyer, who is made up for the tests, and one unusable file."""
    header = "anonymous_id,user_id,email,context_session_id,timestamp"
    identity_fields = "device,007,A-Rather-Long-Address@example.test,visit"
    files = {
        "pages/a.csv": [
            f"{header},page_url",
            f"{identity_fields},2024-01-05 10:00:00,/",
            f"{identity_fields},2024-01-06T09:00:00Z,/cart",
        ],
        "tracks/a.csv": [
            f"event_name,{header}",
            f"Search,{identity_fields},2024-01-05 10:01:00",
        ],
        "order_completed/a.csv": [
            f"{header},order_id,order_value,items_purchased",
            f"{identity_fields},2024-01-05 10:02:00,1,12.5,2",
        ],
        "order_completed/lacking.csv": [
            f"{header},order_id",
            f"{identity_fields},2024-01-05 10:03:00,2",
        ],
        "identifies/a.csv": ["user_id,shoe size", "007, 41 "],
    }
    return write_files(
        tmp_path_factory.mktemp("exports"),
        {name: "\n".join(files[name]) for name in files},
    )


@pytest.fixture(scope="session")
def monotonous_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write source tables containing only duplicates of a single message."""
    message = {name: "1" for source in ALL_SOURCES for name in source.text_columns}
    message |= {"message_id": 1, "timestamp": "2023-11-05 10:00:00"}
    rows_by_table = {source.table: [message] * 100 for source in ALL_SOURCES}
    return write_tables(tmp_path_factory.mktemp("monotonous"), **rows_by_table)
