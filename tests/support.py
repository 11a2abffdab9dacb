"""Helpers for building test inputs and comparing results."""

import math
import os
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.queries.sql import prepend_typed_views
from shoptrail.sources.catalog import ALL_SOURCES, Source
from shoptrail.sources.messages import typed

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
EXPORT_FILES_SCHEMA = pa.schema(
    {"object_name": pa.string(), "updated_at": UTC_TIMESTAMP, "content": pa.string()}
)
ERASURE_REQUESTS_SCHEMA = pa.schema({"user_id": pa.string(), "email": pa.string()})
OTHER_TABLE_SCHEMAS = {
    "export_files": EXPORT_FILES_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
}

_message_ids = count(1)


def data_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_raw_table(source: Source, rows: list[dict]) -> pa.Table:
    """Build a raw message table. Omitted columns are null, or defaulted if the collector always sets them."""
    schema = dict.fromkeys(source.text_columns, pa.string())
    schema |= {"message_id": pa.int64(), "received_at": UTC_TIMESTAMP}
    records = [
        {"message_id": next(_message_ids), "received_at": utc("2024-01-10"), **row}
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(schema))


def make_raw_df(spark: SparkSession, source: Source, *rows: dict) -> DataFrame:
    """Build a DataFrame of raw messages."""
    return spark.createDataFrame(make_raw_table(source, list(rows)))


def make_messages_df(spark: SparkSession, source: Source, *rows: dict) -> DataFrame:
    """Build a DataFrame of messages with typed columns."""
    return typed(make_raw_df(spark, source, *rows), source)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a small DataFrame via Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all tables as Parquet, with ``rows`` keyed by table name, and return their directory."""
    for source in ALL_SOURCES:
        pq.write_table(
            make_raw_table(source, rows.get(source.table, [])),
            folder / f"{source.table}.parquet",
        )
    for table, schema in OTHER_TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(table, []), schema),
            folder / f"{table}.parquet",
        )
    return str(folder)


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write text files without newline translation and return their root directory."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(statement))


def query_typed_views(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the typed views and return the sorted rows."""
    return collect_sorted_rows(run_duckdb(data_dir, prepend_typed_views(statement)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC."""
    return sort_rows(
        zip(
            *(column.to_pylist() for column in _normalize_table(result).columns),
            strict=True,
        )
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_rows(
    result: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that a result has exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(
    result: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    actual = _sort_table(_normalize_table(result))
    expected = _sort_table(_normalize_table(reference))
    assert (
        actual.schema == expected.schema
    ), f"got\n{actual.schema}\nexpected\n{expected.schema}"
    if len(actual) != len(expected) or not all(
        map(_columns_match, actual.columns, expected.columns)
    ):
        assert_rows(actual, collect_sorted_rows(expected))


def create_isolated_session(spark: SparkSession, settings: dict) -> SparkSession:
    """Create a separate session so that config overrides do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        UTC_TIMESTAMP if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, types, strict=True)))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _columns_match(a: pa.ChunkedArray, b: pa.ChunkedArray) -> bool:
    if not pa.types.is_floating(a.type):
        return a.equals(b)
    return a.is_null().equals(b.is_null()) and np.allclose(
        a, b, rtol=1e-9, atol=0, equal_nan=True
    )


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
