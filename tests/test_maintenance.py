"""Compaction, erasure and pseudonymous exports. The people and secrets are made up for the tests."""

import hashlib
import hmac
import shutil
from datetime import date
from pathlib import Path

import pytest

from shoptrail.jobs.privacy import erase_users, export_pseudonymous
from shoptrail.jobs.warehouse import FACT_EVENTS, FACT_ORDERS, USER_STATS, Warehouse
from shoptrail.queries import privacy
from shoptrail.queries.history import fact_events_compaction
from shoptrail.session import aggregate_pushdown_settings
from shoptrail.sources.catalog import ORDERS, PAGES, TRACKS
from shoptrail.sources.messages import MessageTables, union_events
from shoptrail.storage import dated
from shoptrail.storage.dated import DatePartitionedTable
from tests.support import (
    query_typed_views,
    assert_rows,
    make_df,
    make_messages_df,
    physical_plan,
    write_tables,
)

MONDAY = date(2024, 1, 8)
TUESDAY = date(2024, 1, 9)
BATCHES = {
    1: [(1, MONDAY), (2, TUESDAY), (3, None)],
    2: [(1, MONDAY), (1, MONDAY), (4, None)],
}
ALL_ROWS = [(*row, batch_id) for batch_id, rows in BATCHES.items() for row in rows]


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def add(table: DatePartitionedTable, batch_id: int, rows: list[tuple]) -> None:
    table.add_batch(make_df(table.spark, "value int, day date", rows), batch_id)


@pytest.fixture
def table(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path), "value int, day date, batch int", "day"
    )
    for batch_id, rows in BATCHES.items():
        add(table, batch_id, rows)
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_keeps_batches_idempotent(
    table, tmp_path
):
    tuesday_files = data_files(tmp_path / f"day={TUESDAY}")
    assert table.compact(target_bytes=10) == []
    assert set(table.compact()) == {MONDAY, None}
    compacted_files = data_files(tmp_path)
    assert len(compacted_files) == 3 and tuesday_files < compacted_files

    add(table, 2, BATCHES[2])
    assert table.compact() == [] and data_files(tmp_path) == compacted_files
    add(table, 3, [(5, MONDAY)])
    assert_rows(table.read(), [*ALL_ROWS, (5, MONDAY, 3)])


def test_next_write_recovers_compaction_interrupted_after_partition_delete(
    table, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / f"day={MONDAY}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dated, "replace_dates", delete_partition_and_fail)
        table.compact()
    add(table, 3, [(5, MONDAY)])
    table.compact()
    assert_rows(table.read(), [*ALL_ROWS, (5, MONDAY, 3)])


def test_retrying_partially_written_batch_does_not_duplicate_rows(table, monkeypatch):
    original_append = dated.append_rows

    def append_partially_and_fail(df, *args):
        original_append(df.where("value = 5"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dated, "append_rows", append_partially_and_fail)
        add(table, 3, [(5, MONDAY), (6, None)])
    add(table, 3, [(5, MONDAY), (6, None)])
    assert_rows(table.read(), [*ALL_ROWS, (5, MONDAY, 3), (6, None, 3)])


def test_compaction_preserves_fact_aggregates(spark, awkward_shop):
    report_df = fact_events_compaction(spark, awkward_shop)
    expected_sql = """SELECT ts::DATE, count(*), count(page_url), count(DISTINCT session_id), min(ts), max(ts),
                         count(DISTINCT date_trunc('week', received)), 1, true FROM shop_events GROUP BY 1"""
    actual_df = report_df.selectExpr(
        "* EXCEPT (files_before, bytes_before)", "files_before >= batches"
    )
    assert_rows(actual_df, query_typed_views(awkward_shop, expected_sql))


def test_erasure_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_row(day: int, user_id: str | None, email: str | None = None) -> dict:
        return {
            "user_id": user_id,
            "email": email,
            "timestamp": f"2024-01-0{day} 10:00:00",
        }

    views = make_messages_df(
        spark,
        PAGES,
        make_row(1, "7"),
        make_row(2, "7"),
        make_row(2, "8", "Zoë@example.test"),
        make_row(2, "007"),
        make_row(3, ""),
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(
        union_events(views, make_messages_df(spark, TRACKS)),
        make_messages_df(spark, ORDERS, make_row(0, "7")),
        MONDAY,
        "load",
    )
    unaffected_files = data_files(tmp_path / "fact_events/event_date=2024-01-03")
    requests = make_df(
        spark,
        "user_id string, email string",
        [("7", None), ("7", ""), ("", "ZOË@example.test")],
    )

    original_rewrite = DatePartitionedTable.rewrite

    def fail_on_orders_rewrite(table, *args):
        if table.date_column == FACT_ORDERS.date_column:
            raise InterruptedError
        original_rewrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "rewrite", fail_on_orders_rewrite)
        erase_users(warehouse, requests)
    erase_users(warehouse, requests)
    files_after_erasure = data_files(tmp_path)
    erase_users(warehouse, requests)

    assert unaffected_files < files_after_erasure == data_files(
        tmp_path
    ) and not data_files(tmp_path / "fact_events/_staged")
    assert_rows(warehouse.read(FACT_EVENTS).select("user_id"), [("007",), ("",)])
    assert_rows(warehouse.read(USER_STATS).select("user_key"), [("007||",), ("||",)])
    assert warehouse.read(FACT_ORDERS).isEmpty()


def test_erasure_pushes_down_counts_and_matches_requests_once(
    spark, tmp_path, monkeypatch
):
    messages = [
        {"user_id": user_id, "timestamp": f"{MONDAY} 10:00:00"} for user_id in "78"
    ]
    data_dir = write_tables(
        tmp_path,
        page_views=messages,
        order_completed=messages,
        erasure_requests=[{"user_id": "7"}],
    )
    materialize = privacy.materialize
    rewrite = DatePartitionedTable.rewrite
    plans = []
    rewrites = []

    def spy_materialize(df, purpose):
        plans.append(physical_plan(df))
        return materialize(df, purpose)

    def spy_rewrite(table, df, dates):
        rewrites.append(
            (
                physical_plan(df).count("Join"),
                any(data_dir in file for file in df.inputFiles()),
            )
        )
        rewrite(table, df, dates)

    monkeypatch.setattr(privacy, "materialize", spy_materialize)
    monkeypatch.setattr(DatePartitionedTable, "rewrite", spy_rewrite)
    assert_rows(
        privacy.user_erasure(spark, data_dir).select("erased_rows", "kept_rows"),
        [(1, 1)] * 3,
    )
    assert "PushedAggregation: [COUNT(*)]" in plans[0] and "user_key" not in plans[0]
    assert rewrites == [(1, False)] * 3


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_erasure_distinguishes_edge_case_ids_and_preserves_retained_duplicates(
    request, session, tmp_path
):
    def make_rows(users: list[tuple], day: date | None) -> list[dict]:
        return [
            {"user_id": user, "email": email, "timestamp": day and f"{day} 10:00:00"}
            for user, email in users
        ]

    spark = request.getfixturevalue(session)
    erased = [
        ("a||b", None),
        ("a||b", ""),
        (None, "X@example.test"),
        ("9", "x@example.test"),
    ] * 2
    retained = [
        ("a", "b||"),
        ("9", None),
        (" a||b", None),
        (None, None),
        ("", ""),
        (None, ""),
    ] * 2
    views = make_messages_df(
        spark,
        PAGES,
        *make_rows(erased + retained, None),
        *make_rows(erased, MONDAY),
        *make_rows(retained, TUESDAY),
    )
    orders = make_messages_df(
        spark,
        ORDERS,
        *make_rows(retained, None),
        *make_rows(erased + retained, TUESDAY),
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(
        union_events(views, make_messages_df(spark, TRACKS)), orders, TUESDAY, "load"
    )
    unaffected_files = {
        *tmp_path.glob(f"fact_events/*={TUESDAY}/part-*"),
        *tmp_path.glob("fact_orders/*=__*/part-*"),
    }
    requests = [
        ("a||b", None),
        ("a||b", ""),
        (None, "x@EXAMPLE.test"),
        (None, None),
        ("", ""),
    ]
    erase_users(warehouse, make_df(spark, "user_id string, email string", requests))

    assert len(unaffected_files) == 2 and unaffected_files < data_files(tmp_path)
    for fact_table in (FACT_EVENTS, FACT_ORDERS):
        assert_rows(warehouse.read(fact_table).select("user_id", "email"), retained * 2)
    assert_rows(
        warehouse.read(USER_STATS).select("user_key"), [("9||",), (" a||b||",), ("||",)]
    )
    fact_counts = [
        (fact_table.name, day, len(retained))
        for fact_table in (FACT_EVENTS, FACT_ORDERS)
        for day in (None, TUESDAY)
    ]
    with aggregate_pushdown_settings(spark):
        row_counts = warehouse.audit().select(
            "table_name", "partition_date", "row_count"
        )
        assert_rows(row_counts, [*fact_counts, (USER_STATS.name, TUESDAY, 3)])


def test_export_replaces_ids_with_hmac_digests(spark, awkward_shop, tmp_path):
    def pseudonymize(id_type: str, value: str | None) -> str | None:
        key = hashlib.sha512(f"{id_type}:second".encode()).digest()
        return (
            None
            if value is None
            else hmac.new(key, value.encode(), "sha256").hexdigest()
        )

    tables = MessageTables(spark, awkward_shop)
    for secret in ("first", "second"):
        exported_df = export_pseudonymous(
            tables.events, tables.orders, secret, str(tmp_path)
        )
    plaintext_sql = """SELECT source, message_id, received, ts, event_name, path, amount,
                      nullif(user_key, '||'), anonymous_id, session_id FROM messages WHERE source != 'identifies'"""
    rows = query_typed_views(awkward_shop, plaintext_sql)
    id_types = ("user", "device", "session")
    assert_rows(
        exported_df, [(*row[:7], *map(pseudonymize, id_types, row[7:])) for row in rows]
    )
