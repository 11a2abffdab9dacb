"""Tests for batch job outputs, idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, raise_error

from shoptrail.jobs.exports import load_exports
from shoptrail.jobs.incremental import (
    ActivitySketches,
    CurrentOrders,
    CurrentProfiles,
    CurrentUserStats,
    EventFacts,
)
from shoptrail.jobs.quarantine import quarantine_orders
from shoptrail.jobs.warehouse import FACT_EVENTS, FACT_ORDERS, USER_STATS, Warehouse
from shoptrail.queries.dates import DELIVERY_CUTOFFS, SNAPSHOT_DATE
from shoptrail.queries.sql import get_query_sql
from shoptrail.sources.arrivals import arrival_batches
from shoptrail.sources.catalog import ALL_SOURCES, IDENTIFIES, ORDERS, PAGES
from shoptrail.sources.messages import MessageTables
from tests.support import (
    query_typed_views,
    assert_rows,
    assert_same_table,
    run_duckdb,
    utc,
    write_files,
)

MONDAY = date(2024, 1, 8)
TUESDAY = date(2024, 1, 9)


@pytest.fixture(scope="module")
def history(spark, awkward_shop):
    return MessageTables(spark, awkward_shop)


@pytest.fixture(scope="module")
def deliveries(history):
    return {
        batch_id: history.where(predicate)
        for batch_id, predicate in arrival_batches(DELIVERY_CUTOFFS).items()
    }


@pytest.fixture
def paths(small_exports):
    return {source: f"{small_exports}/{source.export_folder}" for source in ALL_SOURCES}


def test_daily_load_writes_tables_reports_errors_and_prints_preview(
    spark, paths, tmp_path, capsys
):
    result = load_exports(spark, paths, str(tmp_path), MONDAY)

    assert_rows(
        result.user_stats.select(
            "user_key", "total_events", "total_revenue", "event_last_timestamp"
        ),
        [("007||a-rather-long-address@example.test", 3, 12.5, utc("2024-01-05 10:01"))],
    )
    assert (result.fact_events.count(), result.fact_orders.count()) == (3, 1)
    assert_rows(
        result.refused_files.drop("file"),
        [("order_completed", "items_purchased,order_value")],
    )
    assert_rows(
        result.time_losses.where("unreadable_times > 0"), [("page_views", 2, 0, 1)]
    )
    landed_df = MessageTables(spark, f"{tmp_path}/landing").raw(IDENTIFIES)
    assert_rows(
        landed_df.select("user_id", "shoe size", "country"), [("007", " 41 ", None)]
    )
    assert "007||a-rather-long-address@example.test" in capsys.readouterr().out


def test_daily_load_rerun_overwrites_only_its_snapshot_date(spark, paths, tmp_path):
    for day in (MONDAY, TUESDAY):
        load_exports(spark, paths, str(tmp_path), day, preview_rows=0)
    load_exports(
        spark, paths, str(tmp_path), TUESDAY, lenient_times=[PAGES], store_facts=True
    )

    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows(
        warehouse.read(USER_STATS).select(
            "snapshot_date", "total_events", "event_last_timestamp"
        ),
        [(MONDAY, 3, utc("2024-01-05 10:01")), (TUESDAY, 3, utc("2024-01-06 09:00"))],
    )
    assert warehouse.read(FACT_EVENTS).count() == 3
    assert MessageTables(spark, f"{tmp_path}/landing").identifies.count() == 1


def test_missing_source_fails_load_before_any_write(spark, paths, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_exports(
            spark, paths | {IDENTIFIES: str(tmp_path / "absent")}, str(tmp_path), MONDAY
        )
    assert list(tmp_path.iterdir()) == []


def test_interrupted_load_reruns_only_incomplete_steps(
    spark, history, awkward_shop, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    load_args = (history.events, history.orders, SNAPSHOT_DATE)
    assert next(warehouse.load_steps(*load_args, load_id="first")) == FACT_EVENTS
    failing_df = history.orders.withColumn(
        "order_id", raise_error(lit("executor lost")).cast("string")
    )
    with pytest.raises(PySparkException, match="executor lost"):
        warehouse.load(history.events, failing_df, SNAPSHOT_DATE, load_id="first")
    write_files(
        tmp_path, {"fact_orders/order_date=2020-01-01/part-0.parquet": "cut short"}
    )

    assert warehouse.load(*load_args, load_id="first") == [FACT_ORDERS, USER_STATS]
    assert warehouse.load(*load_args, load_id="first") == []
    expected = run_duckdb(awkward_shop, get_query_sql("warehouse_load_restart"))
    assert_same_table(warehouse.audit(), expected)

    assert warehouse.load(*load_args, load_id="second") == [
        FACT_EVENTS,
        FACT_ORDERS,
        USER_STATS,
    ]
    assert_same_table(warehouse.audit(), expected)


def test_each_fact_key_has_one_dimension_row(spark, history, awkward_shop, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    dimensions = warehouse.write_dimensions(
        history.events, history.orders, history.identifies
    )
    key_exprs = {
        "dim_user": "user_key",
        "dim_device": "anonymous_id",
        "dim_date": "ts::DATE",
        "dim_page": "path",
        "dim_event_type": "event_name",
    }
    assert dimensions.keys() == key_exprs.keys()
    for name, df in dimensions.items():
        expected_sql = f"""
            SELECT {key_exprs[name]} AS key, min(ts), max(ts),
                   count(*) FILTER (source != 'order_completed'), count(*) FILTER (source = 'order_completed')
            FROM messages WHERE source != 'identifies' AND key IS NOT NULL GROUP BY key
        """
        assert_rows(
            df.select(df.columns[0], *df.columns[-4:]),
            query_typed_views(awkward_shop, expected_sql),
        )

    profiles = run_duckdb(
        awkward_shop, get_query_sql("user_profile_upsert")
    ).to_pylist()
    tiers = {profile["user_id"]: profile["loyalty_tier"] for profile in profiles}
    assert all(
        user.loyalty_tier == tiers.get(user.user_id)
        for user in dimensions["dim_user"].collect()
    )


def test_every_order_is_either_accepted_or_quarantined(spark, history, tmp_path):
    raw_df = history.raw(ORDERS)
    rejected_df = quarantine_orders(
        raw_df, f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")

    key_cols = ["message_id", "received_at"]
    assert_same_table(
        accepted_df.select(key_cols).union(rejected_df.select(key_cols)),
        raw_df.select(key_cols),
    )
    assert rejected_df.columns == [*raw_df.columns, "failed_checks"]
    non_null_df = accepted_df.dropna(
        subset=["order_id", "timestamp", "order_value", "items_purchased"]
    )
    assert non_null_df.count() == accepted_df.count() > 0


@pytest.mark.parametrize(
    ("table_type", "query"),
    [(CurrentOrders, "fact_orders_upsert"), (CurrentProfiles, "user_profile_upsert")],
)
def test_upserts_are_idempotent_and_order_independent(
    spark, deliveries, awkward_shop, tmp_path, table_type, query
):
    for batch_id, delivery_id in [(3, 3), (1, 1), (2, 2), (2, 2), (4, 1)]:
        table_type(spark, str(tmp_path)).merge(deliveries[delivery_id], batch_id)
    assert_same_table(
        table_type(spark, str(tmp_path)).read(),
        run_duckdb(awkward_shop, get_query_sql(query)),
    )


def test_orders_with_null_id_are_stored_separately(spark, history, tmp_path):
    table = CurrentOrders(spark, str(tmp_path))
    table.merge(history, 1)
    assert (
        table.without_id.read().count()
        == history.orders.where("order_id IS NULL").count()
        > 0
    )


def test_user_stats_recover_from_failure_between_writes(
    spark, deliveries, awkward_shop, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise InterruptedError

    interrupted = CurrentUserStats(spark, str(tmp_path))
    interrupted.merge(deliveries[3], 3)
    monkeypatch.setattr(interrupted.totals, "write", fail_write)
    with pytest.raises(InterruptedError):
        interrupted.merge(deliveries[1], 1)

    resumed = CurrentUserStats(spark, str(tmp_path))
    for batch_id in (2, 1, 1):
        resumed.merge(deliveries[batch_id], batch_id)
    assert_same_table(
        resumed.read(SNAPSHOT_DATE),
        run_duckdb(awkward_shop, get_query_sql("user_stats")),
    )


def test_merging_new_events_does_not_rewrite_existing_files(
    spark, deliveries, tmp_path
):
    def get_file_mtimes() -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("event_date=*/*.parquet")
        }

    table = EventFacts(spark, str(tmp_path))
    table.merge(deliveries[1], 1)
    mtimes_before = get_file_mtimes()
    table.merge(deliveries[2], 2)
    assert mtimes_before
    assert mtimes_before.items() < get_file_mtimes().items()


def test_incremental_sketches_match_full_load(spark, history, deliveries, tmp_path):
    full_load, incremental = (
        ActivitySketches(spark, f"{tmp_path}/{name}") for name in ("once", "batches")
    )
    full_load.merge(history, 1)
    for batch_id in (2, 1, 3, 3):
        incremental.merge(deliveries[batch_id], batch_id)
    assert_same_table(incremental.read(), full_load.read())
