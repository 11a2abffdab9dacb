"""Test streaming job state across micro-batches and recovery after failures."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.session import default_settings
from shoptrail.sources.catalog import ORDERS, PAGES, TRACKS
from shoptrail.sources.csv_exports import CsvExport
from shoptrail.sources.messages import ADD_TO_CART, CHECKOUT_STARTED
from shoptrail.streaming.facts import LiveEventFacts, OrderFiles
from shoptrail.streaming.journeys import AbandonedCarts, CheckoutOutcomes, GapSessions
from shoptrail.streaming.runtime import MessageStreams, Schedule
from shoptrail.streaming.totals import HourlyEvents, LiveUserStats
from tests.support import assert_rows, make_raw_table, utc, write_files


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def schedule(tmp_path):
    return Schedule(f"{tmp_path}/checkpoint")


@pytest.fixture
def deliver(spark, tmp_path, schedule):
    """Provide a helper that writes input messages, runs a job to completion and returns its last progress report."""

    def run_job(job, source=None, *rows):
        for job_source in job.sources:
            Path(job_source.table_path(tmp_path)).mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_raw_table(source, rows),
                f"{source.table_path(tmp_path)}/{uuid.uuid4().hex}",
            )
        query = job.start(MessageStreams(spark, str(tmp_path)), schedule)
        query.awaitTermination()
        return query.lastProgress

    return run_job


def make_visitor_message(time: str, **columns) -> dict:
    """Build a message with fixed anonymous, user and session IDs, unless overridden by ``columns``."""
    visitor_ids = {
        "anonymous_id": "device",
        "user_id": "7",
        "context_session_id": "visit",
    }
    return {**visitor_ids, "timestamp": f"{time}:00", **columns}


def test_late_event_merges_sessions_across_week_boundary(spark, output, deliver):
    job = GapSessions(spark, output)
    deliver(
        job,
        PAGES,
        make_visitor_message("2024-01-03 23:40"),
        make_visitor_message("2024-01-04 00:40"),
        make_visitor_message("2023-06-01 12:00"),
    )
    assert job.read().count() == 3

    deliver(job, TRACKS, make_visitor_message("2024-01-04 00:10"))
    assert_rows(
        job.read(),
        [
            ("device", utc("2024-01-03 23:40"), utc("2024-01-04 00:40"), 3, 2),
            ("device", utc("2023-06-01 12:00"), utc("2023-06-01 12:00"), 1, 1),
        ],
    )


def test_batch_spanning_many_years_updates_existing_sessions(spark, output, deliver):
    job = GapSessions(spark, output)
    for minute in ("00", "20"):
        deliver(
            job,
            PAGES,
            *(
                make_visitor_message(f"{year}-01-01 12:{minute}")
                for year in range(1980, 2020)
            ),
        )
    assert_rows(job.read().groupBy("events").count(), [(2, 40)])


def test_checkout_matches_later_order_within_join_window(spark, output, deliver):
    job = CheckoutOutcomes(spark, output)
    deliver(
        job,
        TRACKS,
        make_visitor_message("2024-01-05 10:00", event_name=CHECKOUT_STARTED),
    )
    assert_rows(job.read().select("order_id", "seconds_to_order"), [(None, None)])

    deliver(
        job,
        ORDERS,
        make_visitor_message("2024-01-05 10:30", order_id="in time"),
        make_visitor_message("2024-01-05 10:31", order_id="late"),
    )
    assert_rows(job.read().select("order_id", "seconds_to_order"), [("in time", 1_800)])


def test_checkouts_use_one_state_store_per_operator_partition_and_one_dedup_lookup_per_row(
    spark, output, deliver
):
    checkouts = [
        make_visitor_message(f"2024-01-05 10:0{minute}", event_name=CHECKOUT_STARTED)
        for minute in range(5)
    ]
    operators = deliver(
        CheckoutOutcomes(spark, output), TRACKS, *checkouts
    ).stateOperators
    assert all(op.numStateStoreInstances == op.numShufflePartitions for op in operators)
    lookup_counts = [
        op.customMetrics["rocksdbGetCount"]
        for op in operators
        if op.operatorName == "dedupe"
    ]
    assert max(lookup_counts) == len(checkouts)


def test_checkout_outcomes_ignore_duplicate_and_incomplete_messages(
    spark, output, deliver
):
    checkout = make_visitor_message("2024-01-05 10:20", event_name=CHECKOUT_STARTED)
    order = make_visitor_message("2024-01-05 10:40", order_id="1")
    overrides = [
        {},
        {},
        {"context_session_id": None},
        {"timestamp": None},
        {"timestamp": ""},
    ]
    job = CheckoutOutcomes(spark, output)
    deliver(
        job,
        ORDERS,
        *(order | override for override in overrides),
        order | {"order_id": None},
    )
    for _ in range(2):
        deliver(
            job,
            TRACKS,
            *(checkout | override for override in overrides),
            checkout | {"context_session_id": ""},
        )
        outcomes_df = job.read().select("session_id", "order_id", "seconds_to_order")
        assert_rows(outcomes_df, [("visit", "1", 1_200), ("", None, None)])


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("join.stateFormatVersion", "2"),
        (
            "stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        ),
    ],
)
def test_checkouts_resume_from_checkpoint_with_different_state_format(
    spark, output, deliver, setting, value
):
    job = CheckoutOutcomes(spark, output)
    with default_settings(spark, {f"spark.sql.streaming.{setting}": value}):
        deliver(
            job,
            TRACKS,
            make_visitor_message("2024-01-05 10:00", event_name=CHECKOUT_STARTED),
        )
    deliver(job, ORDERS, make_visitor_message("2024-01-05 10:01", order_id="1"))
    assert_rows(job.read().select("order_id", "seconds_to_order"), [("1", 60)])


def test_abandoned_cart_is_retracted_on_order_and_restored_on_new_addition(
    spark, output, deliver
):
    job = AbandonedCarts(spark, output)
    deliver(
        job,
        TRACKS,
        make_visitor_message(
            "2024-01-05 10:00", event_name=ADD_TO_CART, product_id="lamp"
        ),
    )
    assert job.read().count() == 1

    deliver(job, ORDERS, make_visitor_message("2024-01-05 10:30"))
    assert job.read().isEmpty()

    deliver(
        job,
        TRACKS,
        make_visitor_message(
            "2024-01-05 11:00", event_name=ADD_TO_CART, product_id="lamp"
        ),
    )
    assert_rows(
        job.read(), [("visit", utc("2024-01-05 10:00"), utc("2024-01-05 11:00"), 2, 1)]
    )


def test_cart_addition_does_not_scan_full_session_history(
    spark, output, deliver, monkeypatch
):
    job = AbandonedCarts(spark, output)
    row_counts = []
    deliver(
        job,
        TRACKS,
        *(
            make_visitor_message(f"2024-01-{day:02} 12:00", event_name=ADD_TO_CART)
            for day in range(1, 29)
        ),
    )
    read_matching = job.steps.read_matching

    def read_matching_spy(keys_df):
        row_counts.append(read_matching(keys_df).count())
        return read_matching(keys_df)

    monkeypatch.setattr(job.steps, "read_matching", read_matching_spy)
    deliver(
        job, TRACKS, make_visitor_message("2024-01-15 12:30", event_name=ADD_TO_CART)
    )
    assert row_counts == [2]
    assert_rows(job.read().groupBy("additions").count(), [(1, 27), (2, 1)])


def test_late_addition_merges_multi_day_carts(spark, output, deliver):
    additions = [
        make_visitor_message(f"2024-01-0{day} {hour:02}:30", event_name=ADD_TO_CART)
        for day in range(1, 8)
        for hour in range(24)
    ]
    job = AbandonedCarts(spark, output)
    deliver(job, TRACKS, *additions[:30], *additions[32:84], *additions[85:])
    deliver(job, TRACKS, additions[84])
    assert_rows(job.read().select("additions"), [(30,), (136,)])
    deliver(job, ORDERS, make_visitor_message("2024-01-08 00:30"))
    assert_rows(job.read().select("additions"), [(30,)])


def test_user_stats_include_order_only_after_user_has_event(spark, output, deliver):
    job = LiveUserStats(spark, output)
    deliver(
        job,
        ORDERS,
        make_visitor_message("2024-01-05 10:00", order_id="1", order_value="5"),
    )
    assert job.read().isEmpty()

    deliver(job, PAGES, make_visitor_message("2024-01-05 09:00"))
    assert_rows(
        job.read().select("user_key", "total_orders", "total_revenue"),
        [("7||", 1, 5.0)],
    )


@pytest.mark.parametrize("job_type", [HourlyEvents, GapSessions])
def test_crash_after_batch_write_does_not_double_count(
    spark, output, deliver, monkeypatch, job_type
):
    failing_job = job_type(spark, output)
    original_write = failing_job.table.write

    def write_and_fail(df, batch_id):
        original_write(df, batch_id)
        raise InterruptedError

    monkeypatch.setattr(failing_job.table, "write", write_and_fail)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        deliver(
            failing_job,
            PAGES,
            make_visitor_message("2024-01-05 10:00"),
            make_visitor_message("2024-01-05 10:01"),
        )

    resumed_job = job_type(spark, output)
    deliver(resumed_job, PAGES, make_visitor_message("2024-01-05 10:02"))
    assert_rows(resumed_job.read().select("events"), [(3,)])


@pytest.mark.parametrize("job_type", [LiveEventFacts, GapSessions])
def test_new_checkpoint_with_existing_output_raises(
    spark, tmp_path, output, deliver, job_type
):
    job = job_type(spark, output)
    deliver(job, PAGES, make_visitor_message("2024-01-05 10:00"))
    with pytest.raises(FileExistsError):
        job.start(
            MessageStreams(spark, str(tmp_path)),
            Schedule(f"{tmp_path}/another checkpoint"),
        )


@pytest.mark.slow
@pytest.mark.parametrize("job_type", [HourlyEvents, GapSessions])
def test_running_job_preserves_counts_across_compaction(
    spark, tmp_path, output, job_type
):
    for source in job_type.sources:
        Path(source.table_path(tmp_path)).mkdir()
    job = job_type(spark, output)
    query = job.start(
        MessageStreams(spark, str(tmp_path)),
        Schedule(f"{tmp_path}/progress", "0 seconds"),
    )
    try:
        for minute in range(9, 0, -1):
            staging_path = tmp_path / "upload"
            pq.write_table(
                make_raw_table(
                    PAGES, [make_visitor_message(f"2024-01-05 10:0{minute}")]
                ),
                staging_path,
            )
            staging_path.rename(f"{PAGES.table_path(tmp_path)}/{minute}")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read().select("events"), [(9,)])
    assert len(job.table.superseded_folders()) == 7


def test_event_facts_can_be_partitioned_by_date(spark, output, deliver):
    job = LiveEventFacts(spark, output, by_date=True)
    deliver(
        job,
        PAGES,
        make_visitor_message("2024-01-05 23:59"),
        make_visitor_message("no time"),
    )
    assert job.read().count() == 2
    assert Path(output, "event_date=2024-01-05").is_dir()


def test_order_files_are_loaded_once_and_rejections_reported(
    spark, tmp_path, output, schedule
):
    def make_order_csv(order_id):
        return f"order_id,{','.join(name for name in ORDERS.required if name != 'order_id')}\n{order_id}\n"

    job = OrderFiles(spark, output, max_files_per_batch=2)
    for files in (
        {
            "a.csv": make_order_csv("1"),
            "b [x].csv": make_order_csv("2"),
            "bad.csv": "order_id\n3\n",
        },
        {"later/c.csv": make_order_csv("4"), "d.csv.tmp": make_order_csv("5")},
        {
            "_e.csv": make_order_csv("6"),
            ".f.csv": make_order_csv("7"),
            "_late/g.csv": make_order_csv("8"),
            "10:00.csv": make_order_csv("9"),
        },
        {},
    ):
        job.start(write_files(tmp_path / "inbox", files), schedule).awaitTermination()

    assert_rows(job.read().select("order_id"), [(order_id,) for order_id in "1246789"])
    assert [Path(row.file).name for row in job.refused().collect()] == ["bad.csv"]


def test_crash_while_loading_order_files_does_not_duplicate_rows(
    spark, tmp_path, output, schedule, monkeypatch
):
    input_dir = write_files(
        tmp_path / "inbox", {"b.csv": f"{','.join(ORDERS.required)}\n1\n"}
    )
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.delattr(CsvExport, "refused")
        OrderFiles(spark, output).start(input_dir, schedule).awaitTermination()

    write_files(tmp_path / "inbox", {"a.csv": f"{','.join(ORDERS.required)}\n2\n"})
    resumed_job = OrderFiles(spark, output)
    resumed_job.start(input_dir, schedule).awaitTermination()
    assert_rows(resumed_job.read().select("anonymous_id"), [("1",), ("2",)])
