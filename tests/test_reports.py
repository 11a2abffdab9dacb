"""Reports against rows worked out by hand. All messages here are made up for the tests."""

from datetime import date

from shoptrail.queries import behaviour, customers, exports, quality, warehouse
from shoptrail.sources.messages import ADD_TO_CART, PRODUCT_VIEWED
from tests.support import assert_rows, utc, write_tables

COMMON_CSV_HEADER = "anonymous_id,user_id,email,context_session_id,timestamp"


def make_message(user: str, time: str, **columns) -> dict:
    """Build a January 2024 message with no ingestion delay; ``time`` has the format ``DD HH:MM``."""
    return {
        "user_id": user,
        "timestamp": f"2024-01-{time}:00",
        "received_at": utc(f"2024-01-{time}"),
        **columns,
    }


def make_storage_objects(files: dict[str, str]) -> list[dict]:
    """Build one storage object per file, with ``updated_at`` on consecutive days."""
    return [
        {
            "object_name": name,
            "updated_at": utc(f"2024-01-{day:02}"),
            "content": content,
        }
        for day, (name, content) in enumerate(files.items(), 1)
    ]


def test_product_funnel_enforces_step_order(spark, tmp_path):
    events_by_session = {
        "all the way": [PRODUCT_VIEWED, ADD_TO_CART, "order"],
        "orders too early": [PRODUCT_VIEWED, "order", ADD_TO_CART],
        "only looks": [PRODUCT_VIEWED, "order"],
        "carts unseen": [ADD_TO_CART, "order"],
        "carts before looking": [ADD_TO_CART, PRODUCT_VIEWED, "order"],
        "orders the earlier cart": [ADD_TO_CART, "order", PRODUCT_VIEWED, ADD_TO_CART],
    }
    events = [
        make_message(
            "7",
            f"05 10:0{minute}",
            context_session_id=session_id,
            event_name=name,
            product_id="lamp",
        )
        for session_id, event_names in events_by_session.items()
        for minute, name in enumerate(event_names)
    ]
    add_without_view = events[1] | {"product_id": "rug"}
    orders = [event for event in events if event["event_name"] == "order"]
    data_dir = write_tables(
        tmp_path, track_events=[*events, add_without_view], order_completed=orders
    )
    expected = [("lamp", 5, 3, 1, 2, 0.6, 1 / 3), ("rug", 0, 0, 0, 1, None, None)]
    assert_rows(behaviour.product_funnel(spark, data_dir), expected)


def test_corrections_preserve_null_id_orders_and_original_order_timestamp(
    spark, tmp_path
):
    view = make_message("7", "02 09:00", message_id=-1)
    null_id_order = make_message("7", "03 09:00", order_value="5", message_id=-2)
    redelivery = {"received_at": utc("2024-01-04")}
    order_versions = [
        make_message("7", f"{day} 09:00", order_id="A", order_value=value)
        for day, value in [(10, "30"), (28, "20")]
    ]
    orders = [null_id_order, null_id_order | redelivery, *order_versions]
    data_dir = write_tables(
        tmp_path, page_views=[view, view | redelivery], order_completed=orders
    )

    metric_columns = [
        "total_events",
        "total_revenue",
        "total_orders",
        "order_last_timestamp",
        "days_since_last_order",
    ]
    assert_rows(
        quality.corrected_user_stats(spark, data_dir).select(metric_columns),
        [(1, 25.0, 1, utc("2024-01-10 09:00"), 22)],
    )
    assert_rows(
        quality.revenue_restatements(spark, data_dir),
        [(date(2024, 1, 10), 1, 1, 30.0, 20.0)],
    )


def test_skewed_or_unparseable_timestamps_fall_back_to_received_at(spark, tmp_path):
    clock_statuses = {
        "2024-01-05T10:01:00Z": "ok",
        "2024-01-05 10:01:01": "ahead",
        "2001-01-01": "behind",
        "?": "unreadable",
    }
    data_dir = write_tables(
        tmp_path,
        page_views=[
            make_message("7", "05 10:00", timestamp=raw_ts) for raw_ts in clock_statuses
        ],
    )
    expected = [
        (status, utc("2024-01-05 10:01" if status == "ok" else "2024-01-05 10:00"))
        for status in clock_statuses.values()
    ]
    assert_rows(
        quality.repaired_event_times(spark, data_dir).select("clock", "timestamp"),
        expected,
    )


def test_first_touch_attribution_credits_all_subsequent_orders(spark, tmp_path):
    touchpoints = [
        ("7", "05 10:00", "mail"),
        ("7", "06 10:00", "ads"),
        ("8", "07 10:00", "mail"),
    ]
    views = [
        make_message(
            user, time, context_campaign_source=source, context_session_id=time
        )
        for user, time, source in touchpoints
    ]
    orders = [
        make_message("7", f"0{day} 12:00", order_id=str(day), order_value=str(day))
        for day in (4, 5, 9)
    ]
    data_dir = write_tables(
        tmp_path,
        page_views=views,
        track_events=[make_message("8", "09 10:00")],
        order_completed=orders,
    )
    assert_rows(
        behaviour.first_touch_attribution(spark, data_dir),
        [("mail", 2, 1, 2, 14.0, 7.0)],
    )
    assert_rows(
        warehouse.per_user_events(spark, data_dir),
        [
            ("7||", utc("2024-01-05 10:00"), utc("2024-01-06 10:00"), 2, 2),
            ("8||", utc("2024-01-07 10:00"), utc("2024-01-09 10:00"), 1, 2),
        ],
    )


def test_repurchase_curves_right_censor_recent_buyers(spark, tmp_path):
    order_days = {
        "soon": ["01", "03"],
        "later": ["01", "11"],
        "never": ["01"],
        "recent": ["28"],
    }
    orders = [
        make_message(user, f"{day} 10:00", order_id=user + day)
        for user in order_days
        for day in order_days[user]
    ]
    curves_df = customers.repurchase_curves(
        spark, write_tables(tmp_path, order_completed=orders)
    )
    assert_rows(
        curves_df,
        [
            (date(2024, 1, 1), 2, 4, 1, 1 / 4),
            (date(2024, 1, 1), 10, 2, 1, 1 - 3 / 4 * 1 / 2),
        ],
    )


def test_export_rows_include_source_file_and_duplicate_files_reference_original(
    spark, tmp_path
):
    pages_csv = f"page_url,{COMMON_CSV_HEADER}\n/a,device,007,,visit,noon\n"
    files = {
        "pages/first.csv": pages_csv,
        "pages/_again.csv": pages_csv,
        "tracks/misfiled.csv": pages_csv,
        "tracks/10:00.csv": f'{COMMON_CSV_HEADER},event_name\n,,e,,,"Search, again"\n',
    }
    data_dir = write_tables(tmp_path, export_files=make_storage_objects(files))
    page_row = ("device", "007", None, "visit", "noon", "/a")
    assert_rows(
        exports.csv_read_pages(spark, data_dir),
        [("pages/first.csv", *page_row), ("pages/_again.csv", *page_row)],
    )
    track_row = (None, None, "e", None, None, "Search, again")
    assert_rows(
        exports.csv_read_tracks(spark, data_dir), [("tracks/10:00.csv", *track_row)]
    )
    assert_rows(
        exports.copied_export_files(spark, data_dir),
        [("pages/_again.csv", "pages/first.csv", 1)],
    )


def test_raw_files_upload_reports_stored_file_metadata(spark, tmp_path):
    files = {
        "up loads/_a.csv": 'x,y\r\n"1\n""2""",,surplus\n\n"", é\n3\n',
        "empty.csv": "",
        "notes.txt": "abc",
    }
    metadata_df = exports.raw_files_upload(
        spark, write_tables(tmp_path, export_files=make_storage_objects(files))
    )
    assert_rows(
        metadata_df.selectExpr(
            "* EXCEPT (sha256)", "left(sha256, 8) IN ('e3b0c442', 'ba7816bf')"
        ),
        [
            ("test-data/up loads/_a.csv", 34, 2, 3, 3, 1, False),
            ("test-data/empty.csv", 0, 0, 0, 0, 0, True),
            ("test-data/notes.txt", 3, None, None, None, None, True),
        ],
    )
