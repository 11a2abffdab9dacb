"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from shoptrail.cli import main
from shoptrail.queries import all_queries
from shoptrail.storage.scratch import CHECKPOINT_SETTING
from tests.support import write_files, write_tables

USER_KEY = "007||a-rather-long-address@example.test"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command, checks that it cleans up scratch data, and returns its stdout."""
    scratch_dir = Path(spark.conf.get(CHECKPOINT_SETTING))

    def run_command(command: str) -> str:
        paths_before = set(scratch_dir.glob("shoptrail/*"))
        main(command.split())
        assert set(scratch_dir.glob("shoptrail/*")) == paths_before
        return capsys.readouterr().out

    return run_command


def test_load_output_feeds_downstream_commands(run, small_exports, tmp_path):
    warehouse = tmp_path / "warehouse"
    date_option = "--snapshot-date 2024-01-08"
    options = f"--path pages=pages/*.csv --path tracks={small_exports}/tracks/a.csv --lenient-times pages"
    assert USER_KEY in run(
        f"load --exports {small_exports} --output {warehouse} {date_option} {options}"
    )

    run(f"export --data {warehouse} --output {tmp_path}/csv {date_option}")
    with pytest.raises(SystemExit, match="no snapshot of 2024-01-09"):
        run(
            f"export --data {warehouse} --output {tmp_path}/csv --snapshot-date 2024-01-09"
        )
    assert USER_KEY in "".join(file.read_text() for file in tmp_path.glob("csv/*.csv"))

    data_option = f"--data {warehouse}/landing"
    assert USER_KEY in run(f"query per_user_orders {data_option}")
    assert USER_KEY in run(
        f"merge user-stats {data_option} --output {tmp_path}/merged --batch 1"
    )
    stream_options = f"--output {tmp_path}/live --checkpoint {tmp_path}/progress"
    assert "device" in run(f"stream sessions {data_option} {stream_options}")


def test_stream_handles_empty_input(run, tmp_path):
    (tmp_path / "order_completed.parquet").mkdir()
    stream_options = f"--output {tmp_path}/live --checkpoint {tmp_path}/progress"
    assert run(f"stream sliding-revenue --data {tmp_path} {stream_options}") == ""


def test_build_and_backfill_populate_warehouse(run, awkward_shop, tmp_path):
    run(f"build --data {awkward_shop} --output {tmp_path} --snapshot-date 2024-02-01")
    run(f"backfill 2023-12-01 2024-01-01 --data {awkward_shop} --output {tmp_path}")
    assert {"fact_events", "fact_orders", "dim_user"} < {
        table_dir.name for table_dir in tmp_path.iterdir()
    }
    assert len(list(tmp_path.glob("user_stats/snapshot_date=*"))) == 3


def test_query_writes_result_to_parquet(run, spark, awkward_shop, tmp_path):
    run(f"query user_stats_preview --data {awkward_shop} --output {tmp_path}/preview")
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 10


def test_query_accepts_only_declared_parameters(run, awkward_shop):
    assert "2030-05-06" in run(
        f"query user_stats --data {awkward_shop} --with snapshot_date=2030-05-06"
    )
    with pytest.raises(SystemExit, match="no parameter colour"):
        run(f"query user_stats --data {awkward_shop} --with colour=red")


def test_check_fails_on_files_that_load_would_reject(run, small_exports, capsys):
    with pytest.raises(SystemExit, match="1 file"):
        run(f"check --exports {small_exports}")
    assert "order_completed/lacking.csv" in capsys.readouterr().out


def test_files_filters_by_prefix_and_show_prints_schema(run, small_exports):
    listing = run(f"files --data {small_exports} --prefix tra")
    assert "tracks/a.csv" in listing
    assert "pages" not in listing
    assert "user_id: integer" in run(f"show --data {small_exports}/identifies/a.csv")


def test_upload_and_read_preserve_multiline_values(run, tmp_path):
    source_dir = write_files(tmp_path / "raw", {"a.csv": 'id,note\n1,"two\nlines"\n'})
    assert "1 file" in run(
        f"upload --data {source_dir} --output {tmp_path}/store --prefix raw/"
    )
    assert "two\\nlines" in run(f"read raw/a.csv --data {tmp_path}/store")


def test_compact_erase_and_share_commands(run, spark, tmp_path):
    page_view = {"user_id": "7", "timestamp": "2024-01-05 10:00:00"}
    data_dir = write_tables(
        tmp_path, page_views=[page_view], erasure_requests=[{"user_id": "7"}]
    )
    for batch in (1, 2):
        run(
            f"merge events --data {data_dir} --output {data_dir}/events --batch {batch}"
        )
    assert "1 date" in run(f"compact --data {data_dir}/events")

    run(f"build --data {data_dir} --output {data_dir}/warehouse")
    run(
        f"erase --data {data_dir}/warehouse --requests {data_dir}/erasure_requests.parquet"
    )
    assert spark.read.parquet(f"{data_dir}/warehouse/fact_events").isEmpty()

    write_files(tmp_path, {"secret": "made up for the test"})
    run(
        f"share --data {data_dir} --output {data_dir}/shared --secret-file {data_dir}/secret"
    )
    assert len(spark.read.parquet(f"{data_dir}/shared").first().user_token) == 64


def test_list_prints_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "line", ["", "query shoes --data x", "load --exports x --output y --path shoes=z"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
