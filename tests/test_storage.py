"""Test writers, batch and keyed tables, scratch storage and default session settings."""

import math
from contextlib import ExitStack
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from shoptrail.session import run_concurrently, default_settings
from shoptrail.storage.key_ranges import ROWS_PER_FILE_SETTING
from shoptrail.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from shoptrail.storage.tables import BatchTable, KeyedTable
from shoptrail.storage.writers import (
    OWNER_MARKER,
    export_csv,
    read_exported_csv,
    read_table,
    replace_dates,
    replace_table,
)
from tests.support import (
    assert_rows,
    make_df,
    create_isolated_session,
    utc,
    write_files,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value bigint", list(rows)).coalesce(1)


def summed(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_replace_dates_overwrites_only_given_partitions_even_with_empty_input(
    spark, tmp_path, overwrite_mode
):
    session = create_isolated_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}
    )
    schema = "value int, day date"
    path = str(tmp_path)

    replace_dates(
        make_df(session, schema, [(1, MONDAY), (2, TUESDAY)]),
        path,
        "day",
        [MONDAY, TUESDAY],
    )
    replace_dates(make_df(session, schema, [(3, TUESDAY)]), path, "day", [TUESDAY])
    assert_rows(read_table(session, path, schema), [(1, MONDAY), (3, TUESDAY)])

    replace_dates(make_df(session, schema, []), path, "day", [TUESDAY])
    assert_rows(read_table(session, path, schema), [(1, MONDAY)])


def test_csv_export_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    schema = "text string, number double, moment timestamp, day date"
    rows = [
        (' a,"b"\r\n\\ ', 0.1 + 0.2, utc("2024-01-01 23:59:59.000001"), MONDAY),
        ("#zoë\r😀", math.nan, utc("0001-01-01"), None),
        ("||", -math.inf, None, date(9999, 12, 31)),
    ]
    export_csv(make_df(spark, schema, rows * 2), str(tmp_path))
    export_csv(make_df(spark, schema, rows).repartition(2), str(tmp_path))

    assert_rows(read_exported_csv(spark, str(tmp_path), schema), rows, tolerance=0)
    headers = {file.read_bytes().split(b"\n")[0] for file in tmp_path.glob("*.csv")}
    assert headers == {b"text,number,moment,day"}


def replace_monday(rows, path):
    replace_dates(rows.withColumn("date", lit(MONDAY)), path, "date", [MONDAY])


@pytest.mark.parametrize("write", [replace_table, export_csv, replace_monday])
@pytest.mark.parametrize(
    "name", ["pages/monday.csv", "date=2024-01-01/x.csv", "_notes.txt", "part-1.csv"]
)
def test_writers_do_not_overwrite_directory_with_unmanaged_files(
    spark, tmp_path, write, name
):
    root = write_files(tmp_path, {name: "precious"})
    with pytest.raises(FileExistsError):
        write(spark.range(1), root)
    assert [file.read_text() for file in tmp_path.rglob("*") if file.is_file()] == [
        "precious"
    ]


def test_replace_table_can_be_retried_after_partial_write(spark, tmp_path):
    table_path = tmp_path / "table"
    replace_table(spark.range(1), str(table_path))
    with pytest.raises(PySparkException, match="executor lost"):
        replace_table(
            spark.range(1).selectExpr("string(raise_error('executor lost')) AS id"),
            str(table_path),
        )
    write_files(table_path, {"part-0.parquet": "cut short"})
    replace_table(spark.range(2), str(table_path))
    assert spark.read.parquet(str(table_path)).count() == 2

    (table_path / OWNER_MARKER).unlink()
    with pytest.raises(FileExistsError):
        replace_table(spark.range(3), str(table_path))


def test_merge_prunes_files_by_key_range(spark, tmp_path):
    session = create_isolated_session(spark, {ROWS_PER_FILE_SETTING: 100})
    table = KeyedTable(session, str(tmp_path), ["key"])
    table.merge(
        session.range(2_000).selectExpr("'é' || id AS key", "1L AS value"), 1, summed
    )
    batch_df = make_key_value_df(session, ("é1234", 10))
    assert (
        len(table.read().inputFiles()),
        len(table.read_matching(batch_df).inputFiles()),
    ) == (20, 1)
    assert table.read_matching(make_key_value_df(session, ("a", 1))) is None

    table.merge(
        session.range(0, 3_000, 3).selectExpr("'é' || id AS key", "1L AS value"),
        2,
        summed,
    )
    table.merge(batch_df, 3, summed)
    assert_rows(table.read().groupBy("value").count(), [(1, 1_665), (2, 667), (11, 1)])


def test_batch_write_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in (5, 2, 5):
        table.write(
            make_key_value_df(spark, ("a", batch_id), ("a", batch_id)), batch_id
        )
    assert_rows(table.read(), [("a", 5), ("a", 5), ("a", 2), ("a", 2)])


def test_failed_merge_preserves_previous_state_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(make_key_value_df(spark, ("a", 1), ("b", 1)), 1, summed)

    def sum_and_fail(rows):
        return summed(rows).withColumn(
            "value", raise_error(lit("executor lost")).cast("bigint")
        )

    with pytest.raises(PySparkException, match="executor lost"):
        table.merge(make_key_value_df(spark, ("a", 10)), 2, sum_and_fail)
    assert_rows(table.read(), [("a", 1), ("b", 1)])

    table.merge(make_key_value_df(spark, ("a", 10)), 2, summed)
    assert_rows(table.read(), [("a", 11), ("b", 1)])


def test_compaction_preserves_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.write(make_key_value_df(spark, ("kept", 0), ("dropped", 0), (None, 0)), 0)
    for batch_id in range(1, 18):
        if batch_id == 11:
            table.rewrite(
                make_key_value_df(spark, ("dropped", 0), (None, 0)),
                make_key_value_df(spark, (None, 11)),
                batch_id,
            )
        else:
            table.write(make_key_value_df(spark, ("changing", batch_id)), batch_id)

    assert_rows(table.read(), [("kept", 0), (None, 11), ("changing", 17)])
    scanned_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert sorted(map(int, scanned_folders)) == [8, 16, 17, 18]
    assert (
        len(
            {Path(folder).name for folder in table.superseded_folders()}
            - scanned_folders
        )
        == 14
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "test").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "test")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def create_scratch_file(label):
        return Path(
            materialize(spark.range(1), label).inputFiles()[0].removeprefix("file://")
        )

    with scratch_scope():
        outer_file = create_scratch_file("outer")
        with scratch_scope():
            inner_file = run_concurrently(spark, create_scratch_file, ["inner"])[
                "inner"
            ]
            assert inner_file.exists()
        assert outer_file.exists()
        assert not inner_file.exists()
    assert not outer_file.exists()


def test_default_settings_preserve_explicit_values_and_are_unset_on_exit(spark):
    session = create_isolated_session(
        spark, {"spark.shoptrail.chosen": "by the caller"}
    )
    conf_keys = ["spark.shoptrail.chosen", "spark.shoptrail.open"]
    with default_settings(session, dict.fromkeys(conf_keys, "default")):
        assert [session.conf.get(key) for key in conf_keys] == [
            "by the caller",
            "default",
        ]
    assert [session.conf.get(key, None) for key in conf_keys] == ["by the caller", None]


def test_default_settings_persist_until_last_context_exits(spark):
    session = spark.newSession()
    conf_key = "spark.shoptrail.open"
    with ExitStack() as stack:
        with default_settings(session, {conf_key: "default"}):
            stack.enter_context(default_settings(session, {conf_key: "default"}))
        assert session.conf.get(conf_key) == "default"
    assert session.conf.get(conf_key, None) is None
