"""CSV files and object stores. The ragged and broken files are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException, PythonException

from shoptrail.plans.export_checks import (
    infer_column_types,
    validate_exports,
    with_inferred_types,
)
from shoptrail.queries.exports import file_inventory
from shoptrail.queries.sql import get_query_sql
from shoptrail.sources import listing, text_lines
from shoptrail.sources.catalog import ALL_SOURCES, FACT_SOURCES, Source
from shoptrail.sources.csv_exports import (
    CsvExport,
    read_file_records,
    read_csv,
    read_csv_object,
    read_multiline_csv,
)
from shoptrail.sources.object_store import (
    list_objects,
    read_archive,
    read_objects,
    upload_files,
    write_objects,
)
from tests.support import (
    query_typed_views,
    assert_rows,
    assert_same_table,
    make_df,
    run_duckdb,
    create_isolated_session,
    utc,
    write_files,
)

PARCELS_SOURCE = Source(
    table="parcels",
    export_folder="parcels",
    required=("id", "weight"),
    optional=("note",),
)

CSV_FILES = {
    "monday/a.csv": 'id,weight,note\n007, 1 ,"x,y"\n\n2\n3,"",z,surplus\n',
    "monday/b c.csv": "\r\ncolour,weight,id\r\nred,4,#4\r\ncolour,weight,id\r\n",
    "tuesday/deep/d.csv": "\ufeffweight,id\n5,5",
    "tuesday/lacking.csv": "id,note\n6,no weight\n",
    "tuesday/empty.csv": "",
    "tuesday/stray.csv.tmp": "id,weight\n8,8\n",
}
MONDAY_A_ROWS = [("007", " 1 ", "x,y"), ("2", None, None), ("3", None, "z")]
MONDAY_B_ROWS = [("#4", "4", None), ("id", "weight", None)]
TUESDAY_ROWS = [("5", "5", None)]


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("a store"), CSV_FILES)


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("", MONDAY_A_ROWS + MONDAY_B_ROWS + TUESDAY_ROWS),
        ("monday/b c.csv", MONDAY_B_ROWS),
        ("*day/[ad]*", MONDAY_A_ROWS + TUESDAY_ROWS),
        ("{tuesday/deep,tues*,monday/[^a]??.csv}", MONDAY_B_ROWS + TUESDAY_ROWS),
    ],
)
def test_reads_directory_file_or_glob_by_column_name(spark, store, path, expected):
    assert_rows(CsvExport(spark, f"{store}/{path}", PARCELS_SOURCE).rows(), expected)


def test_reports_files_missing_required_columns(spark, store, caplog):
    (rejection,) = CsvExport(spark, store, PARCELS_SOURCE).refused.collect()
    assert rejection.file.endswith("tuesday/lacking.csv")
    assert rejection.missing_columns == "weight"
    assert "Refused 1 parcels file" in caplog.text


@pytest.mark.parametrize("path", ["wednesday", "wednes*/*.csv"])
def test_missing_path_raises(spark, store, path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        CsvExport(spark, f"{store}/{path}", PARCELS_SOURCE)


def test_splits_large_file_across_partitions_without_losing_rows(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": 1_000}
    )
    root = write_files(
        tmp_path,
        {"big.csv": "weight,id\n" + "".join(f"{n % 7},{n}\n" for n in range(2_000))},
    )
    df = CsvExport(session, root, PARCELS_SOURCE).rows(["id", "weight"])
    assert_rows(df, [(str(n), str(n % 7)) for n in range(2_000)])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 10


@pytest.mark.parametrize("path", ["", "*", "{_*,.*,[a1]*}"])
def test_reads_hidden_files_and_paths_with_special_characters(spark, tmp_path, path):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_late/d.csv",
        "10:00.csv",
        "1:2/e.csv",
        "_f=g.csv",
        "a/_metadata.csv",
    ]
    root = write_files(
        tmp_path, {name: f'\ufeff\nweight,id\r\n\n"",{name}' for name in names}
    )
    assert_rows(
        CsvExport(spark, f"{root}/{path}", PARCELS_SOURCE).rows(),
        [(name, None, None) for name in names],
    )


def test_splits_large_hidden_file_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_lines, "_SPLIT_BYTES", 1_000)
    root = write_files(
        tmp_path,
        {"_big.csv": "weight,id\n" + "".join(f"é,{n}\r\n" for n in range(2_000))},
    )
    df = CsvExport(spark, f"{root}/_big.csv", PARCELS_SOURCE).rows(["id", "weight"])
    assert_rows(df, [(str(n), "é") for n in range(2_000)])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_lists_nested_directories_with_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_FOLDERS_PER_TASK", 5)
    names = [
        f"pages/2024/{month}/{day}/a.csv" for month in range(12) for day in range(3)
    ]
    listing_df = list_objects(spark, write_files(tmp_path, dict.fromkeys(names, "")))
    assert_rows(listing_df.select("object_name"), [(name,) for name in names])
    assert listing_df.selectExpr("input_file_name()").distinct().count() > 4


def test_upload_overwrites_only_objects_with_matching_names(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "raw [1]", {"a.csv": 'id,"a\nb"\n1,"x\r\n""y"""\n', "_b/c:d.gz": "é"}
    )
    store_dir = write_files(
        tmp_path / "store", {"in/a.csv": "old", "in/a.csv.bak": "other"}
    )
    assert (
        upload_files(spark, source_dir, store_dir, "in/"),
        upload_files(spark, f"{source_dir}/a.csv", store_dir),
    ) == (2, 1)
    assert (tmp_path / "store/in/a.csv.bak").read_text() == "other"
    assert (tmp_path / "store/in/_b/c:d.gz").read_text() == "é"
    records_df = read_csv_object(spark, store_dir, "in/a.csv")
    assert records_df.columns == ["id", "a\nb"]
    assert_rows(records_df, [("1", 'x\r\n"y"')])

    with pytest.raises(FileNotFoundError, match="in/a"):
        read_csv_object(spark, store_dir, "in/a")
    with pytest.raises(AnalysisException, match="absent.csv"):
        upload_files(spark, f"{source_dir}/absent.csv", store_dir)
    with pytest.raises(ValueError, match="onto itself"):
        upload_files(spark, source_dir, source_dir)


def test_read_csv_keeps_columns_with_blank_special_or_colliding_names(spark, tmp_path):
    files = {"a.csv": "id,app.`build` no,\n1,2,3\n", "b.csv": "x,ID\n4,5\n"}
    df = read_csv(spark, write_files(tmp_path, files))
    assert df.columns == ["id", "x", "ID_", "app.`build` no", "_c2"]
    assert_rows(df, [("1", None, None, "2", "3"), (None, "4", "5", None, None)])


def test_infers_column_types_from_all_values(spark, tmp_path):
    lines = [
        "small,large,real,moment,mixed,blank",
        "007,1,1,2024-01-05 10:00:00,1,",
        "-2,4294967296,2.5e1,2024-01-05 10:00:00.5,2024-01-05 10:00:00,",
    ]
    typed_df = with_inferred_types(
        read_csv(spark, write_files(tmp_path, {"a.csv": "\n".join(lines)}))
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "timestamp",
        "string",
        "string",
    ]
    assert_rows(
        typed_df.drop("mixed", "blank"),
        [
            (7, 1, 1.0, utc("2024-01-05 10:00")),
            (-2, 2**32, 25.0, utc("2024-01-05 10:00:00.5")),
        ],
    )


@pytest.mark.parametrize(
    ("check", "sources", "query"),
    [
        (validate_exports, FACT_SOURCES, "csv_file_validation"),
        (infer_column_types, ALL_SOURCES, "csv_schema_inference"),
    ],
)
def test_checks_on_split_files_match_whole_object_results(
    spark, awkward_shop, tmp_path, check, sources, query
):
    write_objects(read_archive(spark, awkward_shop), str(tmp_path))
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": 1_000}
    )
    records = read_file_records(
        session, str(tmp_path), [source.export_folder for source in sources]
    )
    assert_same_table(check(records), run_duckdb(awkward_shop, get_query_sql(query)))


@pytest.mark.parametrize("prefix", ["", "mon", "monday/b", "tuesday/de", "Monday"])
def test_list_objects_filters_by_name_prefix(spark, store, prefix):
    expected = [
        (name, len(content.encode()))
        for name, content in CSV_FILES.items()
        if name.startswith(prefix)
    ]
    assert_rows(list_objects(spark, store, prefix).drop("modified_at"), expected)


def test_list_objects_returns_empty_for_missing_store(spark, tmp_path):
    assert list_objects(spark, str(tmp_path / "absent")).isEmpty()


def test_file_inventory_matches_archive(spark, awkward_shop):
    expected_sql = "SELECT object_name, strlen(content) FROM export_files WHERE starts_with(object_name, 'pages')"
    assert_rows(
        file_inventory(spark, awkward_shop).drop("modified_at"),
        query_typed_views(awkward_shop, expected_sql),
    )


def test_object_write_read_round_trip(spark, tmp_path):
    objects = [
        ("up loads/_a.csv", 'note,id\r\n"x\r\n""y""",1\n\n,2'),
        ("b.gz", "é"),
        ("c/d/e/.empty", ""),
    ]
    assert (
        write_objects(
            make_df(spark, "object_name string, content string", objects), str(tmp_path)
        )
        == 3
    )
    assert_rows(read_objects(spark, str(tmp_path)).drop("updated_at"), objects)
    assert_rows(
        read_multiline_csv(
            read_objects(spark, str(tmp_path), "up"), ["id", "note"]
        ).drop("object_name"),
        [(1, "1", 'x\r\n"y"'), (2, "2", None)],
    )


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    objects_df = make_df(
        spark, "object_name string, content string", [("../outside.csv", "x")]
    )
    with pytest.raises(PythonException, match="Not a plain relative object name"):
        write_objects(objects_df, str(tmp_path / "store"))
    assert not (tmp_path / "outside.csv").exists()
