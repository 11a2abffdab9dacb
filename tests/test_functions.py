"""Reading raw text. The broken values here are made up for the tests."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import array, col, transform

from shoptrail.functions.csv import split_csv_fields, csv_header, csv_records, csv_value
from shoptrail.functions.identity import identifiers, user_key
from shoptrail.functions.numbers import amount, finite_or_null, item_count
from shoptrail.functions.text import search_term, url_path
from shoptrail.functions.times import (
    lenient_time,
    parse_timestamp,
    strict_time,
    utc_date,
    utc_month,
    utc_week,
)
from tests.support import assert_rows, make_df, utc


@pytest.fixture(params=["spark", "non_ansi_spark"])
def reads(request):
    """Provide a function that asserts an expression's result for each input, with and without ANSI mode."""

    def assert_results(expression, expected: dict) -> None:
        df = make_df(
            request.getfixturevalue(request.param),
            "text string",
            [(text,) for text in expected],
        )
        assert_rows(
            df.select("text", expression(col("text")).alias("value")), expected.items()
        )

    return assert_results


def test_strict_time_accepts_only_one_format(reads):
    invalid = [
        None,
        "",
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00:00.5",
        " 2024-01-05 10:00:00",
        "2024-01-05 10:00:00\n",
        "2024-1-5 10:00:00",
        "2023-02-29 10:00:00",
        "2024-01-05 24:00:00",
        "0000-01-01 00:00:00",
        "٢٠٢٤-01-05 10:00:00",
    ]
    valid = [
        "2024-02-29 23:59:59",
        "1969-12-31 23:59:59",
        "2023-03-26 02:30:00",
        "1582-10-10 00:00:00",
    ]
    reads(strict_time, dict.fromkeys(invalid) | {text: utc(text) for text in valid})


def test_lenient_time_also_parses_iso_formats(reads):
    valid = {
        " 2024-01-05 10:00:00 ": utc("2024-01-05 10:00"),
        "2024-1-5": utc("2024-01-05"),
        "2024-1-5T1:2:3Z": utc("2024-01-05 01:02:03"),
        "2024-01-05 23:30:00-05:30": utc("2024-01-06 05:00"),
        "2024-01-05 10:00:00.1234567": utc("2024-01-05 10:00:00.123456"),
    }
    reads(
        lenient_time,
        valid | dict.fromkeys([None, "1704067200", "01/05/2024", "2023-11-31", "now"]),
    )


@pytest.mark.parametrize("lenient", [False, True])
def test_parse_timestamp_accepts_timestamp_and_date_columns(spark, lenient):
    ts = "2024-01-05 10:00:00.250"
    df = spark.sql(
        f"SELECT TIMESTAMP '{ts}Z' instant, TIMESTAMP_NTZ '{ts}' zoneless, DATE '2024-01-05' day"
    )
    parsed_columns = {
        field.name: parse_timestamp(df[field.name], field.dataType, lenient)
        for field in df.schema
    }
    assert_rows(df.withColumns(parsed_columns), [(utc(ts), utc(ts), utc("2024-01-05"))])


def test_date_truncation_uses_utc(reads):
    def truncate_to_periods(text):
        return array(
            *(
                truncate(strict_time(text))
                for truncate in (utc_date, utc_week, utc_month)
            )
        )

    reads(
        truncate_to_periods,
        {
            "2023-12-31 23:59:59": [
                date(2023, 12, 31),
                date(2023, 12, 25),
                date(2023, 12, 1),
            ],
            "2024-01-01 00:00:00": [date(2024, 1, 1)] * 3,
            "1969-12-31 23:59:59": [
                date(1969, 12, 31),
                date(1969, 12, 29),
                date(1969, 12, 1),
            ],
        },
    )


def test_amounts(reads):
    valid = {
        " 55.81 ": 55.81,
        "-9.26": -9.26,
        "8.701e+01": 87.01,
        ".5": 0.5,
        "5.": 5.0,
        "NaN": math.nan,
    }
    reads(
        amount,
        valid | dict.fromkeys([None, "", "12,45", "$8", "n/a", "1 2", "\t3", "inf"]),
    )


def test_non_finite_amounts_become_null(reads):
    reads(
        lambda text: finite_or_null(amount(text)),
        {"-1": -1.0, "NaN": None, "-Infinity": None, "1e999": None},
    )


def test_item_counts_are_truncated_toward_zero(reads):
    valid = {
        "3.7": 3,
        "-1.9": -1,
        " 2 ": 2,
        "-.5": 0,
        "2.99999999999999999": 2,
        "2147483647.9": 2**31 - 1,
    }
    reads(
        item_count,
        valid | dict.fromkeys([None, "", ".", "two", "NaN", "1e2", "2147483648"]),
    )


def test_url_paths(reads):
    reads(
        url_path,
        {
            "https://shop.example:8080/A/b%20c?x=1#y": "/A/b%20c",
            "http://shop.example?next=/a": "/",
            "/b#y?x=1": "/b",
            "not a url": "not a url",
            "": "/",
            None: None,
        },
    )


def test_search_terms(reads):
    reads(
        search_term,
        {" RED\r\n\tLamp ": "red lamp", "CAFÉ": "café", " \t": "", None: None},
    )


def test_user_key_and_identifiers_lowercase_only_email(spark):
    users = make_df(
        spark,
        "user_id string, email string, anonymous_id string",
        [(" U7", "ZOË@X.test ", "D"), (None, "a@x.test", ""), ("", None, None)],
    )
    assert_rows(
        users.select(user_key().alias("key"), identifiers().alias("identifiers")),
        [
            (" U7||zoë@x.test ", ["user: U7", "email:zoë@x.test ", "anon:D"]),
            ("||a@x.test", ["email:a@x.test"]),
            ("||", []),
        ],
    )


def test_csv_records(reads):
    reads(csv_records, {"\ufeffa,b\r\n\r\n1,2\n": ["a,b", "1,2"], "": []})
    reads(
        lambda text: csv_records(text, multiline=True),
        {'a\n"x\r\n\ny"\r\n': ["a", '"x\r\n\ny"']},
    )


def test_csv_values(reads):
    long_text = "x, " * 50_000
    reads(
        lambda record: transform(split_csv_fields(record), csv_value),
        {
            'a, b ,,"","c,d","say ""hi""",': [
                "a",
                " b ",
                None,
                None,
                "c,d",
                'say "hi"',
                None,
            ],
            f'"{long_text}",z': [long_text, "z"],
        },
    )


def test_unnamed_csv_columns_are_named_by_position(reads):
    reads(csv_header, {'id,,"full name"': ["id", "_c1", "full name"]})
