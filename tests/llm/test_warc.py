"""Tests for writing WARC archives and reading them in byte-range splits."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.warc import read_archives, write_archives
from shoptrail.llm.warc_format import Archive, CorruptArchiveError, serialize_record
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def expected_record(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def blocks_in_ranges(data: bytes, size: int) -> list[bytes]:
    archive = Archive(pa.BufferReader(data))
    return [
        record.block
        for start in range(0, len(data), size)
        for record in archive.records(start, start + size)
    ]


def build_archive(blocks: list[bytes], compression_level: int) -> bytes:
    return b"".join(
        serialize_record({"WARC-Type": "resource"}, block, compression_level)
        for block in blocks
    )


@pytest.mark.parametrize("size", [1, 97, 4_000, 70_000, 10**6])
def test_each_record_is_read_exactly_once_even_if_payloads_look_like_archives(size):
    rng = random.Random(0)
    nested_archive = build_archive([b"inner"] * 3, 6)
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        nested_archive,
        gzip.compress(b"WARC/1.1\r\n"),
        b"\r\n\r\n",
        b"last",
    ]
    if size > 1:
        blocks[3:3] = [
            build_archive([rng.randbytes(9_000) for _ in range(20)], 6),
            rng.randbytes(100_000),
        ]
    assert blocks_in_ranges(build_archive(blocks, 0), size) == blocks


@pytest.mark.parametrize("size", [50, 333, 10**6])
def test_corrupt_archive_raises(size):
    valid = build_archive([generate_text(40, n).encode() for n in range(8)], 6)
    second_offset = valid.index(b"\x1f\x8b\x08", 1)
    # Simulate corruption: a truncated file, an invalid magic number, and a modified byte.
    for corrupt in (
        valid[:-5],
        *(
            valid[:i] + b"\xff" + valid[i + 1 :]
            for i in (0, second_offset, second_offset + 60)
        ),
    ):
        with pytest.raises(CorruptArchiveError):
            blocks_in_ranges(corrupt, size)


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits_of_max_page_id(
    strained_spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    duplicated = "y" * 2_000
    long = generate_text(200_000, 1)
    pages = [
        *[
            (1, "a", large),
            (7, None, large),
            (3, "b\r\nWARC-Type: x", large),
            (None, "c", large),
        ],
        *[
            (4, "d", small),
            (5, "d", small),
            (6, "e", None),
            (8, "f", ""),
            (-9, "g", long),
        ],
        *[
            (10, "h", duplicated),
            (10, "h", duplicated),
            (11, "i", "\r\n\r\nWARC/1.1\r\n\r\n"),
        ],
    ]
    assert write_archives(
        with_conflicting_columns(make_df(strained_spark, PAGES_SCHEMA, pages)),
        str(tmp_path),
    ) == len(pages)
    records = read_archives(strained_spark, str(tmp_path), split_bytes=20_000).toArrow()
    expected = [
        expected_record(n, html, 7 if html == large and n != 7 else None)
        for n, _, html in pages
    ]
    assert_rows(
        records.select(
            ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        ),
        expected,
    )

    by_page = {row["page_id"]: row for row in records.to_pylist()}
    assert by_page[-9]["payload"] == long.encode() and by_page[1]["payload"] is None
    assert (by_page[7]["url"], by_page[3]["url"]) == (
        "about:blank",
        "b%0D%0AWARC-Type: x",
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        decompressed.count(f"WARC-Refers-To: {by_page[7]['record_id']}".encode()) == 3
    )


def test_reads_third_party_archives_and_skips_incomplete_files(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Target-URI: a\r\n b\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record))
    (tmp_path / "crawl.warc.gz.1.open").write_bytes(gzip.compress(record)[:20])
    (tmp_path / "empty.warc.gz").touch()
    result = read_archives(spark, str(tmp_path)).select(
        "record_type", "url", "page_id", "payload"
    )
    assert_rows(result, [("warcinfo", "a b", None, b"hi")])
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "new")) == 0
    assert read_archives(spark, str(tmp_path / "new")).count() == 0


def test_query_round_trips_sample_pages(spark, corpus_dir, corpus_table):
    pages = sorted((row["page_id"], row["html"]) for row in corpus_table("pages"))
    max_ids = {html: page_id for page_id, html in pages if len(html.encode()) >= 1000}
    expected = [
        expected_record(n, html, None if max_ids.get(html) == n else max_ids.get(html))
        for n, html in pages
    ]
    assert_rows(queries.archive_round_trip(spark, corpus_dir), expected)
