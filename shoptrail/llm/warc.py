"""Write web pages to WARC archives and read archives in byte-range splits."""

import base64
import contextlib
import hashlib
import itertools
import math
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.warc_format import (
    Archive,
    CorruptArchiveError,
    Record,
    serialize_record,
    split_message,
)
from shoptrail.session import core_count
from shoptrail.sources.object_store import list_objects
from shoptrail.storage.files import Location
from shoptrail.storage.scratch import materialize, release

RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, page_id bigint, "
    "refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"
)

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 128 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, one archive per task; return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID
    (including ties) is written as a response, and the rest as revisit records that refer to it. A null
    ID sorts lowest, null HTML becomes empty, and a null URL becomes ``about:blank``. Other columns are
    not read.

    The folder must be new or empty. Each archive is written to a temporary file and renamed once
    complete, so failed or retried task attempts do not duplicate records.
    """
    target = Location(pages.sparkSession, folder)
    if target.count():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    filesystem, base_path = target.for_tasks()
    warc_date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{base_path}/part-{TaskContext.get().partitionId():05}{_SUFFIX}"
        records_written = 0
        temp_path = f"{path}.{uuid.uuid4().hex}.open"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for batch in itertools.chain([first_batch], batches):
                for start in range(0, len(batch), 256):
                    for page in batch.slice(start, 256).to_pylist():
                        file.write(
                            serialize_record(
                                *_page_to_record(page, warc_date), compression_level
                            )
                        )
                records_written += len(batch)
        filesystem.move(temp_path, path)
        yield pa.record_batch({"written": [records_written]})

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "ifnull(string(url), 'about:blank') AS url",
        "binary(ifnull(string(html), '')) AS payload",
    ).withColumn("key", expr("unhex(sha2(payload, 256))"))
    originals = materialize(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies"),
        "originals",
    )
    partition_counts = payloads.join(originals, "key", "left").mapInArrow(
        write_partition, "written bigint"
    )
    record_count = partition_counts.agg(F.sum("written")).first()[0] or 0
    release(originals)
    return record_count


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under a folder into a DataFrame with ``RECORD_SCHEMA``.

    Files are divided into splits of ``split_bytes``. A task scans its split for the gzip magic bytes,
    validates candidates by decoding them, and reads the records that start in the split, so no index
    is needed.

    Revisit records have a null ``payload`` but report the size and SHA-1 of the original payload.
    ``page_id`` and ``refers_to`` are null in third-party archives. A missing folder yields no rows; a
    corrupt archive fails the job.
    """
    filesystem, base_path = Location(spark, folder).for_tasks()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_split(object_name: str, start: int) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        with filesystem.open_input_file(f"{base_path}/{object_name}") as file:
            for record in Archive(file).records(start, start + split_bytes):
                rows.append(_record_to_row(object_name, record))
                if (
                    buffered_bytes := buffered_bytes + len(record.block)
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            try:
                yield from read_split(split["object_name"], split["start"])
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{split['object_name']}: {error}") from error

    listing = (
        list_objects(spark, folder)
        .where(col("object_name").endswith(_SUFFIX))
        .where("size_bytes > 0")
    )
    files = materialize(listing, "archives")
    num_partitions = max(
        core_count(spark),
        math.ceil((files.agg(F.sum("size_bytes")).first()[0] or 0) / _TASK_BYTES),
    )
    splits = files.selectExpr(
        "object_name", f"explode(sequence(0L, size_bytes - 1, {split_bytes}L)) AS start"
    )
    return splits.repartition(num_partitions).mapInArrow(read_partition, RECORD_SCHEMA)


def _page_to_record(page: dict, warc_date: str) -> tuple[dict[str, object], bytes]:
    """Build a page's WARC headers and content block. Revisits keep the HTTP headers, which give the payload size."""
    payload = page["payload"]
    original = page["original"]
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, page["key"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original is None or original["page_id"] == page["page_id"]:
        return headers, http_template % len(payload) + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["key"], warc_date),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return headers | revisit_headers, http_template % len(payload)


def _record_id(page: dict, payload_hash: bytes, warc_date: str) -> str:
    """Derive a deterministic record ID from the page, so a revisit in another task can reference its response."""
    name = f"{page['url']} {page['page_id']} {payload_hash.hex()} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record_to_row(archive: str, record: Record) -> dict[str, object]:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    is_revisit = headers.get("warc-type") == "revisit"
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get("page-id")),
        "refers_to": _parse_int64(headers.get("refers-to-page-id")),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_int64(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": (
            _parse_payload_sha1(headers)
            if is_revisit
            else hashlib.sha1(payload).hexdigest()
        ),
    }


def _parse_int64(value: str | None) -> int | None:
    is_integer = value and len(value) <= 20 and value.removeprefix("-").isdecimal()
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def _parse_payload_sha1(headers: dict[str, str]) -> str | None:
    """Normalize a hex or base32 payload digest to hex; return None if it is not a SHA-1 digest."""
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    with contextlib.suppress(ValueError):
        if algorithm.lower() == "sha1":
            return (
                bytes.fromhex(digest)
                if len(digest) == 40
                else base64.b32decode(digest, True)
            ).hex()
    return None
