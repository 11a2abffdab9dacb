"""Serialize WARC records as gzip members (ISO 28500) and read them from any offset in an archive."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_WBITS = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"

# Maximum size of a deflate stored (uncompressed) block; consecutive blocks are separated by a block header.
_MAX_STORED_BLOCK_BYTES = 65_535

_READ_AHEAD, _STEP = 1 << 20, 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when no complete WARC record starts at an expected offset."""


class Record(NamedTuple):
    """A WARC record with lowercased header names and the byte range of its gzip member in the file."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def serialize_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member, omitting null headers and percent-encoding control characters."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {_escape_control_chars(value)}"
        for name, value in fields.items()
        if value is not None
    ]
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return (
        compressor.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers and body, joining folded header lines."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


class Archive:
    """A reader for an open WARC file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._held_from, self._held = 0, b""

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start within a byte range, even if they end beyond it.

        A reader that starts mid-file cannot distinguish a corrupt first record from the tail of the
        previous one. Each reader therefore also validates the bytes that the next reader uses to find
        its first record boundary, so any corruption raises :class:`CorruptArchiveError` in some range.
        """
        end = min(end, self._size)
        offset = (
            next(filter(self._begins_chain, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end:
            record = self._record_at(offset)
            yield record
            offset = record.end
        self._follow_chain(offset)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _STEP):
            chunk = self._read(offset, min(_STEP, end - offset) + len(_GZIP_WBITS) - 1)
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_WBITS, chunk)
            )

    def _begins_chain(self, offset: int) -> bool:
        try:
            self._follow_chain(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow_chain(self, offset: int) -> None:
        """Validate a record boundary by decoding records until EOF or past the maximum stored block size.

        An archive nested in a record's payload can expose valid gzip members, but meets neither condition.
        """
        validation_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < validation_end:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> Record:
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, _STEP)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"No sound gzip member at byte {offset}"
                ) from error
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                raise CorruptArchiveError(f"No whole WARC record at byte {offset}")
        headers, body = split_message(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        content_length = headers.get("content-length", "")
        if not content_length.isdecimal() or int(content_length) != len(block):
            raise CorruptArchiveError(
                f"The member at byte {offset} is not exactly one record"
            )
        return Record(offset, position - len(decompressor.unused_data), headers, block)

    def _read(self, offset: int, length: int) -> bytes:
        buffer_end = self._held_from + len(self._held)
        if offset < self._held_from or min(offset + length, self._size) > buffer_end:
            self._held_from, self._held = offset, self._file.read_at(
                _READ_AHEAD, offset
            )
        return self._held[offset - self._held_from : offset - self._held_from + length]


def _escape_control_chars(value: object) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value))
