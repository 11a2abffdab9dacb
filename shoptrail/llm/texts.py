"""Array representations of a batch of texts and their words, for vectorised processing in a task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.arrays import offsets_to_row_indices

WHITESPACE = b" \t\n\x0b\x0c\r"


def build_byte_mask(members: Iterable[int]) -> bytes:
    """Build a lookup table for :meth:`Texts.classify` that maps ``members`` to 1 and other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


NOT_WHITESPACE = build_byte_mask(set(range(256)) - set(WHITESPACE))


class Words(NamedTuple):
    """The words of a batch of texts. Text ``n`` has the words ``offsets[n] .. offsets[n + 1] - 1``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word ids, hashes are stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]


class Texts:
    """Texts in one UTF-8 buffer. Text ``n`` is ``data[offsets[n] : offsets[n + 1]]``."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Return a copy with only the ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def classify(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def pieces(self, boundaries: np.ndarray) -> pa.Array:
        """Return zero-copy slices of the buffer between consecutive ``boundaries``."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(boundaries, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)

    def words(self, word_bytes: bytes = NOT_WHITESPACE) -> Words:
        """Split into maximal runs of the bytes in a :func:`build_byte_mask` table; equal words share an id."""
        is_word_byte = self.classify(word_bytes).view(bool)
        is_boundary = np.empty(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(is_word_byte[boundaries[:-1]])
        encoded = pc.dictionary_encode(self.pieces(boundaries).take(word_runs))
        starts = boundaries[word_runs]
        ids = encoded.indices.to_numpy().astype(np.int64)
        return Words(
            ids,
            encoded.dictionary,
            np.searchsorted(starts, self.offsets),
            starts,
            boundaries[word_runs + 1],
        )
