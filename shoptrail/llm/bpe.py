"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A merge cannot span two bytes that are never adjacent in any vocabulary token. Splitting at these
byte pairs and at the pre-tokenizer's boundaries yields fragments that can be encoded independently.
Fragments repeat far more often than whole texts, so each task encodes the distinct fragments of a
chunk once and concatenates the results. Token ids match those of the ``tokenizers`` library without
added special tokens, truncation or padding.
"""

import functools
import heapq
import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shoptrail.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from shoptrail.llm.frames import (
    ID_ONLY,
    Columns,
    annotate,
    carried,
    text,
    unpack_passthrough,
)
from shoptrail.llm.split_pattern import SplitPattern
from shoptrail.llm.texts import Texts

# Longer fragments are merged with a heap, because vectorized merging takes one pass per merge.
_MAX_VECTORIZED_LENGTH = 48
_PORTION_BYTES = 4 << 20
_TOMBSTONE = -1


class ByteBpe:
    """Byte-level BPE tokenizer. The file is read once and its lookup tables are shipped to tasks.

    ``path`` is a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    Files with options that would change the ids, such as a normaliser, raise a ``ValueError``.
    """

    def __init__(self, path: str | None = None):
        config_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        config = json.loads(config_path.read_text("utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]

        self._pattern = SplitPattern()
        self._specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        id_to_bytes = {
            token_id: content for content, token_id in self._specials.items()
        }
        regular_tokens = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocab.items()
            if i not in id_to_bytes
        }
        id_to_bytes |= regular_tokens
        self._tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self._joinable = _build_byte_pair_mask(
            Texts.of(pa.array(list(regular_tokens.values())))
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        boundaries = self.cuts(texts)
        fragments = pc.dictionary_encode(texts.pieces(boundaries))
        ids = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat = pc.fill_null(ids.flatten(), -1).to_numpy()
        tokens = Texts.of(
            self._tokens.take(
                pa.array(flat, mask=(flat < 0) | (flat >= len(self._tokens)))
            )
        )
        bounds = tokens.offsets[
            lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        ].tolist()
        return [
            tokens.data[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]

    def cuts(self, texts: Texts) -> np.ndarray:
        """Return the byte offsets that no token can span. Each special token is its own fragment."""
        special_spans = self._special_spans(texts)
        is_boundary = self._pattern.borders(
            texts.codes, np.union1d(texts.offsets, special_spans)
        )
        is_boundary[1:-1] |= ~self._joinable[_byte_pair_codes(texts)]
        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, texts: Texts) -> np.ndarray:
        spans = []
        if present := sorted(
            (token for token in self._specials if token in texts.data),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, present)))
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                spans += [
                    match.span() for match in pattern.finditer(texts.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_fragments(self, unique_fragments: pa.Array) -> pa.ListArray:
        """Encode fragments, storing each token id at its first byte's position until merging is complete."""
        fragments = Texts.of(unique_fragments)
        ids = self._byte_ids[fragments.codes]
        starts = fragments.offsets[:-1]
        lengths = np.diff(fragments.offsets)
        is_special = pc.is_in(
            unique_fragments, pa.array(list(self._specials), unique_fragments.type)
        )
        for i in np.flatnonzero(is_special):
            ids[starts[i] : starts[i] + lengths[i]] = _TOMBSTONE
            ids[starts[i]], lengths[i] = self._specials[unique_fragments[i].as_py()], 1
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            ids[start:end] = self._merge_with_heap(ids[start:end].tolist())
        self._merge_in_step(ids, starts[~is_long], lengths[~is_long])
        positions = np.flatnonzero(ids != _TOMBSTONE)
        return to_list_array(
            ids[positions].astype(np.int32),
            np.searchsorted(positions, fragments.offsets),
        )

    def _merge_in_step(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply all merges in place. Each vectorized pass merges every fragment's leftmost lowest-rank pair."""
        positions = concat_ranges(starts, lengths)
        no_merge_rank = len(self._merged)
        while len(lengths):
            active_ids = ids[positions]
            offsets = lengths_to_offsets(lengths)
            ranks = self._pairs.get_indexer(active_ids << 32 | np.roll(active_ids, -1))
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < no_merge_rank
            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions[left]], ids[positions[left + 1]] = (
                self._merged[ranks[left]],
                _TOMBSTONE,
            )
            is_active = np.repeat(can_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1

    def _merge_with_heap(self, ids: list[int]) -> list[int]:
        size, ranks = len(ids), self._rank_of_pair
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(left: int) -> int | None:
            return (
                ranks.get(ids[left] << 32 | ids[next_pos[left]])
                if left >= 0 and next_pos[left] < size
                else None
            )

        heap = sorted(
            (rank, left) for left in range(size) if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self._merged[rank]), _TOMBSTONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if (new_rank := get_rank(pos)) is not None:
                        heapq.heappush(heap, (new_rank, pos))
        return ids

    @functools.cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}


def encode(
    docs: DataFrame, tokenizer: ByteBpe, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Tokenize each document, returning ``token_ids`` and ``n_tokens`` without a shuffle.

    Null and empty texts produce no tokens. Special token strings map to their token ids. Ties in
    merge rank are broken in favour of the leftmost pair.
    """
    input_df = docs.select(carried(keep), text())
    encoded_df = annotate(
        input_df,
        lambda texts: {"ids": tokenizer.encode(texts)},
        "ids array<int>",
        _PORTION_BYTES,
    )
    return unpack_passthrough(encoded_df, token_ids="ids", n_tokens="bigint(size(ids))")


def decode(
    encoded_df: DataFrame, tokenizer: ByteBpe, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Decode ``token_ids`` to ``text`` with :meth:`ByteBpe.decode`. Null arrays decode to empty strings."""

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return pa.array(tokenizer.decode(ids), pa.string())

    return unpack_passthrough(
        encoded_df.select(carried(keep), "token_ids"), text=decode_udf("token_ids")
    )


def round_trip(
    docs: DataFrame, tokenizer: ByteBpe, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Tokenize like :func:`encode`, adding the ``decoded`` text in the same pass for validation."""

    def encode_and_decode(texts: Texts) -> Columns:
        ids = tokenizer.encode(texts)
        return {"ids": ids, "decoded": tokenizer.decode(ids)}

    input_df = docs.select(carried(keep), text())
    round_trip_df = annotate(
        input_df, encode_and_decode, "ids array<int>, decoded string", _PORTION_BYTES
    )
    return unpack_passthrough(
        round_trip_df, token_ids="ids", n_tokens="bigint(size(ids))", decoded="decoded"
    )


def _byte_pair_codes(texts: Texts) -> np.ndarray:
    return texts.codes[:-1].astype(np.uint16) << 8 | texts.codes[1:]


def _build_byte_pair_mask(tokens: Texts) -> np.ndarray:
    """Build a mask over all 65,536 byte pairs, marking those that occur within any token."""
    pair_positions = concat_ranges(tokens.offsets[:-1], np.diff(tokens.offsets) - 1)
    return np.bincount(_byte_pair_codes(tokens)[pair_positions], minlength=1 << 16) > 0


def _unicode_to_bytes() -> dict[str, int]:
    """Map byte-level vocabulary characters to byte values.

    Printable Latin-1 bytes other than space represent themselves; the rest use code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
