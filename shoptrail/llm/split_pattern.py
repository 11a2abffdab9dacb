r"""Vectorised match boundary detection for the split pattern used by byte-level tokenizers.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on nearby characters, so the boundaries can be
computed by comparing shifted arrays, which is many times faster than running the regular expression.
"""

import sys

import numpy as np
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that the pattern splits off together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class SplitPattern:
    """The split pattern, using the same letter, number and whitespace classes as ``tokenizers``."""

    def __init__(self):
        self._range_starts, self._range_kinds = _character_ranges()

    def borders(self, codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the match boundaries in UTF-8 texts delimited by ``text_offsets``."""
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[text_offsets] = True
        is_lead_byte = np.append(codes & 0xC0 != 0x80, True)
        lead_bytes = codes[is_lead_byte[:-1]]
        is_text_boundary = is_boundary[is_lead_byte]
        char_classes = self._kinds_of(np.arange(256))[lead_bytes]
        char_classes[lead_bytes >= 0xC0] = self._kinds_of(_multibyte_code_points(codes))

        is_match_start = is_text_boundary.copy()
        is_match_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_boundary[1:-1]
        )
        is_match_start[last_spaces] = True
        is_match_start[last_spaces + 1] = lead_bytes[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_match_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[lead_bytes[matches + offset] == letter]
            is_match_start[matches + 1], is_match_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_boundary[is_lead_byte] = is_match_start
        return is_boundary

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        return self._range_kinds[
            np.searchsorted(self._range_starts, code_points, "right") - 1
        ]


def _multibyte_code_points(codes: np.ndarray) -> np.ndarray:
    """Decode the code points of the multibyte UTF-8 characters."""
    lead_positions = np.flatnonzero(codes >= 0xC0)
    lead_bytes = codes[lead_positions].astype(np.int32)
    byte_lengths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> byte_lengths)
    for offset in (1, 2, 3):
        extended = (
            code_points << 6 | codes.take(lead_positions + offset, mode="clip") & 0x3F
        )
        code_points = np.where(offset < byte_lengths, extended, code_points)
    return code_points


def _character_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Return each range's first code point and character class, using the ``tokenizers`` Unicode version."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    alnum_and_whitespace = _remove_matches(
        r"[^\p{L}\p{N}\s]+", code_points.tobytes().decode("utf-32-le")
    )
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        char_classes[
            np.frombuffer(
                _remove_matches(negated_pattern, alnum_and_whitespace).encode(
                    "utf-32-le"
                ),
                "<u4",
            )
        ] = char_class
    starts = np.flatnonzero(np.append(True, char_classes[1:] != char_classes[:-1]))
    return starts, char_classes[starts]


def _remove_matches(pattern: str, text: str) -> str:
    return normalizers.Replace(Regex(pattern), "").normalize_str(text)
