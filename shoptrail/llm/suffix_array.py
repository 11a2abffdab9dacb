"""A suffix array over one shard of words, with batched pattern search."""

import numpy as np

from shoptrail.llm.arrays import run_start_mask


class SuffixArray:
    """A suffix array over ``symbols``; ``order`` holds the start positions of the sorted suffixes.

    Symbols must be non-negative, and the last must be a sentinel that occurs in no pattern. Each
    pattern is given as a start and a length within a shared ``patterns`` array.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each pattern's longest matching prefix and one position where it occurs."""
        insertion_points, lcp_low, lcp_high = self._bisect(
            patterns, starts, lengths, past_equal=False
        )
        return np.maximum(lcp_low, lcp_high), self.order.take(
            insertion_points - (lcp_low > lcp_high), mode="clip"
        )

    def slots(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the range of ``order`` that holds all occurrences of each pattern."""
        low, high = (
            self._bisect(patterns, starts, lengths, past_equal)[0]
            for past_equal in (False, True)
        )
        return low, high

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion point and its LCP lengths with the suffixes on either side.

        Comparisons skip the longest common prefix (LCP) shared with both bounds (Manber and Myers, 1993).
        """
        low, lcp_low, lcp_high = np.zeros((3, len(starts)), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix_starts = self.order[middle]
            start = starts[active]
            length = lengths[active]
            lcp = np.minimum(lcp_low[active], lcp_high[active])
            matching = np.arange(len(active))
            while len(matching := matching[lcp[matching] < length[matching]]):
                offsets = lcp[matching]
                matching = matching[
                    self.symbols[suffix_starts[matching] + offsets]
                    == patterns[start[matching] + offsets]
                ]
                lcp[matching] += 1
            suffix_is_smaller = self.symbols[suffix_starts + lcp] < patterns.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, past_equal, suffix_is_smaller)
            low[active[go_right]], lcp_low[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, lcp_low, lcp_high


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, 2007)."""
    num_symbols = len(symbols)
    bits_per_symbol = int(symbols.max() + 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols + 1, (0, prefix_length))
    keys = np.zeros(num_symbols, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + num_symbols]

    order = np.empty(num_symbols, np.int64)
    ranks = np.zeros(num_symbols + 1, np.int64)
    slots = suffixes = np.arange(num_symbols)
    while len(slots):
        sort_indices = np.argsort(keys)
        order[slots] = suffixes = suffixes[sort_indices]
        is_group_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            ranks[suffixes] * (num_symbols + 1)
            + ranks[np.minimum(suffixes + prefix_length, num_symbols)]
        )
        prefix_length *= 2
    return order
