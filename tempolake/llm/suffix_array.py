"""A suffix array over one shard of word ids, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Sentinel pattern symbol that never matches.
NO_SYMBOL = -1


class Hits(NamedTuple):
    """Pattern suffixes whose first `length` symbols match, each at the positions `order[low:high]`."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix array over symbols between 0 and `len(symbols)`. Each text must end with a unique sentinel symbol."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order = _build_suffix_array(symbols)

    def search(self, pattern: np.ndarray, prune_after: int) -> Iterator[Hits]:
        """Yield the hits of all suffixes of `pattern` for each match length, from 1 until no matches remain.

        `pattern` must end with `NO_SYMBOL`. Beyond length `prune_after`, a suffix is pruned if all its matches lie
        within matches of the preceding suffix. It can't start a longest match, and extending it would make the
        search quadratic in the match length.
        """
        suffixes = np.flatnonzero(pattern != NO_SYMBOL)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while True:
            targets = pattern[suffixes + length]
            occurrences = high - low
            low = self._first_not_below(targets, length, low, high)
            high = self._first_not_below(targets + 1, length, low, high)
            is_active = low < high
            if length == prune_after:
                is_active[1:] &= (np.diff(suffixes) > 1) | (
                    (high - low)[:-1] < occurrences[1:]
                )
            if not is_active.any():
                return
            suffixes = suffixes[is_active]
            low = low[is_active]
            high = high[is_active]
            length = length + 1
            yield Hits(length, suffixes, low, high)

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run vectorized lower-bound binary searches, each over suffixes that share their first `depth` symbols."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.arange(size)
    rank = symbols.astype(np.int64)
    tied, step = np.arange(size), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[np.minimum(suffixes + step, size - 1)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        step = 2 * step
    return order
