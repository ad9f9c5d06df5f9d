"""Suffix array construction and binary search for one shard of sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from changeflow.llm.arrays import run_starts


@dataclass(frozen=True)
class SuffixArray:
    """Concatenated sequences and the start offsets of their suffixes in lexicographic ``order``.

    In ``text``, sequence ``i`` ends with the terminator ``i``, and symbols are shifted above all
    terminators. Terminators are unique, so a match never crosses a sequence boundary.
    """

    text: np.ndarray
    bounds: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, offsets: np.ndarray) -> SuffixArray:
        """Index one or more sequences ``symbols[offsets[i]:offsets[i + 1]]`` of integers >= 0."""
        n_sequences = len(offsets) - 1
        text = np.insert(
            symbols.astype(np.int64) + n_sequences, offsets[1:], np.arange(n_sequences)
        )
        return cls(text, offsets + np.arange(n_sequences + 1), _sort_suffixes(text))

    def search(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search all suffixes of ``query`` at once, extending matches one symbol per step.

        Yields ``(length, starts, low, high)``: ``query[start:start + length]`` occurs at
        ``order[low:high]``. A negative symbol matches nothing, and ``query`` must end with one.
        """
        query = np.where(query < 0, -1, query + len(self.bounds) - 1)
        starts = np.flatnonzero(query >= 0)
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        length = 0
        while len(starts):
            targets = query[starts + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            found = low < high
            starts = starts[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield length, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self.text[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size = len(text)
    index_bits = size.bit_length()
    symbol_bits = max(int(text.max()).bit_length(), 1)
    depth = max((63 - index_bits) // symbol_bits, 1)
    keys = text.copy()
    for step in range(1, depth):
        keys <<= symbol_bits
        keys[: max(size - step, 0)] |= text[step:]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, suffixes = _sort_pairs(keys, suffixes, index_bits)
        is_run_start = run_starts(keys)
        group_ranks = np.maximum.accumulate(slots * is_run_start)
        order[slots], rank[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << index_bits | rank[suffixes + depth]
        depth *= 2
    return order


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key. Packing each into one integer, if it fits, is much faster than argsort."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
