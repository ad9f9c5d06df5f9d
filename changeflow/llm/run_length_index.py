"""A run-length encoded Burrows-Wheeler transform (BWT) of one shard, sampled at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2020). It stores one entry per run of equal
symbols in the BWT, so it shrinks as the strings become more repetitive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from changeflow.llm.arrays import lengths_to_offsets, sliding_uint64_view, run_starts
from changeflow.llm.suffix_arrays import SuffixArray


@dataclass(frozen=True)
class RunLengthIndex:
    """An r-index in which run ``j`` covers BWT rows ``run_bounds[j]:run_bounds[j + 1]``.

    The LF mapping (one step back in the text) maps these to consecutive rows starting at
    ``stepped_row[j]``. After mapping, the run's first suffix has a longest common prefix (LCP) of
    ``above[j]`` bytes with the previous row, and its last suffix has an LCP of ``below[j]`` bytes
    with the next row.
    """

    string_bounds: np.ndarray
    run_bounds: np.ndarray
    stepped_row: np.ndarray
    above: np.ndarray
    below: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, bounds: np.ndarray) -> RunLengthIndex:
        """Index the byte strings ``data[bounds[i]:bounds[i + 1]]``."""
        suffixes = SuffixArray.build(data, bounds)
        bwt = suffixes.text[suffixes.order - 1]
        run_bounds = np.append(np.flatnonzero(run_starts(bwt)), len(bwt))
        run_heads = bwt[run_bounds[:-1]]
        # LF mapping preserves the order of equal symbols, so a stable sort gives the mapped order.
        lf_order = np.argsort(
            run_heads.astype(np.min_scalar_type(run_heads.max())), kind="stable"
        )
        first_samples = (suffixes.order[run_bounds[lf_order]] - 1) % len(bwt)
        last_samples = (suffixes.order[run_bounds[lf_order + 1] - 1] - 1) % len(bwt)
        lcp = _common_prefix_lengths(suffixes, last_samples[:-1], first_samples[1:])

        lf_starts, lcp_above, lcp_below = np.zeros((3, len(run_heads)), np.int32)
        lf_starts[lf_order] = lengths_to_offsets(np.diff(run_bounds)[lf_order])[:-1]
        lcp_above[lf_order[1:]] = lcp_below[lf_order[:-1]] = lcp
        return cls(bounds, run_bounds.astype(np.int32), lf_starts, lcp_above, lcp_below)

    @property
    def n_runs(self) -> int:
        return len(self.stepped_row)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte offset.

        All strings are traversed backwards through the index in one vectorized pass. A suffix's
        longest match is in one of its two adjacent rows. Within a run, that row stays adjacent under
        the LF mapping, so the match grows by one; at a run boundary it resets to the sampled LCP.
        """
        lengths = np.diff(self.string_bounds)
        # Row i is the terminator of string i. Sort longest first to slice off finished strings.
        rows = np.argsort(-lengths).astype(np.int32)
        ends = self.string_bounds[1:][rows]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self.string_bounds[-1], np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(lengths))[:-1]
        for step, count in enumerate(active_counts, 1):
            rows = rows[:count]
            runs = np.searchsorted(self.run_bounds, rows, "right") - 1
            run_offsets = rows - self.run_bounds[runs]
            is_run_end = rows + 1 == self.run_bounds[runs + 1]
            lcp_above = np.where(
                run_offsets == 0, self.above[runs], lcp_above[:count] + 1
            )
            lcp_below = np.where(is_run_end, self.below[runs], lcp_below[:count] + 1)
            match_lengths[ends[:count] - step] = np.maximum(lcp_above, lcp_below)
            rows = self.stepped_row[runs] + run_offsets
        return match_lengths


def _common_prefix_lengths(
    suffixes: SuffixArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix pair, comparing eight bytes at a time."""
    view = sliding_uint64_view(suffixes.text.astype(np.uint8))
    terminators = np.repeat(suffixes.bounds[1:] - 1, np.diff(suffixes.bounds))
    max_lengths = np.minimum(terminators[left] - left, terminators[right] - right)
    lcp = np.zeros(len(left), np.int64)
    pending, offset = np.arange(len(left)), 0
    while len(pending):
        diff_bits = view[left[pending] + offset] ^ view[right[pending] + offset]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[pending] += trailing_zeros >> 3
        offset += 8
        pending = pending[(diff_bits == 0) & (offset < max_lengths[pending])]
    return np.minimum(lcp, max_lengths)
