"""NumPy helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BLOCKS_IN_CACHE = 32 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence id of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the id of the sequence containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each sequence's sum, or 0 if empty. Rounding is independent of other sequences."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    first_indices = np.flatnonzero(run_starts(sorted_values))
    return sorted_values[first_indices], np.diff(
        first_indices, append=len(sorted_values)
    )


def find_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending ``table``, or -1 if not found."""
    if not len(table):
        return np.full(len(values), -1)
    indices = np.searchsorted(table, values)
    return np.where(table.take(indices, mode="clip") == values, indices, -1)


def split_by_weight(weights: np.ndarray, limit: int) -> list[int]:
    """Return offsets of consecutive groups, each weighing under ``limit`` plus its last element."""
    group_ids = lengths_to_offsets(weights)[:-1] // limit
    return [*np.flatnonzero(run_starts(group_ids)).tolist(), len(weights)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit content hash of each non-empty byte span, reading eight bytes at a time."""
    view = sliding_uint64_view(data)
    n_blocks = (lengths + 7) >> 3
    hashes = np.empty(len(starts), np.uint64)
    for low, high in pairwise(split_by_weight(n_blocks, _BLOCKS_IN_CACHE)):
        counts = n_blocks[low:high]
        sizes = lengths[low:high].astype(np.uint64)
        block_indices = concat_ranges(0, counts)
        last_indices = np.cumsum(counts) - 1
        blocks = view[np.repeat(starts[low:high], counts) + (block_indices << 3)]
        # Shifting the last block drops the bytes beyond the span's end.
        blocks[last_indices] <<= (-sizes & np.uint64(7)) << np.uint64(3)
        prefix_sums = np.cumsum(
            mix64(blocks + (block_indices + 1).view(np.uint64) * GOLDEN_RATIO_64)
        )[last_indices]
        hashes[low:high] = np.diff(prefix_sums, prepend=np.uint64(0)) + sizes
    return hashes
