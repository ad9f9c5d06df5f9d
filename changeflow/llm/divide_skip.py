"""T-occurrence search within a shard: find the sets containing at least T of a query's tokens.

Implements DivideSkip (Li, Lu and Lu, 2008). A set that appears in T of the query's posting lists
appears in at least T - L of them once the L longest are excluded. Only the short lists are merged,
using a heap with skipping; the long lists are binary-searched for the few resulting candidates.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from changeflow.llm.arrays import find_sorted, offsets_to_sequence_ids

# The paper's fitted cost of a probe relative to a merge step.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to the ascending ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._n_sets = len(offsets) - 1
        self._vocabulary, token_ids = np.unique(tokens, return_inverse=True)
        # Sort by token id, then set id, so one binary search can probe many posting lists.
        self._entries = np.sort(
            token_ids * self._n_sets + offsets_to_sequence_ids(offsets)
        )
        start_keys = np.arange(len(self._vocabulary) + 1) * self._n_sets
        self._bounds = np.searchsorted(self._entries, start_keys)
        self._postings = (self._entries % self._n_sets).tolist()

    def search(
        self, tokens: np.ndarray, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for sets with at least ``threshold`` of the distinct tokens.

        Only sets with a 1 in ``candidate_mask`` are considered. The caller may clear entries during
        iteration to make the merge skip those sets.
        """
        token_ids = find_sorted(self._vocabulary, tokens)
        token_ids = token_ids[token_ids >= 0]
        if len(token_ids) < threshold:
            return
        lengths = self._bounds[token_ids + 1] - self._bounds[token_ids]
        token_ids = token_ids[np.argsort(-lengths, kind="stable")]
        n_long = min(
            int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1)), threshold - 1
        )
        long_list_keys = np.sort(token_ids[:n_long]) * self._n_sets
        for candidate, count in self._merge_skip(
            token_ids[n_long:], threshold - n_long, candidate_mask
        ):
            count += np.count_nonzero(
                find_sorted(self._entries, long_list_keys + candidate) >= 0
            )
            if count >= threshold:
                yield candidate, int(count)

    def _merge_skip(
        self, token_ids: np.ndarray, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for candidates in at least ``threshold`` posting lists."""
        postings = self._postings
        cursors = zip(
            self._bounds[token_ids].tolist(),
            self._bounds[token_ids + 1].tolist(),
            strict=True,
        )
        heap = [(postings[pos], pos, end) for pos, end in cursors]
        heapify(heap)
        target_id = candidate_mask.find(1)
        popped: list[tuple[int, int, int]] = []
        while target_id >= 0:
            while heap and heap[0][0] < target_id:
                popped.append(heappop(heap))
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target_id, pos, end)) < end:
                    heappush(heap, (postings[pos], pos, end))
            if len(heap) < threshold:
                return
            min_id = heap[0][0]
            popped = [heappop(heap) for _ in range(threshold - 1)]
            # Set ids below the new heap minimum cannot reach the threshold.
            next_id = heap[0][0]
            if next_id == min_id == candidate_mask.find(1, min_id):
                while heap and heap[0][0] == min_id:
                    popped.append(heappop(heap))
                yield min_id, len(popped)
                next_id += 1
            target_id = candidate_mask.find(1, next_id)
