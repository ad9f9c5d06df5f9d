"""Deficit round-robin scheduling over token queues that each task can evaluate independently.

In each round, every queue in turn is credited its quantum and emits as many whole tokens as its
credit covers. The remainder, or deficit, carries over. The quanta of a round sum to one window.

Since a document can be split anywhere, a queue's emitted token count is the floor of its cumulative
credit. The state after any round, including deficits, therefore has a closed form. A task can start
in the middle of the corpus, and the combined output of all tasks matches a single sequential pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from changeflow.llm.arrays import run_starts

# Credit is fixed-point, in units of 1/65,536 token, so results are identical across machines.
CREDIT_BITS = 16


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A round-robin schedule split into phases, each ending when a queue is exhausted.

    Phase ``p`` begins at ``first_rounds[p]``, when queue ``q`` has accrued ``credits[q, p]``. It
    then accrues ``quanta[q, p]`` per round; the remaining queues share the whole window.
    """

    totals: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> RoundRobinSchedule:
        """Schedule queues of ``totals`` tokens. Zero-weight queues wait until the rest are empty."""
        totals = np.array(totals, np.int64)
        weights = np.array(weights, np.float64)
        first_rounds = [0]
        credits = [np.zeros(len(totals), np.int64)]
        quanta = []
        while (
            is_active := (remaining := (totals << CREDIT_BITS) - credits[-1]) > 0
        ).any():
            active_weights = (
                weights * is_active if weights[is_active].any() else totals * is_active
            )
            quantum = np.ceil(
                active_weights / active_weights.sum() * (window << CREDIT_BITS)
            ).astype(np.int64)
            quantum[quantum.argmax()] -= quantum.sum() - (window << CREDIT_BITS)
            rounds = int((-(-remaining[quantum > 0] // quantum[quantum > 0])).min())
            first_rounds.append(first_rounds[-1] + rounds)
            credits.append(credits[-1] + rounds * quantum)
            quanta.append(quantum)
        quanta.append(np.zeros(len(totals), np.int64))
        return cls(
            totals, np.array(first_rounds), np.stack(credits, 1), np.stack(quanta, 1)
        )

    def positions(self, queue: int, token_indices: np.ndarray) -> np.ndarray:
        """Map token indices within ``queue`` to their positions in the merged stream."""
        required_credit = (token_indices + 1) << CREDIT_BITS
        phases = np.searchsorted(self.credits[queue], required_credit) - 1
        round_offsets = (
            required_credit - 1 - self.credits[queue][phases]
        ) // self.quanta[queue][phases]
        round_starts = np.flatnonzero(
            run_starts(self.first_rounds[phases] + round_offsets)
        )
        phases = phases[round_starts]
        round_offsets = round_offsets[round_starts]
        # Earlier queues have already been served in the current round; later queues have not.
        emitted_by_others = np.zeros(len(round_starts), np.int64)
        for other in range(len(self.totals)):
            if other != queue:
                rounds = round_offsets + (other < queue)
                accrued_credit = (
                    self.credits[other][phases] + rounds * self.quanta[other][phases]
                )
                emitted_by_others += np.minimum(
                    accrued_credit >> CREDIT_BITS, self.totals[other]
                )
        return token_indices + np.repeat(
            emitted_by_others, np.diff(round_starts, append=len(token_indices))
        )
