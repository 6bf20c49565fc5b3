"""Closed-form deficit round-robin scheduling over token queues.

In each round, every queue is credited a quantum of tokens proportional to its weight and sends as
many whole packets as its credit allows. Unused credit (the deficit) carries over to the next round
(M. Shreedhar and G. Varghese, "Efficient Fair Queuing Using Deficit Round Robin", 1995). The quanta
sum to one window; when a queue is drained, its share is redistributed to the remaining queues.

All packets except a queue's last have the same size, so the state after any round can be computed
directly. A task can therefore resume the schedule at any point with the correct deficits.
"""

from collections.abc import Sequence

import numpy as np


class DeficitRoundRobin:
    """Scheduler that interleaves queues of the given lengths into a single token stream."""

    def __init__(
        self, lengths: Sequence[int], weights: Sequence[float], window: int, packet: int
    ) -> None:
        self._lengths = np.array(lengths, np.int64)
        self._weights = np.array(weights, float)
        self._window, self._packet = window, packet
        self._queues = np.arange(len(lengths))
        # A queue's credit is its weight times a shared level, which rises faster as queues drain.
        drain_levels = self._lengths / self._weights
        order = np.argsort(drain_levels, kind="stable")
        self._phase_levels = drain_levels[order]
        self._phase_drained = self._lengths[order].cumsum() - self._lengths[order]
        self._phase_weights = self._weights[order][::-1].cumsum()[::-1]
        self._phase_earnings = (
            self._phase_drained + self._phase_weights * self._phase_levels
        )

    def sent(self, queue: np.ndarray, n_rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has sent after ``n_rounds`` rounds."""
        total_credit = n_rounds * self._window
        phase = np.searchsorted(
            np.maximum.accumulate(self._phase_earnings[:-1]), total_credit
        )
        level = (total_credit - self._phase_drained[phase]) / self._phase_weights[phase]
        credit = np.rint(np.minimum(level * self._weights[queue], self._lengths[queue]))
        credit = credit.astype(np.int64)
        return np.where(
            credit == self._lengths[queue], credit, credit - credit % self._packet
        )

    def position(self, queue: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Map a zero-based token offset in a queue to its position in the output stream."""
        round_num = self._round_of(queue, offset)
        n_preceding = sum(
            self.sent(other, round_num - 1 + (other < queue)) for other in self._queues
        )
        return n_preceding - self.sent(queue, round_num - 1) + offset

    def runs(
        self, queue: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split token ranges at round boundaries and return each run's input row, start and end."""
        row, packet = find_overlapping_blocks(start, end, self._packet)
        offset = np.maximum(packet * self._packet, start[row])
        round_num = self._round_of(queue[row], offset)
        is_run_start = (offset == start[row]) | (np.diff(round_num, prepend=0) != 0)
        row = row[is_run_start]
        offset = offset[is_run_start]
        round_num = round_num[is_run_start]
        return row, offset, np.minimum(self.sent(queue[row], round_num), end[row])

    def _round_of(self, queue: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the one-based round in which a queue sends the packet containing ``offset``."""
        required_credit = np.minimum(
            offset - offset % self._packet + self._packet, self._lengths[queue]
        )
        level = (required_credit - 0.5) / self._weights[queue]
        phase = np.searchsorted(self._phase_levels[:-1], level)
        total_credit = self._phase_drained[phase] + self._phase_weights[phase] * level
        round_num = np.ceil(total_credit / self._window).astype(np.int64)
        while (too_early := self.sent(queue, round_num) <= offset).any():
            round_num += too_early
        while (too_late := self.sent(queue, round_num - 1) > offset).any():
            round_num -= too_late
        return round_num


def find_overlapping_blocks(
    start: np.ndarray, end: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and block indices for each block of length ``size`` that a range overlaps."""
    n_blocks = (end - 1) // size - start // size + 1
    row = np.repeat(np.arange(len(start)), n_blocks)
    return (
        row,
        np.arange(len(row)) + (start // size + n_blocks - n_blocks.cumsum())[row],
    )
