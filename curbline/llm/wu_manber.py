"""Wu-Manber multi-pattern search for equal-length patterns over integer token IDs.

See S. Wu and U. Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994.
"""

import numpy as np

from curbline.llm.texts import fibonacci_hash

_LANE_WORDS = 128
_SLOTS_PER_PATTERN = 8


class WuManber:
    """Shift table and suffix buckets for a matrix of distinct patterns, one pattern per row."""

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns = patterns
        n_patterns, self.length = patterns.shape
        self._block = min(3, (self.length + 1) // 2)
        self._n_slots = _SLOTS_PER_PATTERN * n_patterns + 1024

        tokens = patterns.ravel()
        ends = np.arange(1, n_patterns + 1) * self.length
        max_shift = self.length - self._block + 1
        self._shifts = np.full(self._n_slots, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(tokens, ends - shift)] = shift
        signatures = self._signatures(tokens, ends)
        self._bucketed = np.argsort(signatures)
        self._bucket_keys = signatures[self._bucketed]

    def search(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern row index of every match."""
        ends = self.candidates(tokens)
        signatures = self._signatures(tokens, ends)
        entry, stop = (
            np.searchsorted(self._bucket_keys, signatures, s) for s in ("left", "right")
        )
        matches = np.full(len(ends), -1)
        pending = np.flatnonzero(entry < stop)
        while len(pending):
            pattern_ids = self._bucketed[entry[pending]]
            windows = tokens[ends[pending, None] + np.arange(-self.length, 0)]
            is_match = (windows == self._patterns[pattern_ids]).all(axis=1)
            matches[pending[is_match]] = pattern_ids[is_match]
            entry[pending] += 1
            pending = pending[~is_match & (entry[pending] < stop[pending])]
        return ends[matches >= 0] - self.length, matches[matches >= 0]

    def candidates(self, tokens: np.ndarray) -> np.ndarray:
        """Return the end offsets of the windows that the shift table cannot rule out.

        The input is split into lanes whose cursors advance together in vectorized steps.
        """
        cursor = np.arange(self.length, len(tokens) + 1, _LANE_WORDS)
        limit = np.minimum(cursor + _LANE_WORDS, len(tokens) + 1)
        candidate_ends = [cursor[:0]]
        while len(cursor):
            shift = self._shifts[self._slots(tokens, cursor)]
            candidate_ends.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            cursor, limit = cursor[cursor < limit], limit[cursor < limit]
        return np.concatenate(candidate_ends)

    def _slots(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the token block before each end offset to a shift table slot."""
        block = np.zeros(len(ends), np.int64)
        for offset in range(1, self._block + 1):
            block = block << 21 ^ tokens[ends - offset]
        return fibonacci_hash(block) % self._n_slots

    def _signatures(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each window's sort key: suffix hash (the bucket), then prefix hash."""
        prefix = self._slots(tokens, ends - self.length + self._block)
        return self._slots(tokens, ends) * self._n_slots + prefix
