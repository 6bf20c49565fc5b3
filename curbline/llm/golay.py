"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word lies within three bits of exactly one of its 4,096 codewords.
Decoding a word and its one-bit neighbours gives either one or six codeword indices. Two words
within Hamming distance 2 share a neighbour, and therefore an index.
"""

import math
from itertools import combinations, product

import numpy as np

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_N_INDICES = 6
# Bit offset and width of each fingerprint segment. Segments are zero-padded to a full word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayKeys:
    """Generates keys such that any two fingerprints within ``max_distance`` bits share one.

    A key concatenates one index from each of several segments. By the pigeonhole principle, at most
    ``max_distance // 3`` segments exceed the two bit errors that the code tolerates, so keys are
    built for every way of omitting that many segments. The remaining errors can be split between
    the two fingerprints, so a key needs a neighbour's index in only half as many segments.

    A distance of 2 gives at most 16 keys of 36 bits.
    """

    def __init__(self, max_distance: int) -> None:
        self._corrections = _index_corrections()
        n_used = len(_SEGMENTS) - max_distance // 3
        n_varied = math.ceil(max_distance * n_used // len(_SEGMENTS) / 2)
        self._layouts = list(combinations(range(len(_SEGMENTS)), n_used))
        choices = product(range(_N_INDICES), repeat=n_used)
        self._choices = np.array(
            [c for c in choices if np.count_nonzero(c) <= n_varied]
        )

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices per word.

        The nearest codeword's index comes first, followed by those of the word's neighbours. It is
        repeated if all neighbours decode to the same codeword.
        """
        return (words >> _CHECK_BITS)[:, None] ^ self._corrections[_syndromes(words)]

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of keys and their fingerprints, deduplicated per fingerprint."""
        indices = [
            self.indices(fingerprints >> low & (1 << width) - 1)
            for low, width in _SEGMENTS
        ]
        layout_keys = []
        for layout_id, layout in enumerate(self._layouts):
            keys = layout_id
            for segment, choice in zip(layout, self._choices.T):
                keys = keys << _INDEX_BITS | indices[segment][:, choice]
            layout_keys.append(keys)
        keys = np.sort(np.hstack(layout_keys))
        is_distinct = np.diff(keys, prepend=-1) != 0
        return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))


def bit_patterns(n_bits: int, max_weight: int) -> np.ndarray:
    """Return all ``n_bits``-bit integers up to Hamming weight ``max_weight``, sorted by weight."""
    bit_sets = (
        c
        for weight in range(max_weight + 1)
        for c in combinations(range(n_bits), weight)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _index_corrections() -> np.ndarray:
    """Map each syndrome to index XOR masks for the codewords within four bits, nearest first."""
    errors = bit_patterns(_WORD_BITS, 4)
    by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist()):
        by_syndrome[syndrome].append(error >> _CHECK_BITS)
    return np.array([np.resize(masks, _N_INDICES) for masks in by_syndrome])
