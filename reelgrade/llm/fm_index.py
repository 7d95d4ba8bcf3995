"""An FM-index over a sequence of integer symbols, with vectorized multi-pattern search."""

import numpy as np

from reelgrade.llm.arrays import lengths_to_offsets, run_offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each round.
    """
    base = max(len(symbols), int(symbols.max()) + 1)
    order = np.empty(len(symbols), np.int64)
    ranks = np.empty(len(symbols), np.int64)
    rows = suffixes = np.arange(len(symbols))
    keys = symbols.astype(np.int64) * base + np.roll(symbols, -1)
    prefix_length = 2
    while len(rows):
        key_order = np.argsort(keys)
        order[rows] = suffixes = suffixes[key_order]
        group_offsets = run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(rows[group_offsets[:-1]], group_sizes)
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * base + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, all left children first.

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A
    descent therefore ends at the symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaves of ``symbols``, defaulting to the symbol at each position."""
        for level, bits in enumerate(self._levels):
            goes_right = bits.at(positions) if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(goes_right, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """An FM-index over non-negative symbols. The last symbol must be unique.

    Stores only the Burrows-Wheeler transform and a suffix array sampled at every ``sample_gap``-th
    position, not the original sequence or its full suffix array.
    """

    def __init__(self, symbols: np.ndarray, sample_gap: int = 16):
        suffix_starts = suffix_array(symbols)
        is_sampled = suffix_starts % sample_gap == 0
        self._n_rows = len(symbols)
        self._transform = WaveletTree(symbols[suffix_starts - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_starts[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search slices of ``symbols``, returning each one's first row and match count.

        A negative value represents a symbol that is absent from the indexed sequence.
        """
        bounds = np.tile([[0], [self._n_rows]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (bounds[0, active] < bounds[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            bounds[:, active[next_symbols < 0]] = 0
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            bounds[:, active] = self._transform.descend(bounds[:, active], next_symbols)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start of each row's suffix by LF-mapping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            positions[pending] += 1
        return positions
