"""Shingle sets and their PartEnum signatures.

Implements Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006). Sets are grouped
into size bands, within which a Jaccard threshold bounds the Hamming distance between two sets. The
shingle domain is partitioned into enough parts that at least one contains at most ``left_out``
differing shingles. Each part is split into ``subparts``, and every combination that omits
``left_out`` of them yields a signature, so at least one signature excludes all differences and matches.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelgrade.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from reelgrade.llm.words import NON_SPACE, lower_case_words


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes: set ``i`` is ``hashes[offsets[i]:offsets[i+1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct ``width``-word shingles. A shorter text with any words yields one."""
    words = lower_case_words(texts, NON_SPACE)
    n_words = np.diff(words.offsets)
    # Zero-pad each text to complete short shingles and keep them from spanning into the next text.
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])

    dedup_keys = hashes + np.repeat(np.arange(len(texts), dtype=np.uint64), n_shingles)
    sort_idx = np.argsort(dedup_keys)
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[sort_idx[1:][np.diff(dedup_keys[sort_idx]) == 0]] = False
    return ShingleSets(
        hashes[keep_mask], lengths_to_offsets(keep_mask)[lengths_to_offsets(n_shingles)]
    )


class Signatures(NamedTuple):
    """Parallel arrays of each signature's set index, hash, part index and flag (1 for the next band up)."""

    sets: np.ndarray
    hashes: np.ndarray
    parts: np.ndarray
    upper: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which distinct sets with Jaccard similarity >= ``threshold`` share a signature.

    ``spare`` is the fraction of extra parts beyond the required minimum. This redundancy lets a set
    drop its most frequent signatures, such as those made only of boilerplate; see ``slack``.
    """

    threshold: Fraction
    subparts: int = 3
    left_out: int = 1
    spare: float = 0.25

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie strictly between 0 and 1")
        if not 0 <= self.left_out < self.subparts or self.spare < 0:
            raise ValueError(
                "a signature needs at least one subpart, and spare cannot be negative"
            )

    @property
    def signatures_per_shingle(self) -> float:
        """Approximate number of signatures per shingle for a large set."""
        distance_per_shingle = (
            2 * (1 - self.threshold) / (1 + self.threshold) / self.threshold
        )
        return (
            2
            * distance_per_shingle
            * (1 + self.spare)
            / (self.left_out + 1)
            * len(self._choices)
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Generate each set's signatures for its own size band and, if it can match there, the next."""
        band_signatures = (self._signatures(sets, upper) for upper in (0, 1))
        return Signatures(*map(np.concatenate, zip(*band_signatures)))

    def slack(self, sizes: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return how far each set's provable Hamming distance exceeds that needed to rule out a match.

        Sets that share no signature have at least ``left_out + 1`` differences in every part.
        Dropping signatures weakens this lower bound by ``costs_of_ignoring``. As long as the total
        cost is within the slack, a similar set still shares one of the remaining signatures.
        """
        bands = np.searchsorted(self._band_limits, sizes) + upper
        return (
            (self.left_out + 1) * self._n_parts(bands)
            - self._differences(sizes, bands)
            - 1
        )

    @property
    def costs_of_ignoring(self) -> list[int]:
        """Decrease in the distance lower bound for each successive signature dropped from one part."""
        n, k = self.subparts, self.left_out
        # Number of a part's signatures that still match when d subparts differ.
        n_shared = [math.comb(n - d, k - d) for d in range(k + 1)]
        return [
            n_shared.count(n_dropped + 1) for n_dropped in range(len(self._choices))
        ]

    @cached_property
    def _choices(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.subparts), self.subparts - self.left_out))

    @cached_property
    def _band_limits(self) -> np.ndarray:
        """Maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        limits = [0]
        while limits[-1] < 2**32:
            limits.append(math.floor((limits[-1] + 1) / self.threshold))
        return np.array([*limits, limits[-1]])

    def _largest_partners(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return each set's maximum Hamming distance to a similar set in or below the given band."""
        max_match_sizes = np.minimum(
            self._band_limits[bands], self._largest_partners(sizes)
        )
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (sizes + max_match_sizes) * ratio.numerator // ratio.denominator

    def _n_parts(self, bands: np.ndarray) -> np.ndarray:
        min_parts = (self._differences(self._band_limits[bands], bands) + 1) / (
            self.left_out + 1
        )
        return np.ceil(min_parts * (1 + self.spare)).astype(np.int64)

    def _signatures(self, sets: ShingleSets, upper: int) -> Signatures:
        sizes = np.diff(sets.offsets)
        bands = np.searchsorted(self._band_limits, sizes) + upper
        n_parts = self._n_parts(bands)
        subpart_offsets = lengths_to_offsets(n_parts * self.subparts)
        n_subparts = np.repeat(np.diff(subpart_offsets), sizes).view(np.uint64)
        subpart_ids = ((sets.hashes >> 32) * n_subparts >> 32).view(np.int64)
        # Represent each subpart by the sum of its hashes, so that subparts can be combined by addition.
        subpart_sums = np.zeros(subpart_offsets[-1], np.uint64)
        np.add.at(
            subpart_sums,
            np.repeat(subpart_offsets[:-1], sizes) + subpart_ids,
            sets.hashes,
        )

        overlaps_band = self._largest_partners(sizes) > self._band_limits[bands - 1]
        can_match = overlaps_band & (self._differences(sizes, bands) > 0)
        active_idx = np.flatnonzero(np.repeat(can_match, n_parts))
        set_ids = offsets_to_segment_ids(lengths_to_offsets(n_parts))[active_idx]
        part_ids = concat_ranges(0, n_parts)[active_idx]
        subpart_sums = subpart_sums.reshape(-1, self.subparts)[active_idx].T
        part_seeds = combine_hashes(mix64(bands)[set_ids], part_ids)
        hashes = [
            combine_hashes(
                part_seeds + np.uint64(i),
                sum(subpart_sums[subpart] for subpart in combination),
            )
            for i, combination in enumerate(self._choices)
        ]
        n = len(hashes)
        upper_flags = np.full(n * len(active_idx), upper)
        return Signatures(
            np.tile(set_ids, n),
            np.concatenate(hashes),
            np.tile(part_ids, n),
            upper_flags,
        )
