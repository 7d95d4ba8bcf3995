"""Vectorized byte-pair merges over batches of words."""

import numpy as np

from reelgrade.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Merge rules indexed by sorted pair key. ``merges`` has (left, right, merged) ids per rank."""

    def __init__(self, merges: np.ndarray):
        keys = _pair_keys(merges[:, 0], merges[:, 1])
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        # The trailing sentinel handles index -1, returned for pairs with no merge rule.
        self._ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)
        self._merged = merges[:, 2].astype(np.int32)
        self._reach = _reach(merges)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to non-empty words and return their tokens and new offsets.

        Each iteration merges every occurrence of each word's lowest-ranked pair. Words longer than
        the longest token also merge pairs that are too far from any lower-ranked pair to be
        affected by it, so the iteration count barely grows with word length. Only pairs adjacent
        to a merge are looked up again, and finished words are dropped from the working arrays.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, original_idx = symbols.astype(np.int32), np.arange(len(symbols))
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[offsets[1:] - 1] = True
        ranks = self._ranks_at(original_idx, symbols, is_word_end)
        while len(symbols):
            word_offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            tokens[original_idx[finished_idx]] = symbols[finished_idx]

            if np.diff(word_offsets).max() > self._reach:
                candidate_idx = _find_local_minima(ranks, word_offsets, self._reach)
            else:
                candidate_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            left_idx = _drop_overlapping_pairs(candidate_idx)
            symbols[left_idx] = self._merged[ranks[left_idx]]
            is_word_end[left_idx] = is_word_end[left_idx + 1]
            ranks[left_idx] = -1
            is_active[left_idx + 1] = False

            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            original_idx = original_idx[active_idx]
            ranks = ranks[active_idx]
            is_word_end = is_word_end[active_idx]
            merged_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([merged_idx - 1, merged_idx])
            ranks[stale_idx] = self._ranks_at(stale_idx, symbols, is_word_end)
        has_token = tokens >= 0
        return tokens[has_token], lengths_to_offsets(has_token)[offsets]

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_word_end: np.ndarray
    ):
        """Look up the merge rank of the pair starting at each position."""
        ranks = np.full(len(positions), _NO_MERGE, np.int32)
        inner_idx = np.flatnonzero(~is_word_end[positions])
        left_idx = positions[inner_idx]
        keys = _pair_keys(symbols[left_idx], symbols[left_idx + 1])
        ranks[inner_idx] = self._ranks[find_sorted(self._keys, keys)]
        return ranks


def _reach(merges: np.ndarray) -> int:
    """Return the maximum distance, in symbols, at which a merge can affect a later one.

    This is the longest token's length if every token is created before use, otherwise unbounded.
    """
    ranks = np.arange(len(merges))
    creation_ranks = np.full(merges.max(initial=0) + 1, -1)
    np.maximum.at(creation_ranks, merges[:, 2], ranks)
    if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
        return np.iinfo(np.int64).max
    lengths = [1] * len(creation_ranks)
    for left, right, merged in zip(*merges.T.tolist()):
        lengths[merged] = max(lengths[merged], lengths[left] + lengths[right])
    return max(lengths)


def _find_local_minima(
    ranks: np.ndarray, word_offsets: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the positions of pairs ranked lowest in their own and adjacent blocks of a word."""
    n_blocks = -(-np.diff(word_offsets) // block_size)
    block_idx = concat_ranges(0, n_blocks)
    block_starts = np.repeat(word_offsets[:-1], n_blocks) + block_idx * block_size
    block_mins = np.minimum.reduceat(ranks, block_starts)
    non_first_idx = np.flatnonzero(block_idx)
    window_mins = block_mins.copy()
    window_mins[non_first_idx] = np.minimum(
        window_mins[non_first_idx], block_mins[non_first_idx - 1]
    )
    window_mins[non_first_idx - 1] = np.minimum(
        window_mins[non_first_idx - 1], block_mins[non_first_idx]
    )
    min_ranks = np.repeat(window_mins, np.diff(block_starts, append=len(ranks)))
    positions = np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE))
    # A run such as ``aaaa`` merges left to right, so defer its tail until its start is eligible.
    run_bounds = run_offsets(positions - np.arange(len(positions)))
    run_starts = positions[run_bounds[:-1]]
    return positions[
        np.repeat(ranks[run_starts - 1] != ranks[run_starts], np.diff(run_bounds))
    ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. ``aaaa``), starting with the first."""
    run_bounds = run_offsets(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, np.diff(run_bounds)) & 1 == 0]
