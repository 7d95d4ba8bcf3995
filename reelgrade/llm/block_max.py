"""Exact nearest neighbour search by dot product over sparse, non-negative vectors.

The inverted index splits the examples into blocks and stores each term's maximum weight per block,
which gives an upper bound on a query's score in each block. Blocks are scored in descending order
of that bound, stopping once all remaining bounds are below the k-th best score (Ding and Suel,
"Faster top-k document retrieval using block-max indexes", 2011).
"""

from typing import NamedTuple

import numpy as np

from reelgrade.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from reelgrade.llm.batches import slices_by_weight

# Number of (query term, block) pairs processed per batch.
_WORKING_SET_SIZE = 200_000
_BLOCKS_PER_STEP = 4


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i+1]`` in ``terms`` and ``weights``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            np.append(0, lengths.cumsum()), self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """A block-max inverted index of examples. A run holds the postings of one term in one block."""

    def __init__(self, examples: SparseRows, n_terms: int, block_size: int = 64):
        self._block_size = block_size
        self._n_examples = len(examples.offsets) - 1
        self._n_blocks = -(-self._n_examples // block_size)
        by_term = np.argsort(examples.terms, kind="stable")
        terms = examples.terms[by_term]
        blocks, slots = np.divmod(
            offsets_to_segment_ids(examples.offsets)[by_term], block_size
        )
        self._slots = slots.astype(np.int32)
        self._weights = examples.weights[by_term]
        self._run_offsets = run_offsets(terms * self._n_blocks + blocks)
        run_starts = self._run_offsets[:-1]
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_offsets = np.searchsorted(terms[run_starts], np.arange(n_terms + 1))

    def examples(self) -> SparseRows:
        """Reconstruct the indexed vectors, each with its terms in ascending order."""
        runs = offsets_to_segment_ids(self._run_offsets)
        rows = self._run_blocks[runs] * self._block_size + self._slots
        by_row = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[by_row], np.arange(self._n_examples + 1))
        return SparseRows(
            offsets,
            offsets_to_segment_ids(self._term_offsets)[runs[by_row]],
            self._weights[by_row],
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` example indices and scores per query, breaking ties by lowest index.

        Only examples sharing a term with the query match. Results are padded with index -1, score 0.
        """
        n_queries = len(queries.offsets) - 1
        examples = np.full((n_queries, k), -1)
        scores = np.zeros((n_queries, k))
        n_runs = segment_sums(
            np.diff(self._term_offsets)[queries.terms], queries.offsets
        )
        matched_queries = np.flatnonzero(n_runs)
        costs = (
            n_runs[matched_queries]
            + self._n_blocks
            + _BLOCKS_PER_STEP * self._block_size
        )
        for chunk in slices_by_weight(costs, _WORKING_SET_SIZE):
            rows = matched_queries[chunk]
            examples[rows], scores[rows] = self._search(queries.take(rows), k)
        return examples, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        n_queries = len(queries.offsets) - 1
        n_runs = np.diff(self._term_offsets)[queries.terms]
        runs = concat_ranges(self._term_offsets[queries.terms], n_runs)
        # A cell is a flat index into the (query, block) matrix.
        cells = (
            np.repeat(offsets_to_segment_ids(queries.offsets) * self._n_blocks, n_runs)
            + self._run_blocks[runs]
        )
        by_cell = np.argsort(cells, kind="stable")
        cells, runs = cells[by_cell], runs[by_cell]
        query_weights = np.repeat(queries.weights, n_runs)[by_cell]
        n_cells = n_queries * self._n_blocks
        cell_offsets = np.searchsorted(cells, np.arange(n_cells + 1))
        upper_bounds = np.bincount(
            cells, query_weights * self._run_maxima[runs], n_cells
        )
        block_order = np.argsort(-upper_bounds.reshape(n_queries, -1), axis=1)

        examples = np.full((n_queries, k), -1)
        scores = np.zeros((n_queries, k))
        active = np.arange(n_queries)
        for step in range(0, self._n_blocks, _BLOCKS_PER_STEP):
            blocks = block_order[active, step : step + _BLOCKS_PER_STEP]
            step_cells = active[:, None] * self._n_blocks + blocks
            is_candidate = (upper_bounds[step_cells] > 0) & (
                upper_bounds[step_cells] >= scores[active, -1:]
            )
            active = active[is_candidate[:, 0]]
            step_cells = step_cells[is_candidate]
            if len(active) == 0:
                break
            run_counts = cell_offsets[step_cells + 1] - cell_offsets[step_cells]
            run_indices = concat_ranges(cell_offsets[step_cells], run_counts)
            exact_scores = self._score_blocks(
                run_counts, runs[run_indices], query_weights[run_indices]
            )
            rows, blocks = np.divmod(step_cells, self._n_blocks)
            hits, slots = np.nonzero(
                (exact_scores > 0) & (exact_scores >= scores[rows, -1:])
            )
            candidates = (
                rows[hits],
                blocks[hits] * self._block_size + slots,
                exact_scores[hits, slots],
            )
            _merge_top_k(examples, scores, *candidates)
        return examples, scores

    def _score_blocks(
        self, run_counts: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of every slot in each cell from its runs and query weights."""
        lengths = self._run_offsets[runs + 1] - self._run_offsets[runs]
        postings = concat_ranges(self._run_offsets[runs], lengths)
        block_starts = np.repeat(
            np.arange(len(run_counts)) * self._block_size, run_counts
        )
        indices = np.repeat(block_starts, lengths) + self._slots[postings]
        products = np.repeat(query_weights, lengths) * self._weights[postings]
        return np.bincount(
            indices, products, len(run_counts) * self._block_size
        ).reshape(len(run_counts), -1)


def _merge_top_k(examples, scores, rows, new_examples, new_scores) -> None:
    """Merge new candidates into the current top-k results of the given rows, in place."""
    updated_rows = np.unique(rows)
    k = examples.shape[1]
    rows = np.append(rows, np.repeat(updated_rows, k))
    candidates = np.append(new_examples, examples[updated_rows])
    candidate_scores = np.append(new_scores, scores[updated_rows])
    order = np.lexsort((candidates, -candidate_scores, rows))
    top_k = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    examples[updated_rows], scores[updated_rows] = (
        candidates[top_k],
        candidate_scores[top_k],
    )
