"""Compute exact Jaccard similarities within tiles: bounded groups of sets from one neighbourhood."""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets
from reelgrade.llm.batches import map_text_batches
from reelgrade.llm.frames import broadcast_if_small
from reelgrade.llm.part_enum import shingle_sets
from reelgrade.sources.storage import materialize, shuffle_partitions

TILE_COLUMNS = ("anchor", "first_block", "second_block")
_MATRIX_CELLS = 2**22
_TILES_PER_OUTPUT_BATCH = 8

# Takes a tile's ids in ascending order, their pairwise intersection sizes and a similarity mask.
TileSummarizer = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def compare_in_tiles(
    texts: DataFrame,
    tile_assignments: DataFrame,
    width: int,
    threshold: Fraction,
    summarize: TileSummarizer,
    output_columns: list[str],
) -> DataFrame:
    """Group texts by tile and summarize each. Assignments map ``doc_id`` to ``TILE_COLUMNS``."""

    def compare_tile(members: Iterator[tuple]) -> tuple[np.ndarray, ...]:
        _, ids, sets = zip(*members)
        intersection_sizes = _intersection_sizes(sets)
        union_sizes = (
            np.add.outer(intersection_sizes.diagonal(), intersection_sizes.diagonal())
            - intersection_sizes
        )
        is_similar = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        return summarize(np.array(ids), intersection_sizes, is_similar)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(_members(batches, width), key=itemgetter(0))
        for summaries in batched(
            (compare_tile(members) for _, members in tiles), _TILES_PER_OUTPUT_BATCH
        ):
            yield pa.record_batch(
                [np.concatenate(chunks) for chunks in zip(*summaries)],
                names=output_columns,
            )

    n_partitions = shuffle_partitions(texts.sparkSession)
    assigned_df = texts.join(
        broadcast_if_small(materialize(tile_assignments)), "doc_id"
    )
    sorted_df = assigned_df.repartition(
        n_partitions, *TILE_COLUMNS
    ).sortWithinPartitions(*TILE_COLUMNS, F.col("doc_id"))
    return map_text_batches(
        sorted_df,
        ", ".join(f"{name} long" for name in output_columns),
        process_partition,
    )


def all_links(
    ids: np.ndarray, common: np.ndarray, similar: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the smaller id, larger id, intersection size and union size of each similar pair."""
    a, b = np.nonzero(np.triu(similar, 1))
    return ids[a], ids[b], common[a, b], common[a, a] + common[b, b] - common[a, b]


def spanning_links(
    ids: np.ndarray, _: np.ndarray, similar: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return at most one edge per set, to the smallest id in its connected component in the tile."""
    roots = similar.argmax(axis=1)
    while True:
        min_roots = np.where(similar, roots, len(ids)).min(axis=1)
        if np.array_equal(min_roots, roots):
            non_roots = np.flatnonzero(roots != np.arange(len(ids)))
            return ids[non_roots], ids[roots[non_roots]]
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]


def _members(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        hashes, offsets = shingle_sets(batch["text"], width)
        tile_keys = zip(*(batch[name].to_pylist() for name in TILE_COLUMNS))
        yield from zip(
            tile_keys, batch["doc_id"].to_pylist(), np.split(hashes, offsets[1:-1])
        )


def _intersection_sizes(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Compute pairwise intersection sizes as ``M.T @ M``, with M the shared-shingle incidence matrix."""
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    hash_order = np.argsort(hashes)
    counts = np.diff(run_offsets(hashes[hash_order]))
    set_indices = offsets_to_segment_ids(lengths_to_offsets(sizes))[
        hash_order[np.repeat(counts > 1, counts)]
    ]
    shingle_offsets = lengths_to_offsets(counts[counts > 1])
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(shingle_offsets) - 1, chunk_size):
        offsets = shingle_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(offsets) - 1, len(sets)), np.float32)
        incidence[
            offsets_to_segment_ids(offsets), set_indices[offsets[0] : offsets[-1]]
        ] = 1
        intersection_sizes += (incidence.T @ incidence).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes
