"""Use PartEnum signatures to build candidate neighbourhoods that cover every similar pair of sets.

Pairs are never enumerated here. Signatures are counted across the corpus, and each shared signature
is assigned an anchor: the minimum id hash among the sets that contain it. Each set prunes as many
of its most frequent signatures as its slack allows, then joins the neighbourhood of every remaining
anchor. Two similar sets always share the anchor of their rarest common signature, which neither can
prune. Near-duplicates share hundreds of signatures but only a few anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgrade.llm import blocks
from reelgrade.llm.arrays import mix64, run_offsets
from reelgrade.llm.batches import map_text_batches
from reelgrade.llm.part_enum import PartEnum, shingle_sets

SIGNATURES_PER_SHARD = 1_000_000
# Signatures are identified by their shard and these bits. A hash collision only adds candidates.
_KEPT_BITS = 2**40 - 1
_SHARED = "doc_id long, upper int, part int, slack int, bucket long, n_holders long, anchor long"


def find_candidate_neighbourhoods(
    texts: DataFrame, width: int, scheme: PartEnum, n_shingles: int
) -> DataFrame:
    """Return ``(doc_id, anchor)`` rows for texts with unique ids and ``n_shingles`` total shingles."""
    n_signatures = int(n_shingles * scheme.signatures_per_shingle)
    bits = blocks.shard_bits(n_signatures, SIGNATURES_PER_SHARD)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_signature_blocks(batch, width, scheme, bits) for batch in batches)

    def count_signatures(_: int, records: np.ndarray) -> pa.RecordBatch:
        return _shared_signatures(records, scheme)

    signatures_df = map_text_batches(texts, blocks.BLOCK_SCHEMA, compute_signatures)
    shared_df = blocks.reduce_shards(signatures_df, _SHARED, count_signatures)
    # Propagate each signature's count and anchor from its batch leader to the followers.
    bucket_window = Window.partitionBy("bucket")
    filled_df = shared_df.withColumns(
        {c: F.max(c).over(bucket_window) for c in ("n_holders", "anchor")}
    )

    frequency_order = F.desc("n_holders"), F.desc("anchor")
    part_window = Window.partitionBy("doc_id", "upper", "part").orderBy(
        *frequency_order
    )
    set_window = Window.partitionBy("doc_id", "upper").orderBy(
        *frequency_order, "part", "nth"
    )
    ranked_df = filled_df.repartition("doc_id").withColumn(
        "nth", F.row_number().over(part_window)
    )
    pruning_cost = F.lit(scheme.costs_of_ignoring)[F.col("nth") - 1]
    cumulative_cost = F.sum(pruning_cost).over(
        set_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    required_df = ranked_df.withColumn("spent", cumulative_cost).where("spent > slack")
    return required_df.select("doc_id", "anchor").distinct()


def _signature_blocks(batch: pa.RecordBatch, width: int, scheme: PartEnum, bits: int):
    """Pre-aggregate a batch's signatures so that each is sent to its shard only once.

    Among the sets containing a signature, the one with the lowest id hash is the leader and carries
    the count. The rest are followers with a count of 0, spread over all shards so that a hot
    signature does not cause skew.
    """
    ids = batch["doc_id"].to_numpy()
    sets = shingle_sets(batch["text"], width)
    signatures = scheme.signatures(sets)
    hash_order = np.argsort(signatures.hashes)
    hashes = signatures.hashes[hash_order]
    set_indices = signatures.sets[hash_order]
    part_codes = (2 * signatures.parts + signatures.upper)[hash_order]
    del signatures, hash_order

    group_offsets = run_offsets(hashes)
    id_hashes = mix64(ids)[set_indices]
    counts = np.repeat(np.diff(group_offsets), np.diff(group_offsets))
    leader_hashes = np.repeat(
        np.minimum.reduceat(id_hashes, group_offsets[:-1]), np.diff(group_offsets)
    )
    follower_rows = np.flatnonzero(id_hashes != leader_hashes)
    counts[follower_rows] = 0
    leader_hashes[counts > 0] = 0
    shard_ids = blocks.hashes_to_shards(hashes, bits)
    shard_ids[follower_rows] = blocks.hashes_to_shards(
        mix64(hashes[follower_rows] + id_hashes[follower_rows]), bits
    )

    order = np.argsort(shard_ids * len(ids) + set_indices)
    set_indices = set_indices[order]
    sizes = np.diff(sets.offsets)
    columns = (
        ids[set_indices],
        sizes[set_indices],
        part_codes[order],
        hashes[order] & _KEPT_BITS,
    )
    return blocks.pack_blocks(
        shard_ids[order], [*columns, counts[order], leader_hashes[order]]
    )


def _shared_signatures(records: np.ndarray, scheme: PartEnum) -> pa.RecordBatch:
    """Return a shard's leader rows for signatures shared by multiple sets, passing followers through."""
    ids, sizes, part_codes, signatures, counts, leader_hashes = records
    leader_rows = np.flatnonzero(counts)
    leader_rows = leader_rows[np.argsort(signatures[leader_rows])]
    group_offsets = run_offsets(signatures[leader_rows])
    leader_hashes[leader_rows] = mix64(ids[leader_rows]).view(np.int64)
    anchors = np.zeros(len(ids), np.uint64)
    min_hashes = np.minimum.reduceat(
        leader_hashes[leader_rows].view(np.uint64), group_offsets[:-1]
    )
    anchors[leader_rows] = np.repeat(min_hashes, np.diff(group_offsets))
    counts[leader_rows] = np.repeat(
        np.add.reduceat(counts[leader_rows], group_offsets[:-1]), np.diff(group_offsets)
    )

    output_rows = np.flatnonzero(counts != 1)
    ids, sizes, part_codes, signatures, counts, leader_hashes = records[:, output_rows]
    return pa.record_batch(
        {
            "doc_id": ids,
            "upper": (part_codes & 1).astype(np.int32),
            "part": (part_codes >> 1).astype(np.int32),
            "slack": scheme.slack(sizes, part_codes & 1).astype(np.int32),
            "bucket": leader_hashes ^ mix64(signatures).view(np.int64),
            "n_holders": counts,
            "anchor": pa.array(anchors[output_rows].view(np.int64), mask=counts == 0),
        }
    )
