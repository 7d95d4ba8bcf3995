"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class, represented by its smallest id.
PartEnum signatures group the representatives into candidate neighbourhoods, each compared exactly
in tiles of bounded size. No similar pair is missed, and nothing is capped or sampled.

Text is split into words on ASCII whitespace, with A-Z lowercased, and is never truncated. A text
shorter than the shingle width is a single shingle. Null texts and texts without words have no
shingles and never match; rows with a null id never match either. Rows with the same id are
deduplicated, keeping the text that sorts last. Ids must be integers. Empty input produces no rows.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.arrays import mix64, segment_sums, build_struct_array
from reelgrade.llm.batches import with_computed_columns
from reelgrade.llm.checkpoints import materialize_and_clean_shuffles
from reelgrade.llm.columns import to_valid_utf8
from reelgrade.llm.components import connected_components
from reelgrade.llm.frames import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    salted_lookup,
)
from reelgrade.llm.jaccard_candidates import find_candidate_neighbourhoods
from reelgrade.llm.jaccard_tiles import (
    TileSummarizer,
    all_links,
    compare_in_tiles,
    spanning_links,
)
from reelgrade.llm.part_enum import PartEnum, shingle_sets
from reelgrade.sources.storage import materialize

# Approximate shingles per block; a tile is two blocks. Each set is weighted at least 1/500 of this.
BLOCK_SHINGLES = 400_000
_SETS_PER_BLOCK = 500


class JaccardJoin:
    """Find documents whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    The constructor computes the classes and neighbourhoods; the methods return views of the result.
    """

    def __init__(
        self, docs: DataFrame, width: int = 5, threshold: float | PartEnum = 0.8
    ):
        if width < 1:
            raise ValueError("a shingle needs at least one word")
        if not isinstance(threshold, PartEnum):
            threshold = PartEnum(Fraction(threshold).limit_denominator(10**6))
        self._width, self._scheme = width, threshold
        self._docs = deduplicate_by_doc_id(docs)
        self._texts = self._docs.select(F.col("doc_id").cast("long"), "text")
        self._members = materialize(self._classes())
        self._neighbours = materialize(self._neighbourhoods())

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``class_id``, the smallest id in its class."""
        return self._members

    def links(self) -> DataFrame:
        """Return every similar pair of classes with its intersection and union sizes.

        A group of n near-duplicates can have n^2 / 2 pairs; ``components`` avoids enumerating them.
        """
        all_tiles_df = _unsettled_block_tiles(
            self._neighbours.withColumn("settled", F.lit(False))
        )
        names = ["class_id", "other_class_id", "n_common", "n_either"]
        return self._compare(all_tiles_df, all_links, names).distinct()

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in each connected component.

        Comparing adjacent blocks connects most of a large near-duplicate group at linear cost. Only
        sets outside a neighbourhood's largest component are then compared against all its blocks.
        """
        edges_df = self._compare(
            _adjacent_block_tiles(self._neighbours), spanning_links, ["node", "root"]
        )
        roots_df = connected_components(edges_df)
        large_neighbourhoods_df = self._neighbours.where(_n_blocks("total_weight") > 2)
        if not large_neighbourhoods_df.isEmpty():
            tiles_df = _unsettled_block_tiles(
                _mark_settled(large_neighbourhoods_df, roots_df)
            )
            edges_df = self._compare(tiles_df, spanning_links, ["node", "root"])
            roots_df = connected_components(roots_df.union(edges_df))
        roots_df = roots_df.toDF("class_id", "root")
        labelled_df = salted_lookup(
            self._members, roots_df, "class_id", spread_by=F.col("doc_id")
        )
        component_id = F.coalesce("root", "class_id").alias("component_id")
        return labelled_df.select("doc_id", "n_shingles", component_id, "class_id")

    def survivors(self) -> DataFrame:
        """Return the document with the smallest id in each component, preserving the input columns."""
        duplicate_ids_df = (
            self.components().where("doc_id != component_id").select("doc_id")
        )
        deduplicated_df = self._docs.join(
            broadcast_if_small(materialize(duplicate_ids_df)), "doc_id", "left_anti"
        )
        return self._docs.limit(0).unionByName(deduplicated_df)

    def _classes(self) -> DataFrame:
        width = self._width

        def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
            hashes, offsets = shingle_sets(texts, width)
            high, low = (
                segment_sums(h, offsets).view(np.int64) for h in (hashes, mix64(hashes))
            )
            return build_struct_array(
                n_shingles=np.diff(offsets),
                fingerprint=build_struct_array(high=high, low=low),
            )

        schema = "n_shingles long, fingerprint struct<high: long, low: long>"
        fingerprints_df = with_computed_columns(
            self._texts, to_valid_utf8("text"), schema, compute_fingerprints
        )
        fingerprints_df = materialize(fingerprints_df.drop("text"))
        by_fingerprint = fingerprints_df.where(
            "n_shingles > 0 AND doc_id IS NOT NULL"
        ).groupBy("fingerprint")
        class_stats_df = by_fingerprint.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n_copies")
        )
        duplicates_df = class_stats_df.where("n_copies > 1").drop("n_copies")
        classes_df = salted_lookup(
            fingerprints_df, duplicates_df, "fingerprint", spread_by=F.col("doc_id")
        )
        class_id_expr = "IF(doc_id IS NULL, NULL, coalesce(first, doc_id)) AS class_id"
        return classes_df.selectExpr("doc_id", "n_shingles", class_id_expr)

    def _neighbourhoods(self) -> DataFrame:
        """Return ``doc_id``, ``anchor``, the set's ``weight`` and the anchor's ``total_weight``."""
        duplicate_ids_df = self._members.where("NOT doc_id <=> class_id").select(
            "doc_id"
        )
        valid_df = self._texts.where("doc_id IS NOT NULL")
        texts_df = valid_df.join(
            broadcast_if_small(duplicate_ids_df), "doc_id", "left_anti"
        )
        representatives_df = self._members.where("doc_id = class_id")
        n_shingles = representatives_df.agg(F.sum("n_shingles")).first()[0] or 0
        weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // _SETS_PER_BLOCK))
        weight = F.least(weight, F.lit(BLOCK_SHINGLES)).alias("weight")
        candidates_df = find_candidate_neighbourhoods(
            texts_df, self._width, self._scheme, n_shingles
        )
        weighted_df = candidates_df.join(
            representatives_df.select("doc_id", weight), "doc_id"
        )
        weighted_df = materialize_and_clean_shuffles(weighted_df)
        totals_df = weighted_df.groupBy("anchor").agg(
            F.sum("weight").alias("total_weight")
        )
        return _join_on_anchor(weighted_df, totals_df).where("total_weight > weight")

    def _compare(
        self, tile_assignments: DataFrame, summarize: TileSummarizer, names: list[str]
    ) -> DataFrame:
        threshold = self._scheme.threshold
        return compare_in_tiles(
            self._texts, tile_assignments, self._width, threshold, summarize, names
        )


def _join_on_anchor(members: DataFrame, anchor_stats: DataFrame) -> DataFrame:
    """Join per-anchor stats onto members, salted because an anchor may cover much of the corpus."""
    return salted_lookup(members, anchor_stats, "anchor", spread_by=F.col("doc_id"))


def _n_blocks(weight: str) -> Column:
    return F.ceil(F.col(weight) / BLOCK_SHINGLES)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "anchor"), n_blocks)


def _assign_tiles(
    members: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Return one row for each tile that pairs a member's block with one of its partner blocks."""
    pairs_df = members.select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    is_single_block = _n_blocks("total_weight") == 1
    return pairs_df.where(
        is_single_block | (F.col("block") != F.col("partner"))
    ).selectExpr(
        "doc_id",
        "anchor",
        "least(block, partner) AS first_block",
        "greatest(block, partner) AS second_block",
    )


def _adjacent_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with the next, which covers all pairs in neighbourhoods of up to two blocks."""
    n_blocks = _n_blocks("total_weight")
    block = _assign_block(n_blocks)
    adjacent_blocks = F.sequence(
        F.greatest(block - 1, F.lit(0)), F.least(block + 1, n_blocks - 1)
    )
    return _assign_tiles(members, block, adjacent_blocks)


def _mark_settled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``settled`` flag for sets that belong to their neighbourhood's largest component."""
    labelled_df = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labelled_df = materialize(
        labelled_df.withColumn("root", F.coalesce("root", "doc_id"))
    )
    sizes_by_anchor = labelled_df.groupBy("anchor", "root").count().groupBy("anchor")
    largest_components_df = sizes_by_anchor.agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    return materialize(
        _join_on_anchor(labelled_df, largest_components_df).selectExpr(
            "*", "root = main AS settled"
        )
    )


def _unsettled_block_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles for every pair of blocks, except where both contain only ``settled`` sets."""
    unsettled_weight = F.sum(F.when(~F.col("settled"), F.col("weight"))).alias(
        "open_weight"
    )
    unsettled_df = members.groupBy("anchor").agg(unsettled_weight)
    members = _join_on_anchor(members, unsettled_df).where("open_weight > 0")
    members = members.selectExpr("*", "total_weight - open_weight AS settled_weight")
    n_unsettled = _n_blocks("open_weight")
    n_settled = _n_blocks("settled_weight")
    is_settled = F.col("settled")
    block = F.when(is_settled, n_unsettled + _assign_block(n_settled)).otherwise(
        _assign_block(n_unsettled)
    )
    n_partners = F.when(is_settled, n_unsettled).otherwise(n_unsettled + n_settled)
    return _assign_tiles(members, block, F.sequence(F.lit(0), n_partners - 1))
