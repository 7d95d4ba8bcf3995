"""Distributed connected components for graphs that may not fit on a single machine.

Alternates the large-star and small-star steps from Kiveris et al., "Connected components in
MapReduce and beyond" (2014), until each component is a star centered on its minimum node. Adjacency
lists are never collected: the minimum neighbor is computed by aggregation, and joins are salted to
distribute the edges of high-degree nodes across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.checkpoints import (
    materialize_with_stats,
    materialize_and_clean_shuffles,
)
from reelgrade.llm.frames import salted_lookup


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Roots have no output row. Self-loops, duplicate edges and edges with a null node are ignored.
    """
    src, dst = map(F.col, edges_df.columns)
    oriented_cols = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    edges_df = materialize_and_clean_shuffles(
        edges_df.where(src != dst).select(*oriented_cols).distinct()
    )
    while True:
        # Large-star: redirect each edge from its target to that target's minimum neighbor.
        min_neighbors_df = (
            edges_df.groupBy("node").agg(F.min("root")).toDF("root", "next")
        )
        with_next_df = salted_lookup(
            edges_df, min_neighbors_df, "root", spread_by=F.col("node")
        )
        by_edge = with_next_df.groupBy("node", F.coalesce("next", "root").alias("root"))
        edges_df = materialize_with_stats(
            by_edge.agg((F.count("next") > 0).alias("moved"))
        )
        is_converged = (F.count("*") == 1) & ~F.max("moved")
        nodes_df = edges_df.groupBy("node").agg(
            F.min("root").alias("smallest"), is_converged.alias("settled")
        )
        if nodes_df.where("NOT settled").isEmpty():
            return edges_df.drop("moved")
        # Small-star: reconnect each node's other smaller neighbors to its minimum neighbor.
        small_star_exprs = (
            "IF(root = smallest, node, root) AS node",
            "smallest AS root",
        )
        with_min_df = salted_lookup(
            edges_df, nodes_df.drop("settled"), "node", spread_by=F.col("root")
        )
        edges_df = materialize_and_clean_shuffles(
            with_min_df.selectExpr(*small_star_exprs)
        )
