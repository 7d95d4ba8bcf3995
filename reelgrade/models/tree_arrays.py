"""Convert a fitted random forest to NumPy arrays to score many row variants within a task."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from reelgrade.sources.storage import make_scratch_path, hadoop_path


def make_probability_scorer(
    spark: SparkSession, forest: RandomForestClassificationModel, class_index: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that predicts a class's probability for each column vector of a matrix.

    The function depends only on NumPy, so executors can run it without this library.
    """
    nodes = _read_nodes(spark, forest, class_index)
    indices = np.arange(len(nodes["id"]))
    offsets = indices - nodes["id"]
    # Leaves point to themselves, so every traversal can run for the same number of steps.
    branches = (
        np.where(nodes[s] < 0, indices, offsets + nodes[s]) for s in ("left", "right")
    )
    children = np.column_stack(list(branches)).ravel()
    slots = nodes["slot"]
    thresholds = nodes["threshold"]
    node_probs = nodes["share"]
    roots = np.unique(offsets)
    max_depth = forest.getMaxDepth()

    def predict_proba(vectors: np.ndarray) -> np.ndarray:
        flat_values = vectors.ravel()
        columns = np.arange(vectors.shape[1])
        feature_offsets = slots * len(columns)
        votes = np.zeros(len(columns))
        for root in roots:
            node_idx = np.full(len(columns), root)
            for _ in range(max_depth):
                goes_right = (
                    flat_values[feature_offsets[node_idx] + columns]
                    > thresholds[node_idx]
                )
                node_idx = children[2 * node_idx + goes_right]
            votes += node_probs[node_idx]
        return votes / len(roots)

    return predict_proba


def _read_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel, class_index: int
) -> dict[str, np.ndarray]:
    """Return node arrays sorted by tree and node ID. PySpark exposes them only in a saved model."""
    scratch_dir = make_scratch_path(spark, "forest")
    try:
        forest.save(scratch_dir)
        nodes_df = spark.read.parquet(f"{scratch_dir}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            "leftChild AS `left`",
            "rightChild AS `right`",
            "bigint(greatest(split.featureIndex, 0)) AS slot",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            f"""coalesce(try_divide(
                impurityStats[{class_index}], aggregate(impurityStats, 0D, (total, n) -> total + n)
            ), 0D) AS share""",
        ).toArrow()
    finally:
        file_system, path = hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    return {name: nodes[name].to_numpy() for name in nodes.column_names}
