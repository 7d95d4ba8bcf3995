"""Partition and sort training examples deterministically for reproducible training."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrade.models.encoder import Encoder
from reelgrade.sources.storage import materialize

ROWS_PER_TASK_SETTING = "spark.reelgrade.training.rowsPerTask"
# Each task sends full statistics on every training pass, so much smaller tasks are inefficient.
_ROWS_PER_TASK = 25_000
_MIN_TASKS = 4
_PARTITIONS_PER_LINEAR_TASK = 8
_MAX_COLOCATED_DUPLICATES = 1_000


@dataclass(frozen=True)
class Examples:
    """A materialized training set of ``label`` and ``features``, with row counts per class."""

    rows: DataFrame
    class_sizes: tuple[int, ...]

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes)

    @classmethod
    def arrange(
        cls,
        df: DataFrame,
        encoder: Encoder,
        n_classes: int,
        rows_per_task: int | None = None,
    ) -> "Examples":
        """Partition, sort and encode rows with a class index ``label`` and the encoder's columns.

        Training uses one task per ``rows_per_task`` rows, read from ``ROWS_PER_TASK_SETTING`` by
        default. Bootstrap samples and floating-point sums depend on partitioning and row order, so
        both are derived from the row values alone, regardless of input layout or cluster size.
        Duplicate rows are counted and then distributed in batches to avoid partition skew.
        Vectors are built only after the shuffle.
        """
        setting = df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK))
        counts = dict(df.groupBy("label").count().collect())
        n_tasks = max(
            math.ceil(sum(counts.values()) / (rows_per_task or int(setting))),
            _MIN_TASKS,
        )
        key_cols = ("label", *encoder.columns)
        batch_size = _MAX_COLOCATED_DUPLICATES
        batches_df = (
            df.groupBy(*key_cols)
            .agg(F.expr("count(*) AS _copies"))
            .selectExpr(
                "*", f"explode(sequence(0, _copies - 1, {batch_size})) AS _first_copy"
            )
        )

        def repartition_and_expand(matched_df: DataFrame) -> DataFrame:
            partition_key = F.xxhash64(*key_cols, "_first_copy")
            return (
                matched_df.repartition(n_tasks, partition_key)
                .sortWithinPartitions(partition_key, *key_cols)
                .selectExpr(
                    "*",
                    f"explode(sequence(1, least({batch_size}, _copies - _first_copy)))",
                )
            )

        vectors_df = encoder.vectors(
            batches_df, keep=["label"], rearrange=repartition_and_expand
        )
        sparse_df = _sparsify_features(vectors_df, encoder.n_slots)
        train_df = materialize(
            sparse_df.select(_label_with_metadata("label", n_classes), "features")
        )
        return cls(train_df, tuple(counts.get(i, 0) for i in range(n_classes)))

    def one_against_rest(self, class_index: int) -> DataFrame:
        """Return the rows with a binary label: 1 for the given class and 0 otherwise.

        One iteration of a linear model takes less time per partition than launching a task, so
        partitions are coalesced when there are many.
        """
        n_partitions = self.rows.rdd.getNumPartitions()
        per_task = min(max(n_partitions // _MIN_TASKS, 1), _PARTITIONS_PER_LINEAR_TASK)
        df = (
            self.rows.coalesce(math.ceil(n_partitions / per_task))
            if per_task > 1
            else self.rows
        )
        return df.select(_label_with_metadata(f"label = {class_index}", 2), "features")


def _sparsify_features(df: DataFrame, n_slots: int) -> DataFrame:
    """Make ``features`` sparse where that is smaller, as each fit revalidates all stored values."""
    metadata = {"ml_attr": {"num_attrs": n_slots}}
    assembler = VectorAssembler(inputCols=["features"], outputCol="_compact")
    sparse_df = assembler.transform(df.withMetadata("features", metadata))
    return sparse_df.select(
        "label", F.col("_compact").alias("features", metadata=metadata)
    )


def _label_with_metadata(label_expr: str, n_classes: int) -> Column:
    """Build ``label`` with class metadata, which saves Spark ML a scan and keeps empty classes."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return F.expr(f"double({label_expr})").alias("label", metadata=metadata)
