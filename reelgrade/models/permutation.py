"""Permutation feature importance and partial dependence."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.functions.literals import literal_list
from reelgrade.models.classifiers import ForestModel
from reelgrade.models.experiment import Predictor
from reelgrade.models.tree_arrays import make_probability_scorer
from reelgrade.operators.metrics import accuracy
from reelgrade.operators.rows import alias_expressions
from reelgrade.operators.sampling import shuffle

_VARIANTS_PER_TASK = 2_000_000
# Sized so a block's vectors fit in the CPU cache and its fixed-point probabilities sum below 2**63.
_ROWS_PER_BLOCK = 2**11
_FIXED_POINT_SCALE = 2**51


def accuracy_drops(
    predictor: Predictor, df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Return each column's permutation importance: the drop in accuracy when it is permuted.

    Rows are randomly ordered once, and each takes its replacement values from the row offset by
    half the row count. One self-join on position covers all columns; one pass scores all variants.
    """
    label_col = predictor.target.column
    shuffled_df, n_rows = shuffle(df.select(label_col, *columns), "place")
    shifted_df = shuffled_df.selectExpr(
        f"(place + {n_rows // 2}) % {max(n_rows, 1)} AS place", "struct(*) AS lender"
    )
    permuted_exprs = {
        name: f"if(permuted = '{name}', lender.{name}, {name})" for name in columns
    }
    variants_df = (
        shuffled_df.join(shifted_df, "place")
        .selectExpr("*", f"explode(array(NULL, {literal_list(columns)})) AS permuted")
        .selectExpr("permuted", label_col, *alias_expressions(permuted_exprs))
    )
    predictions = predictor.predict(variants_df, keep=["permuted", label_col])
    accuracy_df = predictions.groupBy("permuted").agg(
        F.expr(accuracy(label_col, "predicted"))
    )
    scores = dict(accuracy_df.collect())
    baseline = scores.pop(None, None)
    return {name: baseline - score for name, score in scores.items()}


def partial_dependence(
    predictor: Predictor, df: DataFrame, grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the ``mean_probability`` of class 1 with each ``feature`` at each ``feature_value``.

    One pass scores all variants. Sums use fixed-point arithmetic, so they are order-independent.
    ``df`` may be counted before scoring, so it should be materialized.
    """
    is_forest = (
        isinstance(predictor.model, ForestModel) and predictor.model.forest is not None
    )
    if is_forest and grid.keys() <= predictor.encoder.spreads.keys():
        return _forest_partial_dependence(predictor, df, grid)
    grid_points = (
        f"('{name}', {value}L)" for name in grid for value in sorted({*grid[name]})
    )
    grid_expr = f"CAST(array({', '.join(grid_points)}) AS array<struct<name:string,value:bigint>>)"
    variants_df = df.selectExpr(
        *predictor.encoder.columns, f"inline({grid_expr}) AS (feature, feature_value)"
    ).withColumns({n: F.expr(f"if(feature = '{n}', feature_value, {n})") for n in grid})
    mean_expr = (
        "double(sum(CAST(scores[1] AS decimal(28, 18)))) / count(*) AS mean_probability"
    )
    key_cols = ["feature", "feature_value"]
    return (
        predictor.predict(variants_df, keep=key_cols)
        .groupBy(*key_cols)
        .agg(F.expr(mean_expr))
    )


def _forest_partial_dependence(
    predictor: Predictor, df: DataFrame, grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Encode each row once, score its variants in blocks and combine the per-partition sums."""
    spark = df.sparkSession
    encoder = predictor.encoder
    grid_points = [(name, value) for name in grid for value in sorted({*grid[name]})]
    variant_encoders = [encoder.variant(*point) for point in grid_points]
    predict_proba = make_probability_scorer(spark, predictor.model.forest, 1)

    def sum_probabilities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        fixed_point_sums = [0] * len(grid_points)
        for batch in batches:
            n_rows += len(batch)
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                block = batch["features"].slice(start, _ROWS_PER_BLOCK)
                unnormalized = (
                    block.flatten().to_numpy().reshape(len(block), -1).T.copy()
                )
                for index, encode in enumerate(variant_encoders):
                    rounded = np.rint(
                        predict_proba(encode(unnormalized)) * _FIXED_POINT_SCALE
                    )
                    fixed_point_sums[index] += int(rounded.astype(np.int64).sum())
        if n_rows:
            yield pa.record_batch(
                {
                    "feature": pa.array([name for name, _ in grid_points], pa.string()),
                    "feature_value": pa.array(
                        [value for _, value in grid_points], pa.int64()
                    ),
                    "units": pa.array(fixed_point_sums, pa.decimal128(38)),
                    "n_rows": pa.repeat(n_rows, len(grid_points)),
                }
            )

    n_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = 1 + df.count() * len(grid_points) // (n_cores * _VARIANTS_PER_TASK)
    repartitioned_df = df.select(*encoder.columns).repartition(tasks_per_core * n_cores)
    schema = "feature string, feature_value bigint, units decimal(38), n_rows bigint"
    partial_sums_df = encoder.plain_arrays(repartitioned_df).mapInArrow(
        sum_probabilities, schema
    )
    mean_expr = (
        f"double(sum(units)) / {_FIXED_POINT_SCALE}D / sum(n_rows) AS mean_probability"
    )
    return partial_sums_df.groupBy("feature", "feature_value").agg(F.expr(mean_expr))
