"""Run the study end to end and report its metrics in a table keyed by section and item."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelgrade.models.experiment import Experiment, accuracy_by_model
from reelgrade.operators.concurrency import run_concurrently
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.operators.sampling import with_train_test_split
from reelgrade.plans.features import fit_assembler, fit_feature_matrix
from reelgrade.plans.grading import read_outcomes
from reelgrade.plans.importances import rank_factors_by_importance
from reelgrade.plans.studies import (
    GRADE,
    GRADE_FOREST,
    GRADE_LOGISTIC,
    build_grade_experiment,
    profit_model_areas,
)
from reelgrade.sources.storage import releases_checkpoints
from reelgrade.sources.tables import Locations

logger = logging.getLogger(__name__)

_N_SAMPLE_PREDICTIONS = 5


class StudyResult(NamedTuple):
    """Metrics from one run, plus five sample held-out predictions from its grade forest."""

    figures: DataFrame
    predictions: DataFrame


@releases_checkpoints
def profit_study(spark: SparkSession, locations: Locations) -> DataFrame:
    """Prepare the data once and report row counts, grade ranges, model scores and importances.

    Logs five held-out predictions with their labels; ``run_study`` returns them as a DataFrame.
    """
    study = run_study(spark, locations)
    for row in study.predictions.collect():
        logger.info("held-out movie %s: grade %s, predicted %s", *row)
    return study.figures


@releases_checkpoints
def feature_matrix_study(spark: SparkSession, locations: Locations) -> DataFrame:
    """Train the four models on the unmodified ``feature_matrix``; return scores and importances.

    That matrix scales every vector slot over the full dataset, which zeroes out most content
    rating and genre features. Compare with ``profit_study`` to measure the impact.
    """
    graded_df, encoder = fit_feature_matrix(read_outcomes(spark, locations))
    experiment = Experiment(with_train_test_split(graded_df, "movie_id"), encoder)
    fit_grade_models = partial(experiment.fit, GRADE, GRADE_FOREST, GRADE_LOGISTIC)
    grade_models, auc_sections = run_concurrently(
        spark, [fit_grade_models, partial(profit_model_areas, experiment)]
    )
    accuracies = accuracy_by_model(experiment.held_out(grade_models))
    sections = {
        "accuracy": {model.name: accuracies.get(model.name) for model in grade_models},
        **auc_sections,
    }
    metric_rows = [
        (section, *item)
        for section, items in sections.items()
        for item in items.items()
    ]
    slot_importances_df = create_local_dataframe(
        spark, grade_models[0].model.importances().items(), "slot int, share double"
    )
    features_df = (
        fit_assembler(graded_df).slots(spark).join(slot_importances_df, "slot", "left")
    )
    importances_df = features_df.selectExpr(
        "'importance'", "feature", "coalesce(share, 0D)"
    )
    schema = "section string, item string, value double"
    return create_local_dataframe(spark, metric_rows, schema).union(importances_df)


def run_study(spark: SparkSession, locations: Locations) -> StudyResult:
    """Return the ``profit_study`` metrics and five sample predictions from one training run."""
    experiment = build_grade_experiment(spark, locations)
    builders = (_build_exact_sections, _build_grade_sections, profit_model_areas)
    results = run_concurrently(
        spark, (partial(builder, experiment) for builder in builders)
    )
    exact_sections, (grade_sections, sample_rows), profit_sections = results
    metric_rows = [
        (
            (section, item, value, None)
            if section in exact_sections
            else (section, item, None, value)
        )
        for section, items in {
            **exact_sections,
            **grade_sections,
            **profit_sections,
        }.items()
        for item, value in items.items()
    ]
    schema = "section string, item string, exact_value bigint, learned_value double"
    predictions_df = create_local_dataframe(
        spark, sample_rows, "movie_id bigint, grade string, predicted_grade string"
    )
    return StudyResult(
        create_local_dataframe(spark, metric_rows, schema), predictions_df
    )


def _build_exact_sections(experiment: Experiment) -> dict[str, dict[str, int]]:
    agg_exprs = (
        "count(*) AS n",
        "sum(profitable) AS n_profitable",
        "min(profit)",
        "max(profit)",
    )
    grade_stats = sorted(
        experiment.rows.groupBy("grade").agg(*map(F.expr, agg_exprs)).collect()
    )
    return {
        "rows": {
            "prepared": sum(row.n for row in grade_stats),
            "profitable": sum(row.n_profitable for row in grade_stats),
        },
        "min_profit": {row.grade: row["min(profit)"] for row in grade_stats},
        "max_profit": {row.grade: row["max(profit)"] for row in grade_stats},
    }


def _build_grade_sections(experiment: Experiment) -> tuple[dict[str, dict], list[Row]]:
    forest, logistic = experiment.fit(GRADE, GRADE_FOREST, GRADE_LOGISTIC)
    predictions_df = experiment.held_out([forest, logistic], keep=["movie_id"])
    hash_ordered_df = predictions_df.where(f"model = '{forest.name}'").orderBy(
        F.xxhash64("movie_id")
    )
    sample_rows = hash_ordered_df.select("movie_id", "actual", "predicted").take(
        _N_SAMPLE_PREDICTIONS
    )
    accuracies = accuracy_by_model(predictions_df)
    sections = {
        "accuracy": {
            model.name: accuracies.get(model.name) for model in (forest, logistic)
        },
        "importance": dict(rank_factors_by_importance(forest)),
    }
    return sections, sample_rows
