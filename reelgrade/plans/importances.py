"""Feature importance and effect estimates for the movie profit models."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from reelgrade.models.encoder import Encoder
from reelgrade.models.experiment import Predictor
from reelgrade.models.inference import INTERCEPT, Estimate, logistic_estimates
from reelgrade.models.permutation import accuracy_drops, partial_dependence
from reelgrade.operators.quantiles import exact_quantiles
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.operators.scaling import fit_spreads, scale_column
from reelgrade.plans.features import MOVIE_FEATURES
from reelgrade.plans.grading import read_outcomes
from reelgrade.plans.studies import (
    GRADE,
    GRADE_FOREST,
    PROFIT_FOREST,
    PROFITABLE,
    build_grade_experiment,
    build_profit_experiment,
)
from reelgrade.sources.storage import materialize, releases_checkpoints
from reelgrade.sources.tables import Locations

_DECILES = [Fraction(k, 10) for k in range(1, 10)]


def rank_factors_by_importance(forest: Predictor) -> list[tuple[str, float]]:
    """Sum the vector slot importances per source column and sort them in descending order."""
    totals = dict.fromkeys(MOVIE_FEATURES.columns, 0.0)
    for slot, importance in forest.model.importances().items():
        totals[forest.encoder.source_column(slot)] += importance
    return sorted(totals.items(), key=lambda item: (-item[1], item[0]))


@releases_checkpoints
def feature_importance(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the grade forest's importance for each numeric feature, content rating and genre."""
    experiment = build_grade_experiment(spark, locations)
    (forest,) = experiment.fit(GRADE, GRADE_FOREST)
    slot_importances_df = create_local_dataframe(
        spark, forest.model.importances().items(), "slot int, importance double"
    )
    importances_df = (
        experiment.encoder.slots(spark)
        .join(slot_importances_df, "slot")
        .select("feature", "importance")
    )
    features_df = Encoder.fit_unscaled(experiment.rows, MOVIE_FEATURES).slots(spark)
    return features_df.join(importances_df, "feature", "left").selectExpr(
        "feature", "source_column", "coalesce(importance, 0D) AS importance"
    )


@releases_checkpoints
def importance_ranking(spark: SparkSession, locations: Locations) -> DataFrame:
    """Rank the 14 features by importance for the profit grade. This is the study's main result."""
    (forest,) = build_grade_experiment(spark, locations).fit(GRADE, GRADE_FOREST)
    ranking = [
        (*item, rank)
        for rank, item in enumerate(rank_factors_by_importance(forest), start=1)
    ]
    return create_local_dataframe(
        spark, ranking, "feature string, importance double, importance_rank int"
    )


@releases_checkpoints
def permutation_importance(spark: SparkSession, locations: Locations) -> DataFrame:
    """Measure the drop in the grade forest's test accuracy when each feature is permuted.

    This cross-checks ``importance_ranking``, whose impurity-based importances come from the
    training set and favour high-cardinality features. The drop is null if the test set is empty.
    """
    experiment = build_grade_experiment(spark, locations)
    (forest,) = experiment.fit(GRADE, GRADE_FOREST)
    drops = accuracy_drops(forest, experiment.test, MOVIE_FEATURES.columns)
    rows = [
        (name, importance, drops.get(name))
        for name, importance in rank_factors_by_importance(forest)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, accuracy_drop double"
    )


@releases_checkpoints
def factor_response(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the partial dependence of the forest's profit probability on each numeric feature.

    Each feature is set to each of its distinct deciles in all rows, and predictions are averaged.
    """
    experiment = build_profit_experiment(spark, locations)
    (forest,) = experiment.fit(PROFITABLE, PROFIT_FOREST)
    deciles = exact_quantiles(experiment.rows, MOVIE_FEATURES.numeric, _DECILES).values
    return partial_dependence(forest, experiment.rows, deciles)


@releases_checkpoints
def logistic_coefficients(spark: SparkSession, locations: Locations) -> DataFrame:
    """Estimate each numeric feature's logistic coefficient and standard error for profitability.

    A coefficient is the change in log-odds per interquartile range; null if that range is 0.
    """
    numeric_columns = MOVIE_FEATURES.numeric
    movies_df = materialize(
        read_outcomes(spark, locations).selectExpr("profitable", *numeric_columns)
    )
    iqrs = fit_spreads(movies_df, numeric_columns)
    scaled_exprs = {
        column: scale_column(column, iqr) for column, iqr in iqrs.items() if iqr
    }
    estimates = logistic_estimates(movies_df, "profitable", scaled_exprs)
    return create_local_dataframe(
        spark,
        [
            (name, *estimates.get(name, Estimate()))
            for name in (*numeric_columns, INTERCEPT)
        ],
        "feature string, coefficient double, std_error double",
    )
