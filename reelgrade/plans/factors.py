"""Reports that relate individual factors to profit, without a trained model."""

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.functions.literals import literal
from reelgrade.functions.numbers import checked_bigint, checked_sum, decimal_sum
from reelgrade.operators.joins import find_hot_keys, salted_join
from reelgrade.operators.metrics import ABOVE_MEDIAN, estimate_roc_curve, roc_areas
from reelgrade.operators.ordering import running_totals
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.operators.statistics import chi_squares, correlations
from reelgrade.plans.features import COMPANIES, GENRES, MOVIE_FEATURES
from reelgrade.plans.grading import grade_movies, read_outcomes, with_outcomes
from reelgrade.plans.parsing import number_fields
from reelgrade.plans.preparation import (
    CATALOG,
    KNOWN_BUDGET,
    TYPED_CATALOG,
    Sources,
    parse_top_grossing,
)
from reelgrade.sources.storage import materialize, releases_checkpoints
from reelgrade.sources.tables import Locations, read_table

CATEGORICAL_FACTORS = (
    "content_rating",
    "release_month",
    "first_cast_gender",
    "second_cast_gender",
)
PREDICTION_FACTORS = (
    *CATEGORICAL_FACTORS,
    "release_year",
    "vote_average",
    "imdb_score",
)

_CATALOG_WITH_AMOUNTS = replace(
    CATALOG,
    movie_fields={**CATALOG.movie_fields, **number_fields("revenue")},
    rating_fields={**CATALOG.rating_fields, **number_fields("budget")},
    rating_condition=KNOWN_BUDGET,
)


def profit_by_genre(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the total, mean and exact median profit per genre."""
    counts = (
        read_outcomes(spark, locations)
        .selectExpr(f"explode(array_distinct({GENRES.tokens})) AS genre", "profit")
        .groupBy("genre", "profit")
        .agg(F.expr("count(*) AS n"))
    )
    total_expr = "sum(CAST(profit AS decimal(19)) * n)"
    return (
        running_totals(counts, "genre", "profit", ["n"])
        .groupBy("genre")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(profit > 0, n, 0)) AS n_profitable"),
            F.expr(f"{checked_bigint(total_expr)} AS total_profit"),
            F.expr(f"double({total_expr}) / sum(n) AS mean_profit"),
            F.expr(
                "min(profit) FILTER (WHERE 2 * (n_before + n) >= n_total) AS median_profit"
            ),
        )
    )


def profit_by_company(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return profit statistics and the most profitable movie for each production company."""
    movies = with_outcomes(
        Sources.read(spark, locations).prepared(_CATALOG_WITH_AMOUNTS)
    )
    movie_stats = (
        movies.selectExpr(
            f"explode(array_distinct({COMPANIES.tokens})) AS company",
            "movie_id",
            "profit",
        )
        .groupBy("company", "movie_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(profit > 0) AS n_profitable"),
            F.expr(f"{decimal_sum('profit')} AS profit"),
            F.expr("max(profit) AS best_profit"),
        )
    )
    return movie_stats.groupBy("company").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_movies"),
        F.expr("sum(n_profitable) AS n_profitable"),
        F.expr(f"{checked_sum('profit')} AS total_profit"),
        # Bitwise NOT reverses the sort order like negation, but cannot overflow.
        F.expr("min_by(movie_id, struct(~best_profit, movie_id)) AS best_movie_id"),
    )


def profit_by_release_period(spark: SparkSession, locations: Locations) -> DataFrame:
    """Roll up budget, revenue and the profitable share by release month, by year and overall."""
    monthly_totals = (
        read_outcomes(spark, locations)
        .groupBy("release_year", "release_month")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sum(profitable) AS n_profitable"),
            F.expr(f"{decimal_sum('budget')} AS budget"),
            F.expr(f"{decimal_sum('revenue')} AS revenue"),
        )
    )
    period_totals = monthly_totals.rollup("release_year", "release_month").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(f"{checked_sum('budget')} AS total_budget"),
        F.expr(f"{checked_sum('revenue')} AS total_revenue"),
        F.expr("sum(n_profitable) / sum(n_rows) AS profitable_share"),
    )
    period_expr = (
        "if(release_year IS NULL, 'all', concat_ws('-', release_year, release_month))"
    )
    return period_totals.selectExpr(f"{period_expr} AS period", "*")


def revenue_by_distributor(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute revenue and the most frequent revenue band per distributor of top-grossing movies.

    The sources are deduplicated on their join keys before the join, so each top-grossing entry is
    counted once regardless of how many catalog rows match it.
    """
    sources = Sources.read(spark, locations).cleaned(TYPED_CATALOG)
    source_keys = replace(
        sources,
        movies=sources.movies.select("id", "title"),
        credits=sources.credits.select("id").distinct(),
        ratings=sources.ratings.select("title").distinct(),
        hot_credit_ids={},
        hot_rating_titles={},
    )
    top_grossing = read_table(spark, locations, "top_grossing")
    (hot_top_grossing_titles,) = find_hot_keys((top_grossing, "title"))
    matched_entries = salted_join(
        parse_top_grossing(top_grossing).distinct(),
        source_keys.joined().select("title").distinct(),
        ["title"],
        hot_left=hot_top_grossing_titles,
    )
    band_totals = materialize(
        matched_entries.groupBy("distributor", "band").agg(
            F.expr("count(*) AS n"),
            F.expr(f"{decimal_sum('world_revenue')} AS revenue"),
        )
    )
    overall_revenue = float(band_totals.selectExpr("sum(revenue)").first()[0] or 0)
    return band_totals.groupBy("distributor").agg(
        F.expr("sum(n) AS n_entries"),
        F.expr(f"{checked_sum('revenue')} AS total_revenue"),
        F.expr(
            f"try_divide(double(sum(revenue)), {literal(overall_revenue)}) AS revenue_share"
        ),
        F.expr("min_by(band, struct(-n, band)) AS usual_band"),
        F.expr("max(band) AS top_band"),
    )


def grade_by_factor(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the grade distribution per content rating, release month and lead cast gender."""
    counts = _grade_counts(
        spark, locations, {name: name for name in CATEGORICAL_FACTORS}
    )
    share_expr = "n_rows / sum(n_rows) OVER (PARTITION BY factor, factor_value)"
    return counts.selectExpr("*", f"{share_expr} AS share")


def single_factor_accuracy(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the baseline accuracy of predicting the grade from each factor alone.

    The prediction for a row is the most frequent grade among rows with the same factor value.
    """
    counts = _grade_counts(
        spark, locations, {"none": "0", **{n: n for n in PREDICTION_FACTORS}}
    )
    return (
        counts.groupBy("factor", "factor_value")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("max(n_rows) AS n_correct"))
        .groupBy("factor")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_correct) AS n_correct"))
        .selectExpr("*", "n_correct / n_rows AS accuracy")
    )


def _grade_counts(
    spark: SparkSession, locations: Locations, factor_exprs: Mapping[str, str]
) -> DataFrame:
    graded = grade_movies(read_outcomes(spark, locations), keep=PREDICTION_FACTORS).rows
    return (
        graded.selectExpr(f"inline({_factor_value_array(factor_exprs)})", "grade")
        .groupBy("factor", "factor_value", "grade")
        .agg(F.expr("count(*) AS n_rows"))
    )


def _factor_value_array(factor_exprs: Mapping[str, str]) -> str:
    struct_exprs = (
        f"struct('{name}' AS factor, string({expr}) AS factor_value)"
        for name, expr in factor_exprs.items()
    )
    return f"array({', '.join(struct_exprs)})"


def factor_association(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the chi-square association of each categorical factor and genre with profitability.

    Only rows that have a genre are counted for it; absence counts are derived from the totals.
    """
    factors_expr = _factor_value_array(
        {"all": "0", **{name: name for name in CATEGORICAL_FACTORS}}
    )
    genres_expr = f"""transform(array_distinct({GENRES.tokens}),
        genre -> struct('genres=' || genre AS factor, 'present' AS factor_value))"""
    counts = materialize(
        read_outcomes(spark, locations)
        .selectExpr(f"inline(concat({factors_expr}, {genres_expr}))", "profitable")
        .groupBy("factor", "factor_value")
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(profitable) AS n_positive"))
        .drop("factor_value")
    )
    _, n_rows, n_positive = counts.where("factor = 'all'").first() or (None, 0, 0)
    absent_counts = counts.where(
        f"startswith(factor, 'genres=') AND n_rows < {n_rows}"
    ).selectExpr("factor", f"{n_rows} - n_rows", f"{n_positive} - n_positive")
    return chi_squares(
        counts.where("factor != 'all'").union(absent_counts), n_rows, n_positive
    )


def feature_correlations(spark: SparkSession, locations: Locations) -> DataFrame:
    """Correlate the numeric features with profit, and with each other to detect collinearity."""
    return correlations(
        read_outcomes(spark, locations), [*MOVIE_FEATURES.numeric, "profit"]
    )


def single_feature_auc(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature as a predictor of profitability.

    ``auc_hard`` is the AUC when values above the feature's median are predicted as profitable.
    """
    numeric_cols = MOVIE_FEATURES.numeric
    stack_args = ", ".join(f"'{name}', bigint({name})" for name in numeric_cols)
    scored = read_outcomes(spark, locations).selectExpr(
        f"stack({len(numeric_cols)}, {stack_args}) AS (feature, score)",
        "profitable AS label",
    )
    return roc_areas(scored, "feature", hard_prediction=ABOVE_MEDIAN)


@releases_checkpoints
def approx_roc_curve(
    spark: SparkSession, locations: Locations, score: str = "num_voted_users"
) -> DataFrame:
    """Estimate the ROC curve of ``score`` for profitability, in 1% false positive rate steps."""
    scored = read_outcomes(spark, locations).selectExpr(
        f"{score} AS score", "profitable AS label"
    )
    points = []
    if curve := estimate_roc_curve(scored):
        fpr_grid = np.arange(101) / 100
        tpr_values = np.interp(
            fpr_grid, curve.false_positive_rates, curve.true_positive_rates
        )
        points = [(percent, tpr, curve.area) for percent, tpr in enumerate(tpr_values)]
    schema = "false_positive_percent int, true_positive_rate double, auc double"
    return create_local_dataframe(spark, points, schema)
