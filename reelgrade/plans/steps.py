"""Individual pipeline steps exposed as standalone jobs, for inspecting intermediate results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.functions.labels import GRADES, grade_by_limits
from reelgrade.functions.text import split_list
from reelgrade.models.encoder import Encoder, FeatureSet
from reelgrade.operators.metrics import ABOVE_MEDIAN, accuracy, roc_areas
from reelgrade.operators.ordering import number_rows
from reelgrade.operators.rows import drop_rows_with_nulls, alias_expressions
from reelgrade.plans.features import MOVIE_FEATURES
from reelgrade.plans.grading import grade_movies, profit_order, read_outcomes
from reelgrade.plans.parsing import (
    COMPANY_NAMES,
    RATINGS_TITLE,
    RELEASE_FIELDS,
    parse_credits,
)
from reelgrade.plans.preparation import (
    KNOWN_BUDGET,
    TRAINING,
    prepare_catalog,
    read_prepared,
)
from reelgrade.plans.studies import (
    GRADE,
    GRADE_FOREST,
    GRADE_LOGISTIC,
    build_grade_experiment,
)
from reelgrade.sources.schemas import MOVIE_COLUMNS
from reelgrade.sources.storage import materialize, releases_checkpoints
from reelgrade.sources.tables import Locations, read_table, read_whole_table


def select_movie_columns(spark: SparkSession, locations: Locations) -> DataFrame:
    """Select the movie columns used in preparation; the others are never read."""
    return read_table(spark, locations, "movies").select(*MOVIE_COLUMNS)


def drop_rating_columns(
    spark: SparkSession,
    locations: Locations,
    columns: Sequence[str] = ("movie_imdb_link",),
) -> DataFrame:
    """Drop ``columns`` from ratings; by default the IMDb URL, which is only record metadata.

    All other columns are kept, and names missing from the source are ignored.
    """
    return read_whole_table(spark, locations, "ratings").drop(*columns)


def rename_credit_columns(spark: SparkSession, locations: Locations) -> DataFrame:
    """Rename the credits join key to match movies, and the title column to avoid a collision."""
    column_mapping = {"movie_id": "id", "title": "credits_title"}
    return read_whole_table(spark, locations, "credits").withColumnsRenamed(
        column_mapping
    )


def derive_movie_columns(spark: SparkSession, locations: Locations) -> DataFrame:
    """Derive the typed movie columns used in the training table."""
    return read_table(spark, locations, "movies").selectExpr(
        *alias_expressions(TRAINING.movie_fields)
    )


def typed_ratings(spark: SparkSession, locations: Locations) -> DataFrame:
    """Parse the ratings columns used in the training table."""
    return read_table(spark, locations, "ratings").selectExpr(
        *alias_expressions(TRAINING.rating_fields)
    )


def complete_ratings(spark: SparkSession, locations: Locations) -> DataFrame:
    """Filter the typed ratings to rows with no missing or unparseable values."""
    return drop_rows_with_nulls(typed_ratings(spark, locations))


def budgeted_ratings(spark: SparkSession, locations: Locations) -> DataFrame:
    """Filter the typed ratings to rows with a known budget."""
    return typed_ratings(spark, locations).where(KNOWN_BUDGET)


def credit_sizes(spark: SparkSession, locations: Locations) -> DataFrame:
    """Count the cast and crew members in each credits row."""
    return parse_credits(spark, locations).select(
        "movie_id", "cast_count", "crew_count"
    )


def first_lead_genders(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the gender code of the first-billed cast member in each credits row."""
    return parse_credits(spark, locations).select("movie_id", "first_cast_gender")


def second_lead_genders(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the gender code of the second-billed cast member in each credits row."""
    return parse_credits(spark, locations).select("movie_id", "second_cast_gender")


def company_name_lists(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each movie's production companies as raw JSON and as concatenated names."""
    movies_df = read_table(spark, locations, "movies")
    return movies_df.selectExpr(
        "id", "production_companies", f"{COMPANY_NAMES} AS company_names"
    )


def release_years(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each movie's release date and the year extracted from it."""
    return _select_release_field(read_table(spark, locations, "movies"), "release_year")


def release_months(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each movie's release date and the month extracted from it."""
    return _select_release_field(
        read_table(spark, locations, "movies"), "release_month"
    )


def _select_release_field(movies_df: DataFrame, field: str) -> DataFrame:
    return movies_df.selectExpr(
        "id", "release_date", f"{RELEASE_FIELDS[field]} AS {field}"
    )


def cleaned_titles(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each raw ratings title and the cleaned title used as the join key."""
    ratings_df = read_table(spark, locations, "ratings")
    return ratings_df.selectExpr("movie_title", f"{RATINGS_TITLE} AS title")


def genre_lists(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each raw genres string and the array parsed from it."""
    ratings_df = read_table(spark, locations, "ratings")
    return ratings_df.selectExpr(
        "movie_title", "genres", f"{split_list('genres')} AS genre_list"
    )


def movie_profits(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the prepared rows with profit in place of revenue."""
    return read_outcomes(spark, locations).drop("revenue", "profitable")


def sort_by_profit(spark: SparkSession, locations: Locations) -> DataFrame:
    """Sort the full prepared rows by descending profit and add their rank."""
    movies_df = movie_profits(spark, locations)
    return number_rows(movies_df, profit_order(movies_df), "profit_rank").rows


def preview_catalog(
    spark: SparkSession, locations: Locations, n_rows: int = 20
) -> DataFrame:
    """Return the first ``n_rows`` catalog rows by title, breaking ties deterministically."""
    catalog_df = prepare_catalog(spark, locations)
    return catalog_df.orderBy("title", *catalog_df.drop("title").columns).limit(n_rows)


def count_prepared(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the prepared row count and the minimum number of rows per grade."""
    movies_df = read_prepared(spark, locations)
    return movies_df.selectExpr(
        "count(*) AS n_rows", f"count(*) DIV {len(GRADES)} AS grade_size"
    )


def count_profitable(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the prepared row count and the number of profitable rows."""
    movies_df = read_outcomes(spark, locations)
    return movies_df.selectExpr(
        "count(*) AS n_rows", "count_if(profitable = 1) AS n_profitable"
    )


def grade_labels(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return each grade's label index in the feature matrix and its row count."""
    graded_df = grade_movies(read_outcomes(spark, locations).select("profit")).rows
    return graded_df.groupBy("grade", "label").agg(F.expr("count(*) AS n_rows"))


def normalized_numbers(spark: SparkSession, locations: Locations) -> DataFrame:
    """Scale the twelve numeric features, then L1-normalize each row."""
    numeric_features = FeatureSet(MOVIE_FEATURES.numeric, categorical=())
    movies_df = materialize(
        read_prepared(spark, locations).select("movie_id", *numeric_features.columns)
    )
    return Encoder.fit(movies_df, numeric_features).arrays(movies_df, keep=["movie_id"])


@releases_checkpoints
def held_out_predictions(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the actual and predicted grade of every test row for each grade model."""
    experiment = build_grade_experiment(spark, locations)
    predictors = experiment.fit(GRADE, GRADE_FOREST, GRADE_LOGISTIC)
    return experiment.held_out(predictors, keep=["profit_rank", "movie_id"]).selectExpr(
        "model",
        "profit_rank",
        "movie_id",
        "actual AS grade",
        "predicted AS predicted_grade",
    )


def recorded_grade_accuracy(spark: SparkSession, locations: Locations) -> DataFrame:
    """Measure how often the recorded profit thresholds reproduce the rank-based grade."""
    graded_df = grade_movies(read_outcomes(spark, locations).select("profit")).rows
    accuracy_expr = accuracy("grade", grade_by_limits("profit"))
    return graded_df.selectExpr("count(*) AS n_rows", f"{accuracy_expr} AS accuracy")


def vote_auc_by_year(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the ROC AUC of vote count as a predictor of profitability, per release year."""
    scored_df = read_outcomes(spark, locations).selectExpr(
        "release_year", "num_voted_users AS score", "profitable AS label"
    )
    return roc_areas(scored_df, "release_year", hard_prediction=ABOVE_MEDIAN)
