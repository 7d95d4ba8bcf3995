"""Split the prepared movies, and encode, scale and normalise them into features."""

from pyspark.sql import DataFrame, SparkSession

from reelgrade.functions.text import LIST_SEPARATOR
from reelgrade.models.encoder import Encoder, FeatureSet, multi_hot_encode
from reelgrade.operators.quantiles import (
    QUARTILES,
    estimated_quantiles,
    exact_quantiles,
)
from reelgrade.operators.rows import alias_expressions, create_local_dataframe
from reelgrade.operators.sampling import SEED, shuffle, with_train_test_split
from reelgrade.operators.scaling import fit_spreads, indicator_quartiles, scale_column
from reelgrade.operators.vocabulary import (
    Categorical,
    Vocabulary,
    materialize_with_row_ids,
)
from reelgrade.plans.grading import grade_movies, read_outcomes
from reelgrade.plans.preparation import prepare_catalog, read_prepared
from reelgrade.sources.storage import materialize, releases_checkpoints
from reelgrade.sources.tables import Locations

CONTENT_RATING = Categorical("content_rating")
GENRES = Categorical("genres", LIST_SEPARATOR)
COMPANIES = Categorical("production_companies", LIST_SEPARATOR, keep_empty=False)

# Features used in the profit study, in vector slot order.
MOVIE_FEATURES = FeatureSet(
    numeric=(
        "vote_average",
        "popularity",
        "release_year",
        "release_month",
        "crew_count",
        "first_cast_gender",
        "second_cast_gender",
        "num_voted_users",
        "cast_total_facebook_likes",
        "num_user_for_reviews",
        "budget",
        "imdb_score",
    ),
    categorical=(CONTENT_RATING, GENRES),
)

_MATRIX_LABEL_COLUMNS = ("profit_rank", "movie_id", "grade", "label")
_QUARTILE_RELATIVE_ERROR = 0.0005


def shuffle_rows(
    spark: SparkSession, locations: Locations, seed: int = SEED
) -> DataFrame:
    """Shuffle the prepared rows deterministically, based only on their values and the seed."""
    output_cols = ["movie_id", "num_voted_users", "profit"]
    return shuffle(
        read_outcomes(spark, locations), "shuffle_position", output_cols, seed
    ).rows


def train_test_split(
    spark: SparkSession, locations: Locations, seed: int = SEED
) -> DataFrame:
    """Split the prepared rows about 80/20 into train and test, keeping each movie in one split."""
    movies = read_prepared(spark, locations).select("movie_id", "revenue", "budget")
    return with_train_test_split(movies, "movie_id", seed=seed)


@releases_checkpoints
def index_category(spark: SparkSession, locations: Locations) -> DataFrame:
    """Index the content ratings from 0 by descending frequency in the prepared rows."""
    ratings = Vocabulary.fit(read_prepared(spark, locations), CONTENT_RATING).table
    return ratings.selectExpr(
        "category AS content_rating", "n_rows", "int(slot) AS category_index"
    )


@releases_checkpoints
def category_vocabulary(spark: SparkSession, locations: Locations) -> DataFrame:
    """Index the genres from 0 by descending frequency. The index determines each genre's slot."""
    genres = Vocabulary.fit(read_prepared(spark, locations), GENRES).table
    return genres.selectExpr(
        "category AS genre", "occurrences", "n_rows", "int(slot) AS genre_index"
    )


@releases_checkpoints
def one_hot(spark: SparkSession, locations: Locations) -> DataFrame:
    """One-hot encode the content rating; the least frequent rating is encoded as all zeros."""
    movies = _materialize_columns(spark, locations, CONTENT_RATING.column)
    return _with_indicators(
        movies, Vocabulary.fit(movies, CONTENT_RATING).without_last()
    )


@releases_checkpoints
def multi_hot(spark: SparkSession, locations: Locations) -> DataFrame:
    """Multi-hot encode each row's genres using the genre vocabulary."""
    movies = _materialize_columns(spark, locations, GENRES.column)
    return _with_indicators(movies, Vocabulary.fit(movies, GENRES))


def _with_indicators(movies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return vocabulary.look_up(movies, "matches").selectExpr(
        *movies.columns,
        f"{multi_hot_encode('matches', vocabulary.n_slots)} AS indicators",
    )


@releases_checkpoints
def company_multi_hot(spark: SparkSession, locations: Locations) -> DataFrame:
    """Encode each catalog row's production companies as sparse slot indices, at any cardinality."""
    columns = ("movie_id", COMPANIES.column)
    movies = materialize_with_row_ids(
        prepare_catalog(spark, locations).select(*columns)
    )
    vocabulary = Vocabulary.fit(movies, COMPANIES)
    return vocabulary.look_up(movies, "matches").selectExpr(
        *columns, f"{vocabulary.n_slots}L AS n_slots", "matches.slot AS slots"
    )


@releases_checkpoints
def assemble_features(spark: SparkSession, locations: Locations) -> DataFrame:
    """Assemble each row's numeric features, content rating and genres into an unscaled vector.

    See ``feature_slots`` for the feature name of each slot.
    """
    movies = _materialize_columns(spark, locations, *MOVIE_FEATURES.columns)
    return fit_assembler(movies).arrays(movies, keep=["movie_id"])


@releases_checkpoints
def feature_slots(spark: SparkSession, locations: Locations) -> DataFrame:
    """List the slot names for ``assemble_features``, ``feature_matrix`` and ``feature_vectors``."""
    movies = _materialize_columns(
        spark, locations, CONTENT_RATING.column, GENRES.column
    )
    return fit_assembler(movies).slots(spark).drop("n_rows")


@releases_checkpoints
def scaler_quartiles(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute exact quartiles per slot and flag zero-IQR slots, which scaling sets to zero."""
    movies = _materialize_columns(spark, locations, *MOVIE_FEATURES.columns)
    n_rows, quartiles = exact_quantiles(movies, MOVIE_FEATURES.numeric, QUARTILES)
    numeric_df = create_local_dataframe(
        spark,
        [
            (slot, column, *values)
            for slot, (column, values) in enumerate(quartiles.items())
        ],
        "slot int, feature string, lower_quartile bigint, upper_quartile bigint",
    )
    categories = fit_assembler(movies).slots(spark).where("n_rows IS NOT NULL")
    indicator_df = categories.selectExpr(
        "slot", "feature", *indicator_quartiles("n_rows", n_rows)
    )
    return numeric_df.union(indicator_df).selectExpr(
        "*", "upper_quartile - lower_quartile AS spread", "spread = 0 AS erased"
    )


@releases_checkpoints
def approx_scaler_quartiles(spark: SparkSession, locations: Locations) -> DataFrame:
    """Estimate the quartiles of the numeric features, with a rank error of at most 0.1%."""
    columns = MOVIE_FEATURES.numeric
    movies = _materialize_columns(spark, locations, *columns)
    n_rows, quartiles = estimated_quantiles(
        movies, columns, QUARTILES, _QUARTILE_RELATIVE_ERROR
    )
    return create_local_dataframe(
        spark,
        [
            (name, n_rows, lower, upper, upper - lower)
            for name, (lower, upper) in quartiles.items()
        ],
        """feature string, n_rows bigint, lower_quartile bigint, upper_quartile bigint,
           spread bigint""",
    )


def robust_scale(spark: SparkSession, locations: Locations) -> DataFrame:
    """Divide each numeric feature by its interquartile range (IQR), which is robust to outliers."""
    movies = _materialize_columns(spark, locations, *MOVIE_FEATURES.numeric)
    iqr_by_column = fit_spreads(movies, MOVIE_FEATURES.numeric)
    scaled_exprs = {
        column: scale_column(column, iqr) for column, iqr in iqr_by_column.items()
    }
    return movies.selectExpr("movie_id", *alias_expressions(scaled_exprs))


def fit_feature_matrix(movies: DataFrame) -> tuple[DataFrame, Encoder]:
    """Grade rows that have outcome columns, and fit an encoder that scales every slot."""
    graded, n_rows = grade_movies(
        movies, keep=["movie_id", "profitable", *MOVIE_FEATURES.columns]
    )
    encoder = Encoder.fit(graded, MOVIE_FEATURES)
    return graded, encoder.without_implied_slots().with_scaled_indicators(n_rows)


@releases_checkpoints
def feature_matrix(spark: SparkSession, locations: Locations) -> DataFrame:
    """Grade, encode, scale and normalise the prepared rows, one output row per non-zero value."""
    graded, encoder = fit_feature_matrix(read_outcomes(spark, locations))
    return encoder.entries(graded, keep=_MATRIX_LABEL_COLUMNS)


@releases_checkpoints
def feature_vectors(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the feature matrix as one normalised vector and one label per prepared row."""
    graded, encoder = fit_feature_matrix(read_outcomes(spark, locations))
    return encoder.arrays(graded, keep=_MATRIX_LABEL_COLUMNS)


def fit_assembler(movies: DataFrame) -> Encoder:
    """Fit an encoder with the feature matrix's slots but no scaling, so no slot is zeroed out."""
    return Encoder.fit_unscaled(movies, MOVIE_FEATURES).without_implied_slots()


def _materialize_columns(
    spark: SparkSession, locations: Locations, *columns: str
) -> DataFrame:
    """Materialize the prepared columns to avoid recomputing them between fit and transform."""
    return materialize(read_prepared(spark, locations).selectExpr("movie_id", *columns))
