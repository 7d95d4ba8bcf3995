"""Predict the success of unseen movies: new submissions, later releases and top-grossing titles."""

from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.functions.labels import REVENUE_BAND_COUNT
from reelgrade.models.encoder import Encoder, FeatureSet
from reelgrade.models.experiment import Experiment, Target
from reelgrade.operators.metrics import accuracy
from reelgrade.operators.quantiles import exact_quantiles
from reelgrade.operators.rows import (
    all_not_null,
    drop_rows_with_nulls,
    alias_expressions,
    create_local_dataframe,
)
from reelgrade.operators.sampling import with_train_test_split
from reelgrade.operators.statistics import distribution_distances
from reelgrade.operators.vocabulary import Categorical
from reelgrade.plans.features import CONTENT_RATING, GENRES, MOVIE_FEATURES
from reelgrade.plans.grading import read_outcomes
from reelgrade.plans.parsing import number_field, summarize_credits
from reelgrade.plans.preparation import TRAINING, read_prepared, top_grossing_catalog
from reelgrade.plans.studies import (
    GRADE_FOREST,
    GRADE_LOGISTIC,
    PROFIT_FOREST,
    PROFITABLE,
)
from reelgrade.sources.storage import materialize, releases_checkpoints
from reelgrade.sources.tables import Locations, read_table

# Features that are available before a movie is released.
PRERELEASE_FEATURES = FeatureSet(
    numeric=(
        "budget",
        "release_month",
        "cast_count",
        "crew_count",
        "first_cast_gender",
        "second_cast_gender",
        "cast_total_facebook_likes",
    ),
    categorical=(CONTENT_RATING, GENRES),
)
# All top-grossing catalog columns except the movie's identifiers and revenue.
BAND_FEATURES = FeatureSet(
    numeric=(
        *PRERELEASE_FEATURES.numeric,
        "duration",
        "release_year",
        "vote_average",
        "imdb_score",
        "movie_facebook_likes",
    ),
    categorical=(CONTENT_RATING, GENRES, Categorical("distributor")),
)
BAND = Target("band", tuple(range(1, REVENUE_BAND_COUNT + 1)))

_TRAIN_FRACTION = Fraction(4, 5)


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Parse submissions like the training data, flagging rows with no null features as scorable."""
    training_fields = {**TRAINING.movie_fields, **TRAINING.rating_fields}
    fields = {
        col: training_fields[col]
        for col in MOVIE_FEATURES.columns
        if col in training_fields
    }
    return summarize_credits(
        submissions, keep=["submission_id", *alias_expressions(fields)]
    ).selectExpr(
        "submission_id",
        *MOVIE_FEATURES.columns,
        f"{all_not_null(MOVIE_FEATURES.columns)} AS scorable",
    )


def _read_scorable_submissions(spark: SparkSession, locations: Locations) -> DataFrame:
    return drop_rows_with_nulls(
        parse_submissions(read_table(spark, locations, "submissions"))
    ).distinct()


@releases_checkpoints
def encode_new_rows(spark: SparkSession, locations: Locations) -> DataFrame:
    """Encode the scorable submissions using vocabularies and IQRs fitted on the prepared table."""
    movies = materialize(
        read_prepared(spark, locations).selectExpr(*MOVIE_FEATURES.columns)
    )
    submissions = _read_scorable_submissions(spark, locations)
    return Encoder.fit(movies, MOVIE_FEATURES).entries(submissions, ["submission_id"])


@releases_checkpoints
def feature_drift(spark: SparkSession, locations: Locations) -> DataFrame:
    """Measure the drift of each numeric feature between the prepared table and the submissions.

    ``distance`` is the Kolmogorov-Smirnov statistic, and ``n_outside`` counts the scorable
    submissions outside the prepared range. Higher values mean less reliable predictions.
    """
    prepared = read_prepared(spark, locations)
    new = _read_scorable_submissions(spark, locations)
    distances = distribution_distances(prepared, new, MOVIE_FEATURES.numeric)
    return distances.withColumnRenamed("n_old", "n_prepared")


@releases_checkpoints
def prerelease_forecast(spark: SparkSession, locations: Locations) -> DataFrame:
    """Forecast profitability from pre-release features, using a time-based train/test split.

    The random forest is trained on the release years that cover the earliest 80% of the rows.
    """
    columns = ("movie_id", "release_year", "profitable", *PRERELEASE_FEATURES.columns)
    movies = materialize(read_outcomes(spark, locations).selectExpr(*columns))
    quantiles = exact_quantiles(movies, ["release_year"], [_TRAIN_FRACTION]).values
    (cutoff,) = quantiles.get("release_year", [0])
    split_df = movies.selectExpr(
        "*", f"if(release_year <= {cutoff}, 'train', 'test') AS split"
    )
    experiment = Experiment.of(split_df, PRERELEASE_FEATURES)
    (forest,) = experiment.fit(PROFITABLE, PROFIT_FOREST)
    keep = ["movie_id", "release_year", "budget", "profitable"]
    return forest.predict(experiment.test, keep).selectExpr(
        *keep, "scores[1] AS probability"
    )


@releases_checkpoints
def revenue_band_study(spark: SparkSession, locations: Locations) -> DataFrame:
    """Evaluate random forest and logistic regression on the revenue bands of top-grossing movies.

    ``majority_accuracy`` is the baseline of always predicting the most frequent training band.
    """
    # IDs are still strings here. Parse them so each movie gets the same split as in other studies.
    split_key = f"coalesce(string({number_field('movie_id')}), movie_id)"
    movies = with_train_test_split(top_grossing_catalog(spark, locations), split_key)
    split_df = materialize(movies.selectExpr("split", "band", *BAND_FEATURES.columns))
    experiment = Experiment.of(split_df, BAND_FEATURES)
    predictors = experiment.fit(BAND, GRADE_FOREST, GRADE_LOGISTIC)

    band_counts = {"train": Counter(), "test": Counter()}
    for split, band, n_rows in split_df.groupBy("split", "band").count().collect():
        band_counts[split][band] = n_rows
    train, test = band_counts.values()
    majority_band = max(sorted(train), key=train.get, default=None)
    majority_accuracy = test[majority_band] / test.total() if test else None
    dataset_stats = ((train + test).total(), len(train + test), test.total())

    metric_exprs = ("size(collect_set(predicted))", accuracy("actual", "predicted"))
    metrics_df = (
        experiment.held_out(predictors).groupBy("model").agg(*map(F.expr, metric_exprs))
    )
    metrics = {model: values for model, *values in metrics_df.collect()}
    return create_local_dataframe(
        spark,
        [
            (
                model.name,
                *dataset_stats,
                *metrics.get(model.name, (0, None)),
                majority_accuracy,
            )
            for model in predictors
        ],
        """model string, n_rows bigint, n_bands int, n_test bigint, n_bands_predicted int,
           accuracy double, majority_accuracy double""",
    )
