"""Streaming jobs for the ratings, submissions and movie updates sources."""

import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.functions.labels import revenue_band
from reelgrade.functions.numbers import checked_sum
from reelgrade.models.encoder import Encoder
from reelgrade.operators.joins import plan_salt_grids, with_salt_cells
from reelgrade.operators.merging import (
    deduplicate_stream,
    get_latest_versions,
    get_latest_versions_per_batch,
    value_changes,
)
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.plans.features import MOVIE_FEATURES
from reelgrade.plans.forecasts import parse_submissions
from reelgrade.plans.parsing import number_field
from reelgrade.plans.preparation import TRAINING, Sources, read_prepared
from reelgrade.plans.scoring import FORESTS, MovieScorer, load_or_train_forests
from reelgrade.plans.updates import UPDATE_ORDER
from reelgrade.sources.buckets import bucketed, write_bucketed
from reelgrade.sources.storage import (
    make_scratch_path,
    materialize,
    releases_checkpoints,
    shuffle_partitions,
)
from reelgrade.sources.tables import Locations, stream_table
from reelgrade.sources.versions import VersionStore
from reelgrade.streaming.history import BATCH, HistoryTable
from reelgrade.streaming.store import (
    FILES_PER_BATCH,
    append_all,
    append_transformed,
    update_running_totals,
    get_or_create_artifact,
)

_MATCH_KEYS = ["title", "_cell"]
_UNKNOWN_BAND = 0
# Break ties by earliest batch, then revenue, so a retraction always matches the value once added.
_PRECEDENCE = (*UPDATE_ORDER, f"-{BATCH}", "revenue")


def stream_training_rows(
    spark: SparkSession,
    locations: Locations,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally build the ``prepare_training`` table from the ratings stream.

    Movies and credits are static. The first run parses, joins and stores them bucketed by title, so
    a micro-batch shuffles only its own rows. The set of skewed titles is also fixed on that run.
    """
    store = store or make_scratch_path(spark, "training-rows")
    movies_dir = get_or_create_artifact(
        spark, f"{store}/movies", partial(_store_movies, spark, locations)
    )
    n_buckets, schema, hot_titles = spark.read.parquet(f"{movies_dir}/table").first()
    salt_grids = {
        title_hash: tuple(grid) for title_hash, grid in json.loads(hot_titles)
    }
    ratings = TRAINING.clean_ratings(
        stream_table(spark, locations, "ratings", files_per_batch)
    )
    with bucketed(
        spark, f"{movies_dir}/buckets", schema, _MATCH_KEYS, n_buckets
    ) as movies:
        joined_df = movies.join(
            with_salt_cells(ratings, "title", salt_grids, side=1), _MATCH_KEYS
        )
        return append_all(joined_df.selectExpr(*TRAINING.columns), store)


def _store_movies(spark: SparkSession, locations: Locations, folder: str) -> DataFrame:
    """Write the static side of the title join and return its layout metadata as a single row."""
    sources = Sources.read(spark, locations).cleaned(TRAINING)
    salt_grids = plan_salt_grids(
        spark, sources.hot_movie_titles, sources.hot_rating_titles
    )
    movies = with_salt_cells(sources.movies_with_credits(), "title", salt_grids, side=0)
    write_bucketed(movies, f"{folder}/buckets", _MATCH_KEYS, shuffle_partitions(spark))
    metadata = (
        shuffle_partitions(spark),
        movies.schema.toDDL(),
        json.dumps(list(salt_grids.items())),
    )
    return create_local_dataframe(
        spark, [metadata], "n_buckets int, schema string, hot_titles string"
    )


def stream_score_new_rows(
    spark: SparkSession,
    locations: Locations,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate the submissions stream and score each submission once.

    The first run trains the models and saves them in the store. Every run scores with the saved
    models, so a restart neither retrains them nor changes any score.
    """
    store = store or make_scratch_path(spark, "scores")
    models_dir = f"{store}/models"
    if VersionStore(spark, models_dir).latest() is None:
        _save_forests(spark, locations, models_dir)
    scorer = MovieScorer.load(spark, models_dir, FORESTS)
    submissions = parse_submissions(
        stream_table(spark, locations, "submissions", files_per_batch)
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        # Batches inherit the state store's many partitions, and each task deserializes the forests.
        return scorer.score(batch_df.repartition(spark.sparkContext.defaultParallelism))

    return append_transformed(
        deduplicate_stream(submissions, ["submission_id"]), score_batch, store
    )


@releases_checkpoints
def _save_forests(spark: SparkSession, locations: Locations, folder: str) -> DataFrame:
    return load_or_train_forests(spark, locations).save(spark, folder)


def stream_unseen_categories(
    spark: SparkSession,
    locations: Locations,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count daily submissions for each genre or content rating absent from the prepared table.

    Rising counts suggest the models need retraining. The first run saves the known categories in
    the store. They are filtered out before deduplication, so state holds only unseen categories.
    """

    @releases_checkpoints
    def fit_and_save_encoder(folder: str) -> DataFrame:
        columns = [source.column for source in MOVIE_FEATURES.categorical]
        prepared_df = materialize(read_prepared(spark, locations).select(*columns))
        fitted_encoder = Encoder.fit_unscaled(prepared_df, MOVIE_FEATURES)
        fitted_encoder.save(spark, folder)
        return fitted_encoder.slots(spark)

    store = store or make_scratch_path(spark, "unseen-categories")
    encoder = Encoder.load(
        spark, get_or_create_artifact(spark, f"{store}/known", fit_and_save_encoder)
    )
    submissions = stream_table(spark, locations, "submissions", files_per_batch)
    unseen_by_column = (
        submissions.selectExpr(
            "submission_id",
            "date(submitted_at) AS submitted_day",
            f"'{vocabulary.source.column}' AS source_column",
            f"explode({vocabulary.source.tokens}) AS category",
        ).transform(vocabulary.unknown)
        for vocabulary in encoder.vocabularies
    )
    unseen_df = reduce(DataFrame.union, unseen_by_column)
    deduplicated_df = deduplicate_stream(unseen_df, unseen_df.columns)
    return (
        append_all(deduplicated_df, store)
        .groupBy("submitted_day", "source_column", "category")
        .agg(F.expr("count(*) AS n_submissions"))
    )


def stream_revenue_bands(
    spark: SparkSession,
    locations: Locations,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain movie counts and revenue totals per revenue band from the updates stream.

    The store holds versions and revenues bucketed by movie id. A micro-batch shuffles only its own
    rows and applies their additions and retractions to the totals. Band 0 is unparseable revenue.
    """
    updates = stream_table(spark, locations, "movie_updates", files_per_batch)
    epoch_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', updated_at)"
    )
    latest_updates = get_latest_versions_per_batch(
        updates.withColumn("updated_at", epoch_micros), "id", UPDATE_ORDER, "revenue"
    )
    store = store or make_scratch_path(spark, "revenue-bands")
    history = HistoryTable(
        f"{store}/seen", ["id"], lambda df: get_latest_versions(df, "id", _PRECEDENCE)
    )
    return update_running_totals(
        latest_updates, history, _compute_band_deltas, _aggregate_band_totals, store
    )


def _compute_band_deltas(seen: DataFrame, batch_id: int) -> DataFrame:
    changes = value_changes(
        seen, "id", _PRECEDENCE, "revenue", known=f"{BATCH} < {batch_id}"
    )
    return changes.selectExpr(
        "sign", f"{number_field('revenue')} AS revenue"
    ).selectExpr(
        f"coalesce({revenue_band('revenue')}, {_UNKNOWN_BAND}) AS band",
        "sign AS n_movies",
        "int(sign) * CAST(revenue AS decimal(19)) AS total_revenue",
    )


def _aggregate_band_totals(changes: DataFrame) -> DataFrame:
    sum_exprs = (
        "sum(n_movies) AS n_movies",
        f"{checked_sum('total_revenue')} AS total_revenue",
    )
    return changes.groupBy("band").agg(*map(F.expr, sum_exprs)).where("n_movies > 0")
