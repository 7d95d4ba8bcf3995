"""Upsert new and corrected movie records, and report the resulting grade changes."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.functions.labels import even_grade_ranks, grade_by_rank
from reelgrade.operators.merging import get_latest_versions, upsert
from reelgrade.operators.ordering import number_rows
from reelgrade.plans.grading import with_outcomes
from reelgrade.plans.preparation import TRAINING, Sources
from reelgrade.sources.schemas import MOVIE_COLUMNS, SCHEMAS
from reelgrade.sources.storage import make_scratch_path
from reelgrade.sources.tables import Locations, read_table
from reelgrade.sources.versions import VersionStore

# Versions of a movie are ordered by export date, then by message id.
UPDATE_ORDER = ("updated_at", "update_id")

_UPDATE_COMPARISON_SPEC = replace(
    TRAINING,
    movie_fields={**TRAINING.movie_fields, "merged": "merged"},
    columns=("merged", "movie_id", "revenue", "budget"),
)


def merge_updates(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the raw movies table or the result of an earlier merge."""
    return upsert(movies.to(SCHEMAS["movie_updates"]), updates, "id", UPDATE_ORDER)


@dataclass(frozen=True)
class MovieTable:
    """A merge-on-read movies table, stored as a base table plus one delta per merge.

    A merge neither reads nor rewrites the base; deltas are applied at read time. An interrupted
    operation leaves the previous version readable and is safe to retry.
    """

    bases: VersionStore

    def merge(self, updates: DataFrame) -> None:
        """Write the latest update for each movie as a new delta."""
        latest_updates = get_latest_versions(updates, "id", UPDATE_ORDER)
        self._merges(self.bases.latest()).publish(latest_updates)

    def read(self) -> DataFrame:
        """Read the base table with all committed deltas applied."""
        base_dir = self.bases.latest()
        reader = self.bases.spark.read.schema(SCHEMAS["movie_updates"])
        base_df = reader.parquet(f"{base_dir}/table")
        delta_paths = self._merges(base_dir).tables()
        return (
            merge_updates(base_df, reader.parquet(*delta_paths))
            if delta_paths
            else base_df
        )

    def compact(self) -> None:
        """Compact the deltas into a new base table that can be read without a join."""
        self.bases.publish(self.read())

    def _merges(self, base_dir: str) -> VersionStore:
        return VersionStore(self.bases.spark, f"{base_dir}/merges")


def upsert_movies(
    spark: SparkSession,
    locations: Locations,
    store: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert the updates into the stored movies table, keeping the latest version of each movie.

    The table is kept in ``store`` and initialized from the movies source. A merge writes only the
    latest update per movie; pass ``compact`` periodically to rewrite the whole table.
    """
    table = MovieTable(VersionStore(spark, store or make_scratch_path(spark, "movies")))
    if table.bases.latest() is None:
        table.bases.publish(
            read_table(spark, locations, "movies").select(*MOVIE_COLUMNS)
        )
    table.merge(read_table(spark, locations, "movie_updates"))
    if compact:
        table.compact()
    return table.read().select(*MOVIE_COLUMNS, "update_id")


def regrade_after_updates(spark: SparkSession, locations: Locations) -> DataFrame:
    """Count movies by their best grade before and after the merge, using 'none' if ungraded.

    Both snapshots are prepared and sorted together, so the much larger credits and ratings tables
    are parsed and shuffled only once.
    """
    sources = Sources.read(spark, locations)
    merged_df = merge_updates(
        sources.movies, read_table(spark, locations, "movie_updates")
    )
    original_df = sources.movies.selectExpr(*MOVIE_COLUMNS, "false AS merged")
    snapshots = original_df.union(merged_df.selectExpr(*MOVIE_COLUMNS, "true"))
    movies = with_outcomes(
        replace(sources, movies=snapshots).prepared(_UPDATE_COMPARISON_SPEC)
    )

    sort_keys = ["merged", F.desc("profit"), "movie_id"]
    ranked_df, n_rows = number_rows(
        movies, sort_keys, "place", keep=["merged", "movie_id"]
    )
    n_old = ranked_df.where("NOT merged").count()
    old_grade = grade_by_rank("place", even_grade_ranks(n_old))
    new_grade = grade_by_rank(f"place - {n_old}", even_grade_ranks(n_rows - n_old))
    return (
        ranked_df.groupBy("movie_id")
        .agg(
            F.expr(
                f"coalesce(min({old_grade}) FILTER (WHERE NOT merged), 'none') AS old_grade"
            ),
            F.expr(
                f"coalesce(min({new_grade}) FILTER (WHERE merged), 'none') AS new_grade"
            ),
        )
        .groupBy("old_grade", "new_grade")
        .agg(F.expr("count(*) AS n_movies"))
    )
