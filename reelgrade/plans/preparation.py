"""Clean and join the sources into the base tables for all downstream jobs.

Movies join to credits on id and to ratings on title, both by exact string match. Join keys are not
unique and nothing is deduplicated, so there is one row per (movie, credits, rating) match. Each
source is parsed and filtered before the join to avoid shuffling unneeded rows and columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelgrade.functions.labels import revenue_band
from reelgrade.operators.joins import (
    HotKeys,
    find_hot_keys,
    propagate_hot_keys,
    salted_join,
)
from reelgrade.operators.rows import (
    all_not_null,
    drop_rows_with_nulls,
    alias_expressions,
)
from reelgrade.plans.parsing import (
    COMPANY_NAMES,
    RATINGS_TITLE,
    RELEASE_FIELDS,
    number_field,
    number_fields,
    summarize_credits,
    text_fields,
)
from reelgrade.sources.tables import (
    PREPARED,
    Locations,
    get_explicit_location,
    read_table,
    require_columns,
)

# The sources use values of 1 or less as a placeholder for an unknown budget.
KNOWN_BUDGET = "budget > 1"


@dataclass(frozen=True)
class TableSpec:
    """The movie fields, rating fields, column order and ratings filter of a prepared table.

    The fields map names to expressions and include the join keys, ``id`` and ``title``.
    """

    movie_fields: Mapping[str, str]
    rating_fields: Mapping[str, str]
    columns: tuple[str, ...]
    rating_condition: str = "true"

    def clean_ratings(self, raw_df: DataFrame) -> DataFrame:
        """Parse batch or streaming ratings, drop rows with nulls and apply ``rating_condition``."""
        return _select_non_null_fields(raw_df, self.rating_fields).where(
            self.rating_condition
        )


CATALOG = TableSpec(
    movie_fields={
        **text_fields("id", "title", "vote_average", "revenue"),
        "movie_id": "id",
        "production_companies": COMPANY_NAMES,
        **RELEASE_FIELDS,
    },
    rating_fields={
        "title": RATINGS_TITLE,
        **text_fields("duration", "genres", "content_rating", "budget", "imdb_score"),
        **text_fields("cast_total_facebook_likes", "movie_facebook_likes"),
    },
    columns=(
        "movie_id",
        "title",
        "production_companies",
        "vote_average",
        "revenue",
        "release_year",
        "release_month",
        "cast_count",
        "crew_count",
        "first_cast_gender",
        "second_cast_gender",
        "duration",
        "genres",
        "cast_total_facebook_likes",
        "content_rating",
        "budget",
        "imdb_score",
        "movie_facebook_likes",
    ),
)

TRAINING = TableSpec(
    movie_fields={
        **text_fields("id", "title"),
        "movie_id": number_field("id"),
        **number_fields("vote_average", "revenue", "popularity"),
        **RELEASE_FIELDS,
    },
    rating_fields={
        "title": RATINGS_TITLE,
        **text_fields("duration", "genres", "content_rating"),
        **number_fields("budget", "imdb_score", "cast_total_facebook_likes"),
        **number_fields("num_voted_users", "num_user_for_reviews"),
    },
    columns=(
        "movie_id",
        "title",
        "vote_average",
        "revenue",
        "popularity",
        "release_year",
        "release_month",
        "cast_count",
        "crew_count",
        "first_cast_gender",
        "second_cast_gender",
        "duration",
        "genres",
        "num_voted_users",
        "cast_total_facebook_likes",
        "num_user_for_reviews",
        "content_rating",
        "budget",
        "imdb_score",
    ),
    rating_condition=KNOWN_BUDGET,
)

# The catalog, with the numeric features of the revenue band study parsed as integers.
TYPED_CATALOG = TableSpec(
    movie_fields={**CATALOG.movie_fields, **number_fields("vote_average")},
    rating_fields={
        **CATALOG.rating_fields,
        **number_fields("duration", "budget", "imdb_score"),
        **number_fields("cast_total_facebook_likes", "movie_facebook_likes"),
    },
    columns=(
        "movie_id",
        "title",
        "genres",
        "duration",
        "release_year",
        "release_month",
        "budget",
        "cast_count",
        "crew_count",
        "first_cast_gender",
        "second_cast_gender",
        "vote_average",
        "imdb_score",
        "content_rating",
        "cast_total_facebook_likes",
        "movie_facebook_likes",
    ),
)


@dataclass(frozen=True)
class Sources:
    """The three sources (raw, parsed or cleaned) and the hot join keys of their raw tables."""

    movies: DataFrame
    credits: DataFrame
    ratings: DataFrame
    hot_movie_ids: HotKeys
    hot_movie_titles: HotKeys
    hot_credit_ids: HotKeys
    hot_rating_titles: HotKeys

    @classmethod
    def of(
        cls, movies_df: DataFrame, credits_df: DataFrame, ratings_df: DataFrame
    ) -> "Sources":
        """Create an instance from three raw, all-string tables and detect their hot keys."""
        movie_ids, movie_titles, credit_ids, rating_titles = find_hot_keys(
            (movies_df, "id"),
            (movies_df, "title"),
            (credits_df, "movie_id"),
            (ratings_df, RATINGS_TITLE),
        )
        movie_titles = {
            **movie_titles,
            **propagate_hot_keys(movies_df, "title", "id", credit_ids),
        }
        hot_keys = (movie_ids, movie_titles, credit_ids, rating_titles)
        return cls(movies_df, credits_df, ratings_df, *hot_keys)

    @classmethod
    def read(cls, spark: SparkSession, locations: Locations) -> "Sources":
        """Read the three source tables from storage."""
        tables = ("movies", "credits", "ratings")
        return cls.of(*(read_table(spark, locations, table) for table in tables))

    @property
    def hot_joined_titles(self) -> HotKeys:
        """Hot titles after the join, with row counts estimated as movie rows times rating rows."""
        movie_counts = self.hot_movie_titles
        rating_counts = self.hot_rating_titles
        return {
            key: movie_counts.get(key, 1) * rating_counts.get(key, 1)
            for key in {*movie_counts, *rating_counts}
        }

    def parsed(self, spec: TableSpec) -> "Sources":
        """Parse the raw sources into the spec's fields without filtering any rows."""
        return replace(
            self,
            movies=self.movies.selectExpr(*alias_expressions(spec.movie_fields)),
            credits=summarize_credits(self.credits, keep=["movie_id AS id"]),
            ratings=self.ratings.selectExpr(*alias_expressions(spec.rating_fields)),
        )

    def cleaned(self, spec: TableSpec) -> "Sources":
        """Parse the raw sources, drop rows with nulls and apply the spec's ratings filter."""
        credits_df = self.credits.where(
            all_not_null(["movie_id", "cast_json", "crew_json"])
        )
        return replace(
            self,
            movies=_select_non_null_fields(self.movies, spec.movie_fields),
            credits=drop_rows_with_nulls(
                summarize_credits(credits_df, keep=["movie_id AS id"])
            ),
            ratings=spec.clean_ratings(self.ratings),
        )

    def movies_with_credits(self) -> DataFrame:
        """Inner join the parsed movies to the parsed credits on id."""
        hot_keys = {"hot_left": self.hot_movie_ids, "hot_right": self.hot_credit_ids}
        return salted_join(self.movies, self.credits, ["id"], **hot_keys)

    def with_ratings(self, movies_df: DataFrame) -> DataFrame:
        """Inner join the given movies to the parsed ratings on title."""
        hot_keys = {
            "hot_left": self.hot_movie_titles,
            "hot_right": self.hot_rating_titles,
        }
        return salted_join(movies_df, self.ratings, ["title"], **hot_keys)

    def joined(self) -> DataFrame:
        """Inner join all three parsed sources."""
        return self.with_ratings(self.movies_with_credits())

    def prepared(self, spec: TableSpec) -> DataFrame:
        """Clean and join the raw sources into the table defined by ``spec``."""
        return self.cleaned(spec).joined().selectExpr(*spec.columns)


def _select_non_null_fields(raw_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select ``fields`` and drop rows with nulls.

    Null inputs parse to null, so those rows can be filtered in the scan, before parsing.
    """
    non_null_df = raw_df.where(
        all_not_null(column for column in raw_df.columns if column in fields)
    )
    return drop_rows_with_nulls(non_null_df.selectExpr(*alias_expressions(fields)))


def prepare_catalog(spark: SparkSession, locations: Locations) -> DataFrame:
    """Join the three sources into a movie catalog without nulls, leaving numbers as strings."""
    return Sources.read(spark, locations).prepared(CATALOG)


def prepare_training(spark: SparkSession, locations: Locations) -> DataFrame:
    """Parse and join the three sources, keeping rows with no nulls and a known budget.

    Labels, features and models all derive from this table. Unreported (zero) revenue is retained.
    """
    return Sources.read(spark, locations).prepared(TRAINING)


def read_prepared(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read the training table from the ``prepared`` location if set, otherwise compute it."""
    if path := get_explicit_location(locations, PREPARED):
        stored_df = require_columns(spark.read.parquet(path), TRAINING.columns, path)
        return stored_df.select(*TRAINING.columns)
    return prepare_training(spark, locations)


def parse_top_grossing(top_grossing_df: DataFrame) -> DataFrame:
    """Parse the raw top-grossing list, drop rows with nulls and add the revenue band."""
    fields = {**text_fields("title", "distributor"), **number_fields("world_revenue")}
    parsed_df = drop_rows_with_nulls(
        top_grossing_df.selectExpr(*alias_expressions(fields))
    )
    return parsed_df.selectExpr("*", f"{revenue_band('world_revenue')} AS band")


def top_grossing_catalog(spark: SparkSession, locations: Locations) -> DataFrame:
    """Join the top-grossing list to the catalog on title, adding distributor and revenue band."""
    sources = Sources.read(spark, locations)
    top_grossing_df = read_table(spark, locations, "top_grossing")
    (hot_top_grossing_titles,) = find_hot_keys((top_grossing_df, "title"))
    joined_df = salted_join(
        sources.prepared(TYPED_CATALOG),
        parse_top_grossing(top_grossing_df),
        ["title"],
        hot_left=sources.hot_joined_titles,
        hot_right=hot_top_grossing_titles,
    )
    movie_id, title, *features = TYPED_CATALOG.columns
    return joined_df.selectExpr(
        movie_id, title, "distributor", *features, "world_revenue", "band"
    )


def join_on_id(spark: SparkSession, locations: Locations) -> DataFrame:
    """Join parsed movies to parsed credits on id, without filtering either side."""
    return Sources.read(spark, locations).parsed(TRAINING).movies_with_credits()


def join_on_title(spark: SparkSession, locations: Locations) -> DataFrame:
    """Join unfiltered movies and ratings on title only; duplicate titles fan out."""
    movie_fields = text_fields("id", "title", "release_date")
    rating_fields = text_fields("title_year", "budget", "movie_imdb_link")
    return _join_ratings(spark, locations, movie_fields, rating_fields)


def join_on_title_year(spark: SparkSession, locations: Locations) -> DataFrame:
    """Join movies to ratings on title and year, so that remakes keep their own budgets."""
    movie_fields = {
        **text_fields("id", "title"),
        "release_year": RELEASE_FIELDS["release_year"],
        **number_fields("revenue"),
    }
    rating_fields = {
        "release_year": number_field("title_year"),
        **number_fields("budget"),
    }
    return _join_ratings(spark, locations, movie_fields, rating_fields)


def _join_ratings(
    spark: SparkSession,
    locations: Locations,
    movie_fields: Mapping[str, str],
    rating_fields: Mapping[str, str],
) -> DataFrame:
    """Join movies and ratings on title and on any field present in both mappings."""
    movies_df = read_table(spark, locations, "movies")
    ratings_df = read_table(spark, locations, "ratings")
    hot_movie_titles, hot_rating_titles = find_hot_keys(
        (movies_df, "title"), (ratings_df, RATINGS_TITLE)
    )
    joined_df = salted_join(
        movies_df.selectExpr(*alias_expressions(movie_fields)),
        ratings_df.selectExpr(
            *alias_expressions({"title": RATINGS_TITLE, **rating_fields})
        ),
        ["title", *(name for name in rating_fields if name in movie_fields)],
        hot_left=hot_movie_titles,
        hot_right=hot_rating_titles,
    )
    return joined_df.selectExpr(*{**movie_fields, **rating_fields})
