"""Schemas of the source tables. Extra columns in a file are ignored."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MOVIE_COLUMNS = (
    "id",
    "title",
    "release_date",
    "revenue",
    "vote_average",
    "popularity",
    "production_companies",
)

# Exports name the two JSON columns differently; ``cast`` is a reserved word in SQL.
COLUMN_ALIASES = {"cast": "cast_json", "crew": "crew_json"}
# No job requires these columns, so a source may omit them.
OPTIONAL_COLUMNS = ("vote_count", "overview")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _event_fields(id_column: str, time_column: str) -> list[StructField]:
    return [
        StructField(id_column, LongType()),
        StructField(time_column, TimestampNTZType()),
    ]


_RATING_FIELDS = _string_fields(
    "genres",
    "content_rating",
    "budget",
    "imdb_score",
    "cast_total_facebook_likes",
    "num_user_for_reviews",
    "num_voted_users",
)

SCHEMAS = {
    "movies": StructType(_string_fields(*MOVIE_COLUMNS, "vote_count", "overview")),
    "credits": StructType(
        _string_fields("movie_id", "title", "cast_json", "crew_json")
    ),
    "ratings": StructType(
        _string_fields("movie_title")
        + _RATING_FIELDS
        + _string_fields(
            "movie_facebook_likes", "duration", "title_year", "movie_imdb_link"
        )
    ),
    "top_grossing": StructType(_string_fields("title", "distributor", "world_revenue")),
    "submissions": StructType(
        _event_fields("submission_id", "submitted_at")
        + _string_fields(
            "title",
            "release_date",
            "vote_average",
            "popularity",
            "cast_json",
            "crew_json",
        )
        + _RATING_FIELDS
    ),
    "movie_updates": StructType(
        _event_fields("update_id", "updated_at") + _string_fields(*MOVIE_COLUMNS)
    ),
}
