"""Parsing expressions for the raw string columns, and jobs that each parse a single source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelgrade.functions.json_arrays import (
    json_genders,
    json_length,
    json_names,
    known_code_at,
)
from reelgrade.functions.numbers import extract_month, parse_integer, extract_year
from reelgrade.functions.text import blank_to_null, clean_title, join_list, split_list
from reelgrade.operators.rows import alias_expressions
from reelgrade.sources.tables import Locations, read_table

# IDs and monetary amounts are parsed as bigint; all other numeric columns as int.
_BIGINT_COLUMNS = {"id", "movie_id", "revenue", "world_revenue", "budget"}

RELEASE_FIELDS = {
    "release_year": extract_year("release_date"),
    "release_month": extract_month("release_date"),
}
COMPANY_LIST = json_names("production_companies")
COMPANY_NAMES = join_list(COMPANY_LIST)
RATINGS_TITLE = clean_title("movie_title")


def number_field(column: str) -> str:
    """Build an expression that parses a string column as int or bigint, based on its name."""
    return parse_integer(column, "bigint" if column in _BIGINT_COLUMNS else "int")


def number_fields(*columns: str) -> dict[str, str]:
    """Map each column name to an expression that parses it as an integer."""
    return {column: number_field(column) for column in columns}


def text_fields(*columns: str) -> dict[str, str]:
    """Map each column name to an expression that converts empty strings to null."""
    return {column: blank_to_null(column) for column in columns}


def summarize_credits(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Reduce ``cast_json`` and ``crew_json`` to their sizes and the genders of the two leads.

    These columns make up most of the input size, so each is parsed once, before any join.
    """
    return df.selectExpr("*", f"{json_genders('cast_json')} AS _genders").selectExpr(
        *keep,
        "array_size(_genders) AS cast_count",
        f"{json_length('crew_json')} AS crew_count",
        f"{known_code_at('_genders', 0)} AS first_cast_gender",
        f"{known_code_at('_genders', 1)} AS second_cast_gender",
    )


def parse_movies(spark: SparkSession, locations: Locations) -> DataFrame:
    """Parse each movie's release year and month, integer columns and concatenated company names."""
    fields = {
        **text_fields("id", "title"),
        **RELEASE_FIELDS,
        **number_fields("revenue", "vote_average", "popularity"),
        "company_names": COMPANY_NAMES,
    }
    parsed_df = read_table(spark, locations, "movies").selectExpr(
        *alias_expressions(fields)
    )
    return parsed_df.selectExpr(
        "*", "replace(company_names, '/', '') AS company_names_no_slash"
    )


def parse_credits(spark: SparkSession, locations: Locations) -> DataFrame:
    """Parse each credits row into its cast and crew counts and the genders of the two leads."""
    credits_df = read_table(spark, locations, "credits")
    return summarize_credits(
        credits_df, keep=alias_expressions(text_fields("movie_id"))
    )


def parse_ratings(spark: SparkSession, locations: Locations) -> DataFrame:
    """Prune the wide ratings table, clean titles, split genres and parse numeric columns."""
    fields = {
        "title": RATINGS_TITLE,
        "genre_list": split_list("genres"),
        **text_fields("content_rating"),
        **number_fields(
            "budget",
            "duration",
            "imdb_score",
            "cast_total_facebook_likes",
            "movie_facebook_likes",
            "num_user_for_reviews",
            "num_voted_users",
        ),
    }
    return read_table(spark, locations, "ratings").selectExpr(
        *alias_expressions(fields)
    )
