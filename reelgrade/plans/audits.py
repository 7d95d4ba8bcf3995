"""Jobs that audit source data quality and show where preparation drops or duplicates rows."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.functions.json_arrays import json_length
from reelgrade.functions.text import normalize_title, split_list
from reelgrade.operators.joins import salted_join
from reelgrade.operators.rows import all_not_null, drop_rows_with_nulls
from reelgrade.operators.statistics import estimate_distinct
from reelgrade.plans.parsing import (
    COMPANY_LIST,
    RATINGS_TITLE,
    RELEASE_FIELDS,
    number_fields,
)
from reelgrade.plans.preparation import KNOWN_BUDGET, TRAINING, Sources
from reelgrade.sources.tables import Locations, read_table

# For each column that preparation uses, an expression that is null when parsing fails.
_PARSE_EXPRESSIONS = {
    "movies": {
        "title": "title",
        "release_date": " + ".join(RELEASE_FIELDS.values()),
        "production_companies": json_length("production_companies"),
        **number_fields("id", "revenue", "vote_average", "popularity"),
    },
    "credits": {
        "cast_json": json_length("cast_json"),
        "crew_json": json_length("crew_json"),
        **number_fields("movie_id"),
    },
    "ratings": {
        **{column: column for column in ("movie_title", "genres", "content_rating")},
        **number_fields(
            "budget", "duration", "imdb_score", "cast_total_facebook_likes"
        ),
        **number_fields(
            "movie_facebook_likes", "num_user_for_reviews", "num_voted_users"
        ),
    },
}


def source_quality_report(spark: SparkSession, locations: Locations) -> DataFrame:
    """Count the missing and unparseable values in each column that preparation uses."""
    reports = (
        _cell_counts(read_table(spark, locations, source), source, parse_exprs)
        for source, parse_exprs in _PARSE_EXPRESSIONS.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _cell_counts(
    raw_df: DataFrame, source: str, parse_exprs: Mapping[str, str]
) -> DataFrame:
    count_structs = ", ".join(
        f"""struct(
            '{column}' AS column_name,
            count(*) AS n_rows,
            count(*) - count_if({column} != '') AS n_missing,
            count_if({column} != '' AND ({parse_expr}) IS NULL) AS n_unusable)"""
        for column, parse_expr in parse_exprs.items()
    )
    counts = raw_df.selectExpr(f"array({count_structs}) AS counts")
    return counts.selectExpr(f"'{source}' AS source", "inline(counts)")


def preparation_funnel(spark: SparkSession, locations: Locations) -> DataFrame:
    """Count the rows remaining after each stage of ``prepare_training``.

    Avoids the full three-way join by counting credits and ratings per join key and multiplying.
    """
    raw = Sources.read(spark, locations)
    parsed = raw.parsed(TRAINING)
    movies, credits, ratings = (
        df.selectExpr("*", f"{all_not_null(df.columns)} AS complete")
        for df in (parsed.movies, parsed.credits, parsed.ratings)
    )
    credits_by_id = credits.groupBy("id").agg(
        F.expr("count(*) AS credits"), F.expr("count_if(complete) AS complete_credits")
    )
    ratings_by_title = ratings.groupBy("title").agg(
        F.expr("count(*) AS ratings"),
        F.expr("count_if(complete) AS complete_ratings"),
        F.expr(f"count_if(complete AND {KNOWN_BUDGET}) AS budgeted_ratings"),
    )
    joined = salted_join(movies, credits_by_id, ["id"], hot_left=raw.hot_movie_ids)
    joined = salted_join(
        joined, ratings_by_title, ["title"], "left", hot_left=raw.hot_movie_titles
    )
    stages = [
        raw.movies.selectExpr("1", "'movies'", "count(*)"),
        raw.credits.selectExpr("2", "'credits'", "count(*)"),
        raw.ratings.selectExpr("3", "'ratings'", "count(*)"),
        joined.selectExpr(
            """stack(4,
                4, 'joined_on_id', sum(credits),
                5, 'joined_on_title', sum(credits * ratings),
                6, 'complete', sum(int(complete) * complete_credits * complete_ratings),
                7, 'budget_above_one', sum(int(complete) * complete_credits * budgeted_ratings))"""
        ),
    ]
    return (
        reduce(DataFrame.union, stages)
        .toDF("stage_number", "stage", "n_rows")
        .fillna(0)
    )


def rejected_rows(spark: SparkSession, locations: Locations) -> DataFrame:
    """List the joined rows that ``prepare_training`` drops, with their rejection reasons.

    The reasons are the names of the null columns or, if there are none, 'low_budget'.
    """
    fields = {
        **TRAINING.rating_fields,
        "movie_imdb_link": "nullif(movie_imdb_link, '')",
    }
    spec_with_links = replace(TRAINING, rating_fields=fields)
    joined = Sources.read(spark, locations).parsed(spec_with_links).joined()
    columns = sorted(TRAINING.columns)
    null_column_names = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in columns
    )
    return (
        joined.selectExpr("*", f"concat_ws(',', {null_column_names}) AS missing")
        .where(f"missing != '' OR NOT ({KNOWN_BUDGET})")
        .selectExpr(
            "id",
            "title",
            "movie_imdb_link",
            "if(missing = '', 'low_budget', missing) AS reasons",
        )
    )


def join_key_audit(spark: SparkSession, locations: Locations) -> DataFrame:
    """Find join keys that are unmatched or cause fan-out in the ID and title joins."""
    movies, credits, ratings = (
        read_table(spark, locations, table)
        for table in ("movies", "credits", "ratings")
    )
    join_keys = (
        movies.selectExpr("stack(2, 'id', id, true, 'title', title, true)")
        .union(credits.selectExpr("'id'", "movie_id", "false"))
        .union(ratings.selectExpr("'title'", RATINGS_TITLE, "false"))
        .toDF("join_name", "join_key", "is_left")
    )
    return (
        join_keys.where("join_key != ''")
        .groupBy("join_name", "join_key")
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
        .where("n_left != 1 OR n_right != 1")
        .selectExpr(
            "*",
            "n_left * n_right AS n_pairs",
            """CASE WHEN n_right = 0 THEN 'left_only' WHEN n_left = 0 THEN 'right_only'
               ELSE 'multiplied' END AS problem""",
        )
    )


def title_near_misses(spark: SparkSession, locations: Locations) -> DataFrame:
    """Find title pairs that fail an exact match only because of case or whitespace."""

    def count_title_variants(
        table: str, title_expr: str, title_column: str, count_column: str
    ) -> DataFrame:
        titles = read_table(spark, locations, table).selectExpr(
            f"{title_expr} AS {title_column}"
        )
        counts = titles.groupBy(title_column).agg(F.expr(f"count(*) AS {count_column}"))
        normalized = drop_rows_with_nulls(
            counts.selectExpr("*", f"{normalize_title(title_column)} AS folded")
        )
        return normalized.where("folded != ''")

    movie_titles = count_title_variants("movies", "title", "title", "n_movie_rows")
    rating_titles = count_title_variants(
        "ratings", RATINGS_TITLE, "ratings_title", "n_ratings_rows"
    )
    return (
        movie_titles.join(rating_titles, "folded")
        .where("title != ratings_title")
        .select("title", "ratings_title", "n_movie_rows", "n_ratings_rows")
    )


def approx_distinct_counts(spark: SparkSession, locations: Locations) -> DataFrame:
    """Estimate the number of distinct join keys and categories in the raw sources."""
    movie_fields = {"id": "array(id)", "title": "array(title)", "company": COMPANY_LIST}
    rating_fields = {
        "ratings_title": f"array({RATINGS_TITLE})",
        "content_rating": "array(content_rating)",
        "genre": split_list("genres"),
    }
    movie_counts = estimate_distinct(
        read_table(spark, locations, "movies"), movie_fields
    )
    rating_counts = estimate_distinct(
        read_table(spark, locations, "ratings"), rating_fields
    )
    return movie_counts.union(rating_counts)
