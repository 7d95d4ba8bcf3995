"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from reelgrade.plans.parsing_sql import (
    COMPANY_NAMES,
    MONTH,
    PARSE_CREDITS,
    RATINGS_TITLE,
    YEAR,
    parse_number,
    parse_numbers,
    texts,
)

MOVIES_CREDITS_JOIN = (
    f"movies JOIN ({PARSE_CREDITS}) AS people ON movies.id = people.movie_id"
)
RATINGS_TITLE_JOIN = f"ratings ON nullif(movies.title, '') = {RATINGS_TITLE}"

PREPARE_CATALOG = f"""
SELECT * FROM (
    SELECT id AS movie_id, title, {COMPANY_NAMES} AS production_companies,
           {texts("vote_average", "revenue")}, {YEAR} AS release_year, {MONTH} AS release_month,
           cast_count, crew_count, first_cast_gender, second_cast_gender,
           {texts("duration", "genres", "cast_total_facebook_likes", "content_rating")},
           {texts("budget", "imdb_score", "movie_facebook_likes")}
    FROM {MOVIES_CREDITS_JOIN} JOIN {RATINGS_TITLE_JOIN}
) WHERE COLUMNS(*) IS NOT NULL
"""

TYPED_JOINED_ROWS = f"""
SELECT {parse_number("id", "BIGINT")} AS movie_id, title, {parse_numbers("vote_average")},
       {parse_numbers("revenue", sql_type="BIGINT")}, {parse_numbers("popularity")},
       {YEAR} AS release_year, {MONTH} AS release_month,
       cast_count, crew_count, first_cast_gender, second_cast_gender, {texts("duration", "genres")},
       {parse_numbers("num_voted_users", "cast_total_facebook_likes", "num_user_for_reviews")},
       {texts("content_rating")}, {parse_numbers("budget", sql_type="BIGINT")}, {parse_numbers("imdb_score")},
       id, {texts("movie_imdb_link")}
FROM {MOVIES_CREDITS_JOIN} JOIN {RATINGS_TITLE_JOIN}
"""

COMPLETE_JOINED_ROWS = f"""
SELECT * FROM (SELECT * EXCLUDE (id, movie_imdb_link) FROM ({TYPED_JOINED_ROWS}))
WHERE COLUMNS(*) IS NOT NULL
"""

PREPARE_TRAINING = f"SELECT * FROM ({COMPLETE_JOINED_ROWS}) WHERE budget > 1"


def band(revenue: str) -> str:
    unclamped = f"1 + floor(({revenue}::HUGEINT - 81000000) / 200000000)"
    return f"CASE WHEN {revenue} IS NOT NULL THEN least(10, greatest(1, {unclamped}))::INTEGER END"


TOP_GROSSING_CATALOG = f"""
SELECT *, {band("world_revenue")} AS band FROM (
    SELECT movie_id, title, {texts("distributor")}, genres, {parse_numbers("duration")},
           release_year, release_month, {parse_numbers("budget", sql_type="BIGINT")},
           cast_count, crew_count, first_cast_gender, second_cast_gender,
           {parse_numbers("vote_average", "imdb_score")}, content_rating,
           {parse_numbers("cast_total_facebook_likes", "movie_facebook_likes")},
           {parse_numbers("world_revenue", sql_type="BIGINT")}
    FROM ({PREPARE_CATALOG}) JOIN top_grossing USING (title)
) WHERE COLUMNS(*) IS NOT NULL
"""

JOIN_ON_ID = f"""
SELECT id, {texts("title")}, {parse_number("id", "BIGINT")} AS movie_id, {parse_numbers("vote_average")},
       {parse_numbers("revenue", sql_type="BIGINT")}, {parse_numbers("popularity")},
       {YEAR} AS release_year, {MONTH} AS release_month,
       cast_count, crew_count, first_cast_gender, second_cast_gender
FROM {MOVIES_CREDITS_JOIN}
"""

JOIN_ON_TITLE = f"""
SELECT {texts("id", "title", "release_date", "title_year", "budget", "movie_imdb_link")}
FROM movies JOIN {RATINGS_TITLE_JOIN}
"""

JOIN_ON_TITLE_YEAR = f"""
SELECT {texts("id", "title")}, {YEAR} AS release_year,
       {parse_numbers("revenue", "budget", sql_type="BIGINT")}
FROM movies JOIN {RATINGS_TITLE_JOIN} AND {YEAR} = {parse_number("title_year")}
"""
