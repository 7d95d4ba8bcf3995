"""DuckDB reference queries for the jobs in ``audits``."""

from reelgrade.plans.parsing_sql import (
    COMPANY_LIST,
    MONTH,
    RATINGS_TITLE,
    YEAR,
    json_array,
    parse_number,
)
from reelgrade.plans.preparation_sql import (
    COMPLETE_JOINED_ROWS,
    MOVIES_CREDITS_JOIN,
    PREPARE_TRAINING,
    TYPED_JOINED_ROWS,
)

_PARSE_EXPRESSIONS = (
    ("movies", "id", parse_number("id", "BIGINT")),
    ("movies", "title", "title"),
    ("movies", "release_date", f"{YEAR} + {MONTH}"),
    ("movies", "revenue", parse_number("revenue", "BIGINT")),
    ("movies", "vote_average", parse_number("vote_average")),
    ("movies", "popularity", parse_number("popularity")),
    ("movies", "production_companies", json_array("production_companies")),
    ("credits", "movie_id", parse_number("movie_id", "BIGINT")),
    ("credits", "cast_json", json_array("cast_json")),
    ("credits", "crew_json", json_array("crew_json")),
    ("ratings", "movie_title", "movie_title"),
    ("ratings", "genres", "genres"),
    ("ratings", "content_rating", "content_rating"),
    ("ratings", "budget", parse_number("budget", "BIGINT")),
    ("ratings", "duration", parse_number("duration")),
    ("ratings", "imdb_score", parse_number("imdb_score")),
    ("ratings", "cast_total_facebook_likes", parse_number("cast_total_facebook_likes")),
    ("ratings", "movie_facebook_likes", parse_number("movie_facebook_likes")),
    ("ratings", "num_user_for_reviews", parse_number("num_user_for_reviews")),
    ("ratings", "num_voted_users", parse_number("num_voted_users")),
)

SOURCE_QUALITY_REPORT = "UNION ALL".join(f"""
    SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER (coalesce({column}, '') = '') AS n_missing,
           count(*) FILTER ({column} != '' AND ({parse_expr}) IS NULL) AS n_unusable
    FROM {source}
    """ for source, column, parse_expr in _PARSE_EXPRESSIONS)

PREPARATION_FUNNEL = f"""
SELECT 1 AS stage_number, 'movies' AS stage, count(*) AS n_rows FROM movies
UNION ALL SELECT 2, 'credits', count(*) FROM credits
UNION ALL SELECT 3, 'ratings', count(*) FROM ratings
UNION ALL SELECT 4, 'joined_on_id', count(*) FROM {MOVIES_CREDITS_JOIN}
UNION ALL SELECT 5, 'joined_on_title', count(*) FROM ({TYPED_JOINED_ROWS})
UNION ALL SELECT 6, 'complete', count(*) FROM ({COMPLETE_JOINED_ROWS})
UNION ALL SELECT 7, 'budget_above_one', count(*) FROM ({PREPARE_TRAINING})
"""

REJECTED_ROWS = f"""
WITH triples AS MATERIALIZED (SELECT row_number() OVER () AS triple, * FROM ({TYPED_JOINED_ROWS})),
missing AS (
    SELECT triple, string_agg(name, ',' ORDER BY name) AS names
    FROM (SELECT triple, COLUMNS(* EXCLUDE (triple, id, movie_imdb_link)) IS NULL FROM triples)
    UNPIVOT (is_null FOR name IN (COLUMNS(* EXCLUDE (triple))))
    WHERE is_null GROUP BY triple
)
SELECT id, title, movie_imdb_link, coalesce(names, 'low_budget') AS reasons
FROM triples LEFT JOIN missing USING (triple)
WHERE names IS NOT NULL OR budget <= 1
"""


def _key_counts(join_name: str, left_key: str, right_key: str, right_table: str) -> str:
    return f"""
    SELECT '{join_name}' AS join_name, join_key,
           coalesce(lefts.n, 0) AS n_left, coalesce(rights.n, 0) AS n_right
    FROM (SELECT {left_key} AS join_key, count(*) AS n FROM movies GROUP BY 1) AS lefts
    FULL JOIN (SELECT {right_key} AS join_key, count(*) AS n FROM {right_table} GROUP BY 1) AS rights
    USING (join_key)
    """


JOIN_KEY_AUDIT = f"""
SELECT *, n_left * n_right AS n_pairs,
       if(n_right = 0, 'left_only', if(n_left = 0, 'right_only', 'multiplied')) AS problem
FROM ({_key_counts("id", "id", "movie_id", "credits")}
      UNION ALL {_key_counts("title", "title", RATINGS_TITLE, "ratings")})
WHERE join_key != '' AND n_left * n_right != 1
"""


def _normalize_title(title: str) -> str:
    return f"lower(trim(regexp_replace(replace({title}, chr(160), ' '), ' +', ' ', 'g'), ' '))"


TITLE_NEAR_MISSES = f"""
SELECT title, ratings_title, n_movie_rows, n_ratings_rows
FROM (SELECT title, count(*) AS n_movie_rows FROM movies GROUP BY 1)
JOIN (SELECT {RATINGS_TITLE} AS ratings_title, count(*) AS n_ratings_rows FROM ratings GROUP BY 1)
ON {_normalize_title("title")} = {_normalize_title("ratings_title")}
WHERE title != ratings_title AND {_normalize_title("title")} != ''
"""

# The exact counts that ``approx_distinct_counts`` estimates.
EXACT_DISTINCT_COUNTS = f"""
SELECT field, count(*) AS n_values, count(DISTINCT value) AS n_distinct FROM (
    SELECT 'id' AS field, id AS value FROM movies
    UNION ALL SELECT 'title', title FROM movies
    UNION ALL SELECT 'company', unnest({COMPANY_LIST}) FROM movies
    UNION ALL SELECT 'ratings_title', {RATINGS_TITLE} FROM ratings
    UNION ALL SELECT 'content_rating', content_rating FROM ratings
    UNION ALL SELECT 'genre', unnest(string_split(genres, '|')) FROM ratings
) WHERE value != '' GROUP BY field
"""
