"""DuckDB SQL equivalents of the jobs in ``steps``."""

from reelgrade.plans.factors_sql import roc_auc_sql
from reelgrade.plans.features_sql import NORMALIZED_LIST, WITH_FEATURES
from reelgrade.plans.grading_sql import GRADED, OUTCOMES, RECORDED_GRADE, with_label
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
from reelgrade.plans.preparation_sql import PREPARE_CATALOG

SELECT_MOVIE_COLUMNS = """
SELECT id, title, release_date, revenue, vote_average, popularity, production_companies FROM movies
"""

DROP_RATING_COLUMNS = "SELECT * EXCLUDE (movie_imdb_link) FROM ratings"

RENAME_CREDIT_COLUMNS = (
    "SELECT * RENAME (movie_id AS id, title AS credits_title) FROM credits"
)

DERIVE_MOVIE_COLUMNS = f"""
SELECT {texts("id", "title")}, {parse_number("id", "BIGINT")} AS movie_id, {parse_numbers("vote_average")},
       {parse_numbers("revenue", sql_type="BIGINT")}, {parse_numbers("popularity")},
       {YEAR} AS release_year, {MONTH} AS release_month
FROM movies
"""

TYPED_RATINGS = f"""
SELECT {RATINGS_TITLE} AS title, {texts("duration", "genres", "content_rating")},
       {parse_numbers("budget", sql_type="BIGINT")}, {parse_numbers("imdb_score", "cast_total_facebook_likes")},
       {parse_numbers("num_voted_users", "num_user_for_reviews")}
FROM ratings
"""

COMPLETE_RATINGS = f"SELECT * FROM ({TYPED_RATINGS}) WHERE COLUMNS(*) IS NOT NULL"

BUDGETED_RATINGS = f"SELECT * FROM ({TYPED_RATINGS}) WHERE budget > 1"

CREDIT_SIZES = f"SELECT movie_id, cast_count, crew_count FROM ({PARSE_CREDITS})"

FIRST_LEAD_GENDERS = f"SELECT movie_id, first_cast_gender FROM ({PARSE_CREDITS})"

SECOND_LEAD_GENDERS = f"SELECT movie_id, second_cast_gender FROM ({PARSE_CREDITS})"

COMPANY_NAME_LISTS = f"""
SELECT id, production_companies, {COMPANY_NAMES} AS company_names FROM movies
"""

RELEASE_YEARS = f"SELECT id, release_date, {YEAR} AS release_year FROM movies"

RELEASE_MONTHS = f"SELECT id, release_date, {MONTH} AS release_month FROM movies"

CLEANED_TITLES = f"SELECT movie_title, {RATINGS_TITLE} AS title FROM ratings"

GENRE_LISTS = """
SELECT movie_title, genres, string_split(nullif(genres, ''), '|') AS genre_list FROM ratings
"""

MOVIE_PROFITS = f"SELECT * EXCLUDE (revenue, profitable) FROM ({OUTCOMES})"

SORT_BY_PROFIT = f"""
SELECT profit_rank, * EXCLUDE (profit_rank, revenue, profitable, grade, c) FROM ({GRADED})
"""

PREVIEW_CATALOG = f"""
SELECT * FROM ({PREPARE_CATALOG}) ORDER BY title, COLUMNS(* EXCLUDE (title)) LIMIT 20
"""

COUNT_PREPARED = (
    f"SELECT count(*) AS n_rows, count(*) // 5 AS grade_size FROM ({OUTCOMES})"
)

COUNT_PROFITABLE = f"""
SELECT count(*) AS n_rows, count(*) FILTER (revenue > budget) AS n_profitable FROM ({OUTCOMES})
"""

GRADE_LABELS = (
    f"SELECT grade, label, count(*) AS n_rows FROM ({with_label(GRADED)}) GROUP BY ALL"
)

NORMALIZED_NUMBERS = f"""{WITH_FEATURES}
SELECT movie_id, {NORMALIZED_LIST} AS features FROM (
    SELECT profit_rank, movie_id, list(value ORDER BY slot) AS items, sum(abs(value)) AS norm
    FROM scaled WHERE slot < 12 GROUP BY ALL)
"""

RECORDED_GRADE_ACCURACY = f"""
SELECT count(*) AS n_rows, avg((grade = {RECORDED_GRADE})::INTEGER) AS accuracy FROM ({GRADED})
"""

VOTE_AUC_BY_YEAR = roc_auc_sql(
    f"SELECT release_year, num_voted_users AS x, profitable FROM ({OUTCOMES})",
    "release_year",
)
