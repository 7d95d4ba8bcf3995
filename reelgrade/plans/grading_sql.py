"""DuckDB SQL equivalents of the ``grading`` jobs."""

from reelgrade.plans.parsing_sql import PARSE_MOVIES
from reelgrade.plans.preparation_sql import PREPARE_TRAINING, band

OUTCOMES = f"""
SELECT *, revenue - budget AS profit, (revenue > budget)::INTEGER AS profitable
FROM ({PREPARE_TRAINING})
"""

GRADED = f"""
SELECT *, row_number() OVER ranking - 1 AS profit_rank,
       chr(64 + (ntile(5) OVER ranking)::INTEGER) AS grade, count(*) OVER () // 5 AS c
FROM ({OUTCOMES})
WINDOW ranking AS (
    ORDER BY profit DESC, movie_id, budget, cast_count, cast_total_facebook_likes, content_rating,
             crew_count, duration, first_cast_gender, genres, imdb_score, num_user_for_reviews,
             num_voted_users, popularity, release_month, release_year, revenue, second_cast_gender,
             title, vote_average)
"""

RECORDED_GRADE = """
CASE WHEN profit >= 103862963 THEN 'A' WHEN profit >= 28850000 THEN 'B'
     WHEN profit >= 321508 THEN 'C' WHEN profit >= -98008 THEN 'D' ELSE 'E' END
"""


def with_label(graded_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (size), (dense_rank() OVER (ORDER BY size DESC, grade) - 1)::INTEGER AS label
    FROM (SELECT *, count(*) OVER (PARTITION BY grade) AS size FROM ({graded_sql}))
    """


GLOBAL_RANK = f"""
SELECT profit_rank, movie_id, title, budget, num_voted_users, profit FROM ({GRADED})
"""

TOP_PROFIT_MOVIES = f"""
SELECT (profit_rank + 1)::INTEGER AS place, movie_id, title, release_year, revenue, budget, profit
FROM ({GRADED}) WHERE profit_rank < 20
"""

PROFIT_GRADE = f"SELECT profit_rank, movie_id, profit, grade FROM ({GRADED})"

PROFIT_GRADE_GAPPED = with_label(f"""
SELECT profit_rank, movie_id, profit,
       CASE WHEN profit_rank // (c + 1) < 4 AND profit_rank % (c + 1) < c
            THEN chr(65 + (profit_rank // (c + 1))::INTEGER) ELSE 'E' END AS grade
FROM ({GRADED})
""")

GRADE_PROFIT_RANGES = f"""
SELECT grade, count(*) AS n_rows, min(profit) AS min_profit, max(profit) AS max_profit
FROM ({GRADED}) GROUP BY grade
"""

GRADE_BOUNDARIES = f"""
SELECT profit_rank, profit FROM ({GRADED})
WHERE profit_rank IN (
    0, c - 1, c + 1, 2 * c + 1, 2 * c + 2, 3 * c + 2, 3 * c + 3, 4 * c + 3, 5 * c - 1)
"""

GRADE_BY_RECORDED_RANGES = f"""
SELECT {RECORDED_GRADE} AS recorded_grade, grade, count(*) AS n_rows,
       min(profit) AS min_profit, max(profit) AS max_profit
FROM ({GRADED}) GROUP BY ALL
"""

PROFITABLE_FLAG = f"SELECT movie_id, revenue, budget, profitable FROM ({OUTCOMES})"

REVENUE_BAND = f"SELECT id, revenue, {band('revenue')} AS band FROM ({PARSE_MOVIES})"
