"""DuckDB SQL equivalents of the jobs in ``updates``."""

from reelgrade.plans.grading_sql import GRADED

_MOVIE_COLUMNS = (
    "id, title, release_date, revenue, vote_average, popularity, production_companies"
)
_BEST_GRADES = f"SELECT movie_id, min(grade) AS grade FROM ({GRADED}) GROUP BY movie_id"

NEWEST_UPDATES = """
SELECT * FROM movie_updates WHERE id != ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1
"""

UPSERT_MOVIES = f"""
SELECT {_MOVIE_COLUMNS}, update_id FROM ({NEWEST_UPDATES})
UNION ALL
SELECT {_MOVIE_COLUMNS}, NULL FROM movies ANTI JOIN ({NEWEST_UPDATES}) USING (id)
"""

REGRADE_AFTER_UPDATES = f"""
WITH merged AS ({UPSERT_MOVIES}),
earlier AS ({_BEST_GRADES}),
later AS (WITH movies AS (SELECT * FROM merged) {_BEST_GRADES})
SELECT coalesce(earlier.grade, 'none') AS old_grade, coalesce(later.grade, 'none') AS new_grade,
       count(*) AS n_movies
FROM earlier FULL JOIN later USING (movie_id) GROUP BY ALL
"""
