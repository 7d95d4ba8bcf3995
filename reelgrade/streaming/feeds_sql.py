"""DuckDB SQL equivalents of the jobs in ``feeds``, once all input has been processed."""

from reelgrade.plans.parsing_sql import parse_numbers
from reelgrade.plans.preparation_sql import PREPARE_TRAINING, band
from reelgrade.plans.updates_sql import NEWEST_UPDATES


def _unpivot_categories(table: str) -> str:
    return f"""
    SELECT *, 'content_rating' AS source_column, content_rating AS category
    FROM {table} WHERE content_rating != ''
    UNION ALL
    SELECT *, 'genres', unnest(string_split(genres, '|')) FROM {table} WHERE genres != ''
    """


STREAM_TRAINING_ROWS = PREPARE_TRAINING

STREAM_UNSEEN_CATEGORIES = f"""
WITH prepared AS MATERIALIZED ({PREPARE_TRAINING})
SELECT submitted_at::DATE AS submitted_day, source_column, category,
       count(DISTINCT submission_id) AS n_submissions
FROM ({_unpivot_categories("submissions")})
ANTI JOIN ({_unpivot_categories("prepared")}) USING (source_column, category)
GROUP BY ALL
"""

STREAM_REVENUE_BANDS = f"""
SELECT coalesce({band("revenue")}, 0) AS band, count(*) AS n_movies,
       sum(revenue)::BIGINT AS total_revenue
FROM (SELECT {parse_numbers("revenue", sql_type="BIGINT")} FROM ({NEWEST_UPDATES})) GROUP BY ALL
"""
