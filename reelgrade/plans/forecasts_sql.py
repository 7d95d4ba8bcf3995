"""DuckDB SQL equivalents of the ``forecasts`` plans that need no trained model."""

from reelgrade.plans.features import MOVIE_FEATURES
from reelgrade.plans.features_sql import UNPIVOT_NUMERIC, WITH_FEATURES
from reelgrade.plans.parsing_sql import (
    MONTH,
    CREDIT_SUMMARY_COLUMNS,
    YEAR,
    parse_numbers,
    texts,
)
from reelgrade.plans.preparation_sql import PREPARE_TRAINING

_NUMERIC_COLUMNS = ", ".join(MOVIE_FEATURES.numeric)

SCORABLE_SUBMISSIONS = f"""
SELECT DISTINCT * FROM (
    SELECT submission_id, {YEAR} AS release_year, {MONTH} AS release_month, {CREDIT_SUMMARY_COLUMNS},
           {parse_numbers("vote_average", "popularity", "num_voted_users", "cast_total_facebook_likes")},
           {parse_numbers("num_user_for_reviews", "imdb_score")}, {parse_numbers("budget", sql_type="BIGINT")},
           {texts("genres", "content_rating")}
    FROM submissions
) WHERE COLUMNS(*) IS NOT NULL
"""

ENCODE_NEW_ROWS = f"""{WITH_FEATURES},
scorable AS MATERIALIZED ({SCORABLE_SUBMISSIONS}),
encoded AS (
    SELECT submission_id, slot, feature, if(spread = 0, 0, x / spread) AS value
    FROM (SELECT submission_id, {UNPIVOT_NUMERIC} FROM scorable) JOIN quartiles USING (slot, feature)
    UNION ALL
    SELECT submission_id, 12 + category_index, 'content_rating=' || content_rating, 1
    FROM scorable JOIN rating_index USING (content_rating)
    UNION ALL
    SELECT DISTINCT submission_id, 12 + (SELECT count(*) FROM rating_index) + genre_index,
           'genres=' || genre, 1
    FROM (SELECT submission_id, unnest(string_split(genres, '|')) AS genre FROM scorable)
    JOIN genre_index USING (genre)
)
SELECT submission_id, slot::INTEGER AS slot, feature,
       value / sum(abs(value)) OVER (PARTITION BY submission_id) AS value
FROM encoded WHERE value != 0
"""

FEATURE_DRIFT = f"""
WITH both_groups AS (
    SELECT {_NUMERIC_COLUMNS}, 1 AS old, 0 AS new FROM ({PREPARE_TRAINING})
    UNION ALL SELECT {_NUMERIC_COLUMNS}, 0, 1 FROM ({SCORABLE_SUBMISSIONS})
), shares AS (
    SELECT *, sum(old) OVER up_to / nullif(sum(old) OVER whole, 0) AS old_share,
           sum(new) OVER up_to / nullif(sum(new) OVER whole, 0) AS new_share,
           min(x) FILTER (old = 1) OVER whole AS low, max(x) FILTER (old = 1) OVER whole AS high
    FROM both_groups UNPIVOT (x FOR feature IN ({_NUMERIC_COLUMNS}))
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (old = 1) AS n_prepared, count(*) FILTER (new = 1) AS n_new,
       max(abs(old_share - new_share)) AS distance,
       if(distance IS NULL, NULL, count(*) FILTER (x < low OR x > high)) AS n_outside
FROM (SELECT unnest({list(MOVIE_FEATURES.numeric)}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature
"""
