"""DuckDB SQL equivalents of the ``features`` plans."""

from reelgrade.plans.grading_sql import GRADED, with_label
from reelgrade.plans.preparation_sql import PREPARE_CATALOG, PREPARE_TRAINING

NUMERIC = (
    "vote_average",
    "popularity",
    "release_year",
    "release_month",
    "crew_count",
    "first_cast_gender",
    "second_cast_gender",
    "num_voted_users",
    "cast_total_facebook_likes",
    "num_user_for_reviews",
    "budget",
    "imdb_score",
)
UNPIVOT_NUMERIC = f"""
unnest(range(12)) AS slot, unnest({list(NUMERIC)}) AS feature, unnest([{", ".join(NUMERIC)}]) AS x
"""

# The ``cells`` CTE holds the assembled vectors in long format: one row per prepared row and slot.
WITH_FEATURES = f"""
WITH graded AS MATERIALIZED ({with_label(GRADED)}),
rating_index AS (
    SELECT content_rating, count(*) AS n_rows,
           (row_number() OVER (ORDER BY n_rows DESC, content_rating) - 1)::INTEGER AS category_index
    FROM graded GROUP BY content_rating
),
genre_index AS (
    SELECT genre, count(*) AS occurrences, count(DISTINCT profit_rank) AS n_rows,
           (row_number() OVER (ORDER BY occurrences DESC, genre) - 1)::INTEGER AS genre_index
    FROM (SELECT profit_rank, unnest(string_split(genres, '|')) AS genre FROM graded) GROUP BY genre
),
categories AS (
    SELECT list_transform(ratings, lambda name: (name = content_rating)::INTEGER) AS rating_flags,
           list_transform(known, lambda name: (name IN string_split(genres, '|'))::INTEGER)
               AS genre_flags,
           {list(NUMERIC)} || list_transform(ratings, lambda name: 'content_rating=' || name)
               || list_transform(known, lambda name: 'genres=' || name) AS names,
           *
    FROM (
        SELECT (SELECT list(content_rating ORDER BY category_index) FROM rating_index)[:-2]
                   AS ratings,
               (SELECT list(genre ORDER BY genre_index) FROM genre_index) AS known, *
        FROM graded)
),
assembled AS (
    SELECT *, [{", ".join(NUMERIC)}] || rating_flags || genre_flags AS features FROM categories
),
cells AS (
    SELECT profit_rank, movie_id, grade, label, unnest(range(len(names)))::INTEGER AS slot,
           unnest(names) AS feature, unnest(features) AS x
    FROM assembled
),
quartiles AS (
    SELECT slot, feature,
           list(x ORDER BY x)[ceil(0.25 * count(*))::BIGINT] AS lower_quartile,
           list(x ORDER BY x)[ceil(0.75 * count(*))::BIGINT] AS upper_quartile,
           upper_quartile - lower_quartile AS spread
    FROM cells GROUP BY slot, feature
),
scaled AS (
    SELECT cells.*, if(spread = 0, 0, x / spread) AS value FROM cells JOIN quartiles USING (slot)
)
"""

TRAIN_TEST_SPLIT = f"""
SELECT movie_id, revenue, budget,
       if(('0x' || md5('42:' || movie_id)[:8])::BIGINT % 100 < 80, 'train', 'test') AS split
FROM ({PREPARE_TRAINING})
"""

INDEX_CATEGORY = f"{WITH_FEATURES} SELECT * FROM rating_index"

CATEGORY_VOCABULARY = f"{WITH_FEATURES} SELECT * FROM genre_index"

ONE_HOT = f"""{WITH_FEATURES}
SELECT movie_id, content_rating, rating_flags AS indicators FROM categories
"""

MULTI_HOT = f"{WITH_FEATURES} SELECT movie_id, genres, genre_flags AS indicators FROM categories"

COMPANY_MULTI_HOT = f"""
WITH entries AS MATERIALIZED (SELECT row_number() OVER () AS entry, * FROM ({PREPARE_CATALOG})),
mentions AS (SELECT entry, unnest(string_split(production_companies, '|')) AS name FROM entries),
companies AS (
    SELECT name, row_number() OVER (ORDER BY count(*) DESC, name) - 1 AS slot
    FROM mentions WHERE name != '' GROUP BY name
),
slot_lists AS (
    SELECT entry, list(DISTINCT slot ORDER BY slot) AS slots
    FROM mentions JOIN companies USING (name) GROUP BY entry
)
SELECT movie_id, production_companies, (SELECT count(*) FROM companies) AS n_slots,
       coalesce(slots, []) AS slots
FROM entries LEFT JOIN slot_lists USING (entry)
"""

ASSEMBLE_FEATURES = f"""{WITH_FEATURES}
SELECT movie_id, features::DOUBLE[] AS features FROM assembled
"""

FEATURE_SLOTS = f"""{WITH_FEATURES}
SELECT slot::INTEGER AS slot, feature, split_part(feature, '=', 1) AS source_column FROM (
    SELECT unnest(range(12)) AS slot, unnest({list(NUMERIC)}) AS feature
    UNION SELECT slot, feature FROM cells)
"""

SCALER_QUARTILES = f"{WITH_FEATURES} SELECT *, spread = 0 AS erased FROM quartiles"

ROBUST_SCALE = f"""{WITH_FEATURES}
SELECT movie_id,
       {", ".join(f"any_value(value) FILTER (feature = '{name}') AS {name}" for name in NUMERIC)}
FROM scaled GROUP BY profit_rank, movie_id
"""

FEATURE_MATRIX = f"""{WITH_FEATURES}
SELECT profit_rank, movie_id, grade, label, slot, feature,
       value / sum(abs(value)) OVER (PARTITION BY profit_rank) AS value
FROM scaled WHERE value != 0
"""

NORMALIZED_LIST = "list_transform(items, lambda item: if(norm = 0, 0, item / norm))"

FEATURE_VECTORS = f"""{WITH_FEATURES}
SELECT profit_rank, movie_id, grade, label, {NORMALIZED_LIST} AS features FROM (
    SELECT profit_rank, movie_id, grade, label,
           list(value ORDER BY slot) AS items, sum(abs(value)) AS norm
    FROM scaled GROUP BY ALL)
"""
