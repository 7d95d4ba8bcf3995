"""DuckDB SQL equivalents of the ``factors`` plans."""

from itertools import combinations

from reelgrade.plans.features_sql import NUMERIC, UNPIVOT_NUMERIC, WITH_FEATURES
from reelgrade.plans.grading_sql import GRADED, OUTCOMES
from reelgrade.plans.parsing_sql import parse_number
from reelgrade.plans.preparation_sql import PREPARE_CATALOG, TOP_GROSSING_CATALOG

_FACTORS = [
    "content_rating",
    "release_month",
    "first_cast_gender",
    "second_cast_gender",
]


def _unpivot_factors(factors: list[str]) -> str:
    values = ", ".join(f'"{factor}"::VARCHAR' for factor in factors)
    return f"unnest({factors}) AS factor, unnest([{values}]) AS factor_value"


def roc_auc_sql(scores_query: str, group_col: str) -> str:
    """Build a rank-sum ROC AUC query for rows with a score ``x`` and a ``profitable`` label."""
    return f"""
    SELECT {group_col}, count(*) FILTER (profitable = 1) AS n_positive,
           count(*) FILTER (profitable = 0) AS n_negative,
           (sum(mid_rank * profitable) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc,
           (avg((x > middle)::INTEGER) FILTER (profitable = 1)
               + avg((x <= middle)::INTEGER) FILTER (profitable = 0)) / 2 AS auc_hard
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
               quantile_disc(x, 0.5) OVER (PARTITION BY {group_col}) AS middle
        FROM ({scores_query}) WINDOW by_score AS (PARTITION BY {group_col} ORDER BY x))
    GROUP BY {group_col}
    """


PROFIT_BY_GENRE = f"""
SELECT genre, count(*) AS n_rows, count(*) FILTER (profit > 0) AS n_profitable,
       sum(profit)::BIGINT AS total_profit, avg(profit) AS mean_profit,
       list(profit ORDER BY profit)[(count(*) + 1) // 2] AS median_profit
FROM (SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre, profit FROM ({OUTCOMES}))
GROUP BY genre
"""

PROFIT_BY_COMPANY = f"""
SELECT company, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (profit > 0) AS n_profitable, sum(profit)::BIGINT AS total_profit,
       first(movie_id ORDER BY profit DESC, movie_id) AS best_movie_id
FROM (
    SELECT unnest(list_distinct(string_split(production_companies, '|'))) AS company, movie_id,
           {parse_number("revenue", "BIGINT")} - {parse_number("budget", "BIGINT")} AS profit
    FROM ({PREPARE_CATALOG}) WHERE {parse_number("budget", "BIGINT")} > 1)
WHERE company != '' AND profit IS NOT NULL GROUP BY company
"""

PROFIT_BY_RELEASE_PERIOD = f"""
SELECT coalesce(release_year || '-' || release_month, release_year::VARCHAR, 'all') AS period,
       release_year, release_month, count(*) AS n_rows, sum(budget)::BIGINT AS total_budget,
       sum(revenue)::BIGINT AS total_revenue, avg(profitable) AS profitable_share
FROM ({OUTCOMES}) GROUP BY ROLLUP (release_year, release_month) HAVING count(*) > 0
"""

REVENUE_BY_DISTRIBUTOR = f"""
SELECT distributor, count(*) AS n_entries, sum(world_revenue)::BIGINT AS total_revenue,
       sum(world_revenue) / nullif(sum(sum(world_revenue)) OVER (), 0) AS revenue_share,
       first(band ORDER BY band_size DESC, band) AS usual_band, max(band) AS top_band
FROM (
    SELECT *, count(*) OVER (PARTITION BY distributor, band) AS band_size
    FROM (SELECT DISTINCT title, distributor, world_revenue, band FROM ({TOP_GROSSING_CATALOG})))
GROUP BY distributor
"""

GRADE_BY_FACTOR = f"""
SELECT factor, factor_value, grade, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY factor, factor_value) AS share
FROM (SELECT {_unpivot_factors(_FACTORS)}, grade FROM ({GRADED}))
GROUP BY factor, factor_value, grade
"""

SINGLE_FACTOR_ACCURACY = f"""
SELECT factor, count(*) AS n_rows, count(*) FILTER (guess = grade) AS n_correct,
       n_correct / n_rows AS accuracy
FROM (
    SELECT *, mode(grade) OVER (PARTITION BY factor, factor_value) AS guess
    FROM (
        SELECT {_unpivot_factors([*_FACTORS, "release_year", "vote_average", "imdb_score", "none"])},
               grade
        FROM (SELECT *, 0 AS "none" FROM ({GRADED}))))
GROUP BY factor
"""

FACTOR_ASSOCIATION = f"""{WITH_FEATURES},
observed AS (
    SELECT factor, sum(profitable) AS yes, sum(1 - profitable) AS no,
           count(*) * (SELECT avg(profitable) FROM graded) AS expected_yes,
           count(*) * (SELECT avg(1 - profitable) FROM graded) AS expected_no
    FROM (
        SELECT {_unpivot_factors(_FACTORS)}, profitable FROM graded
        UNION ALL
        SELECT feature, x::VARCHAR, profitable FROM cells JOIN graded USING (profit_rank)
        WHERE starts_with(feature, 'genres='))
    GROUP BY factor, factor_value
)
SELECT factor, count(*) AS n_values,
       CASE WHEN count(*) > 1 AND sum(yes) > 0 AND sum(no) > 0 THEN
           sum((yes - expected_yes) ** 2 / expected_yes + (no - expected_no) ** 2 / expected_no)
       END AS chi_square,
       sqrt(chi_square / sum(yes + no)) AS cramers_v
FROM observed GROUP BY factor
"""

FEATURE_CORRELATIONS = f"WITH outcomes AS MATERIALIZED ({OUTCOMES})" + "UNION ALL".join(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM outcomes
    """ for a, b in combinations(sorted([*NUMERIC, "profit"]), 2)
)

SINGLE_FEATURE_AUC = roc_auc_sql(
    f"SELECT {UNPIVOT_NUMERIC}, profitable FROM ({OUTCOMES})", "feature"
)
