"""Rank the prepared movies by profit, and label them by grade, profitability or revenue band."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgrade.functions import labels
from reelgrade.functions.labels import (
    GRADES,
    even_grade_ranks,
    gapped_grade_ranks,
    grade_by_rank,
)
from reelgrade.functions.literals import literal_list
from reelgrade.operators.ordering import NumberedRows, number_rows
from reelgrade.operators.quantiles import values_at_ranks
from reelgrade.operators.rows import alias_expressions, create_local_dataframe
from reelgrade.plans.parsing import number_fields, text_fields
from reelgrade.plans.preparation import read_prepared
from reelgrade.sources.storage import materialize, releases_checkpoints
from reelgrade.sources.tables import Locations, read_table

GradeRule = Callable[[int], Mapping[str, range]]
"""Maps a row count to the rank range of each grade."""

_THRESHOLD_RELATIVE_ERROR = 0.00025


def with_outcomes(movies: DataFrame) -> DataFrame:
    """Add ``profit`` and the 0/1 flag ``profitable`` to prepared rows."""
    return movies.selectExpr(
        "*", f"{labels.profit()} AS profit", f"{labels.profitable()} AS profitable"
    )


def read_outcomes(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the ``prepare_training`` rows with the outcome columns added."""
    return with_outcomes(read_prepared(spark, locations))


def profit_order(movies: DataFrame) -> list[Column | str]:
    """Return the sort keys: profit descending, then movie ID, then the other columns by name."""
    tiebreakers = sorted(
        set(movies.columns) - {"profit"}, key=lambda col: (col != "movie_id", col)
    )
    return [F.desc("profit"), *tiebreakers]


def grade_movies(
    movies: DataFrame,
    keep: Sequence[str] | None = None,
    rule: GradeRule = even_grade_ranks,
) -> NumberedRows:
    """Rank by ``profit`` and return ``profit_rank``, the ``keep`` columns, ``grade`` and ``label``.

    ``label`` indexes grades from 0 by descending size, then name, so it may not follow grade order.
    """
    ranked, n_rows = number_rows(movies, profit_order(movies), "profit_rank", keep)
    grade_ranks = rule(n_rows)
    grades_by_size = _sort_grades_by_size(grade_ranks, n_rows)
    graded = ranked.selectExpr(
        "*", f"{grade_by_rank('profit_rank', grade_ranks)} AS grade"
    )
    label_expr = (
        f"int(array_position(array({literal_list(grades_by_size)}), grade)) - 1"
    )
    return NumberedRows(graded.selectExpr("*", f"{label_expr} AS label"), n_rows)


def _sort_grades_by_size(grade_ranks: Mapping[str, range], n_rows: int) -> list[str]:
    """Sort grades by descending size without a data scan; the lowest grade gets the remainder."""
    sizes = {
        grade: min(grade_ranks[grade].stop, n_rows)
        - min(grade_ranks[grade].start, n_rows)
        for grade in GRADES[:-1]
    }
    sizes[GRADES[-1]] = n_rows - sum(sizes.values())
    return sorted(GRADES, key=lambda grade: (-sizes[grade], grade))


def global_rank(spark: SparkSession, locations: Locations) -> DataFrame:
    """Rank all prepared rows from 0 by descending profit, and return them in rank order."""
    movies = read_outcomes(spark, locations)
    output_cols = ["movie_id", "title", "budget", "num_voted_users", "profit"]
    return number_rows(movies, profit_order(movies), "profit_rank", output_cols).rows


def top_profit_movies(
    spark: SparkSession, locations: Locations, places: int = 20
) -> DataFrame:
    """Return the most profitable rows, using a per-partition top-N to avoid a global sort."""
    movies = read_outcomes(spark, locations)
    sort_keys = profit_order(movies)
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("place")
    top_df = movies.orderBy(*sort_keys).limit(places)
    return top_df.select(
        rank, "movie_id", "title", "release_year", "revenue", "budget", "profit"
    )


def profit_grade(spark: SparkSession, locations: Locations) -> DataFrame:
    """Grade every prepared row by profit quintile, from A (highest) to E."""
    movies = read_outcomes(spark, locations).select("movie_id", "profit")
    return grade_movies(movies).rows.drop("label")


def profit_grade_gapped(spark: SparkSession, locations: Locations) -> DataFrame:
    """Grade using the legacy rule, which assigns E to the row right after each of A, B and C."""
    movies = read_outcomes(spark, locations).select("movie_id", "profit")
    return grade_movies(movies, rule=gapped_grade_ranks).rows


@releases_checkpoints
def grade_profit_ranges(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the row count and the minimum and maximum profit of each grade."""

    def get_endpoint_ranks(n_rows: int) -> set[int]:
        non_empty_ranges = filter(None, even_grade_ranks(n_rows).values())
        return {rank for ranks in non_empty_ranges for rank in (ranks[0], ranks[-1])}

    n_rows, rank_profits = _get_profits_at_ranks(
        read_outcomes(spark, locations), get_endpoint_ranks
    )
    profit_ranges = [
        (grade, len(ranks), rank_profits[ranks[-1]], rank_profits[ranks[0]])
        for grade, ranks in even_grade_ranks(n_rows).items()
        if ranks
    ]
    schema = "grade string, n_rows bigint, min_profit bigint, max_profit bigint"
    return create_local_dataframe(spark, profit_ranges, schema)


@releases_checkpoints
def grade_boundaries(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the profit at nine ranks around the grade boundaries of the legacy rule."""

    def get_boundary_ranks(n_rows: int) -> set[int]:
        c = n_rows // len(GRADES)
        # Ranks to inspect around each boundary, where c is the number of rows per grade.
        ranks = {
            0,
            c - 1,
            c + 1,
            2 * c + 1,
            2 * c + 2,
            3 * c + 2,
            3 * c + 3,
            4 * c + 3,
            5 * c - 1,
        }
        return {rank for rank in ranks if 0 <= rank < n_rows}

    _, rank_profits = _get_profits_at_ranks(
        read_outcomes(spark, locations), get_boundary_ranks
    )
    return create_local_dataframe(
        spark, rank_profits.items(), "profit_rank bigint, profit bigint"
    )


def _get_profits_at_ranks(
    movies: DataFrame, get_ranks: Callable[[int], set[int]]
) -> tuple[int, dict[int, int]]:
    """Return the row count and the profit at each requested rank, without ranking every row."""
    profits = materialize(movies.select("profit"))
    n_rows, values = values_at_ranks(
        profits, ["profit"], lambda n: [n - r for r in sorted(get_ranks(n))]
    )
    return n_rows, dict(zip(sorted(get_ranks(n_rows)), values.get("profit", ())))


def grade_by_recorded_ranges(
    spark: SparkSession,
    locations: Locations,
    limits: Sequence[int] = labels.RECORDED_GRADE_LIMITS,
) -> DataFrame:
    """Cross-tabulate rank-based grades with grades from fixed profit thresholds to show drift."""
    graded = grade_movies(read_outcomes(spark, locations).select("profit")).rows
    recorded_grade = F.expr(
        f"{labels.grade_by_limits('profit', limits)} AS recorded_grade"
    )
    return graded.groupBy(recorded_grade, "grade").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(profit) AS min_profit"),
        F.expr("max(profit) AS max_profit"),
    )


def approx_profit_grade(spark: SparkSession, locations: Locations) -> DataFrame:
    """Grade every row using four approximate profit thresholds, avoiding a global sort.

    The thresholds have a rank error of at most 0.1%. Rows with equal profit get the same grade.
    """
    movies = read_outcomes(spark, locations).select("movie_id", "profit")
    return grade_by_approx_thresholds(materialize(movies))


def grade_by_approx_thresholds(movies: DataFrame) -> DataFrame:
    """Add ``grade`` to materialized rows, using the estimated profit at each grade's last rank."""

    def get_cutoff_ranks(n_rows: int) -> list[int]:
        # An empty grade has the same cutoff as the previous grade, so it gets no rows.
        return [
            n_rows + 1 - even_grade_ranks(n_rows)[grade].stop for grade in GRADES[:-1]
        ]

    estimates = values_at_ranks(
        movies, ["profit"], get_cutoff_ranks, _THRESHOLD_RELATIVE_ERROR
    ).values
    thresholds = estimates.get("profit", [0])
    return movies.selectExpr(
        "*", f"{labels.grade_by_limits('profit', thresholds)} AS grade"
    )


def profitable_flag(spark: SparkSession, locations: Locations) -> DataFrame:
    """Label every prepared row 1 if its revenue exceeds its budget, else 0."""
    return read_outcomes(spark, locations).select(
        "movie_id", "revenue", "budget", "profitable"
    )


def revenue_band(spark: SparkSession, locations: Locations) -> DataFrame:
    """Bucket every movie record into one of ten revenue bands, each 200 million dollars wide."""
    fields = {**text_fields("id"), **number_fields("revenue")}
    movies = read_table(spark, locations, "movies").selectExpr(
        *alias_expressions(fields)
    )
    return movies.selectExpr("*", f"{labels.revenue_band('revenue')} AS band")
