"""Target label expressions for movies: profit, profit grade and revenue band."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from reelgrade.functions.numbers import overflow_error

GRADES = ("A", "B", "C", "D", "E")

# Minimum profit in dollars for grades A to D, taken from an initial study of 3,810 movies.
RECORDED_GRADE_LIMITS = (103_862_963, 28_850_000, 321_508, -98_008)

# Ten revenue bands of 200 million dollars each, the first starting at 81 million.
REVENUE_BAND_START = 81_000_000
REVENUE_BAND_WIDTH = 200_000_000
REVENUE_BAND_COUNT = 10


def profit(revenue: str = "revenue", budget: str = "budget") -> str:
    """Subtract a positive budget from revenue. On bigint overflow, fail and report the value."""
    error_expr = overflow_error("profit", f"CAST({revenue} AS decimal(19)) - {budget}")
    return f"if({revenue} < {-(2**63)}L + {budget}, {error_expr}, {revenue} - {budget})"


def profitable(revenue: str = "revenue", budget: str = "budget") -> str:
    """Return 1 if revenue exceeds budget, else 0. Breaking even counts as 0."""
    return f"int({revenue} > {budget})"


def revenue_band(
    revenue: str,
    start: int = REVENUE_BAND_START,
    width: int = REVENUE_BAND_WIDTH,
    count: int = REVENUE_BAND_COUNT,
) -> str:
    """Bucket revenue into bands 1 to ``count``. The first and last bands are open-ended."""
    return (
        f"CASE WHEN {revenue} < {start} THEN 1"
        f" WHEN {revenue} >= {start + width * count} THEN {count}"
        f" ELSE int(({revenue} - {start}) DIV {width}) + 1 END"
    )


def even_grade_ranks(n_rows: int) -> dict[str, range]:
    """Map each grade to a quintile of ranks, assigning any remainder to the higher grades."""
    size, remainder = divmod(n_rows, len(GRADES))
    starts = [index * size + min(index, remainder) for index in range(len(GRADES) + 1)]
    return {grade: range(*bounds) for grade, bounds in zip(GRADES, pairwise(starts))}


def gapped_grade_ranks(n_rows: int) -> dict[str, range]:
    """Map grades A to D to rank ranges by the legacy rule, which skips a rank after each grade."""
    size = n_rows // len(GRADES)
    return {
        grade: range(index * (size + 1), index * (size + 1) + size)
        for index, grade in enumerate(GRADES[:-1])
    }


def grade_by_rank(rank: str, grade_ranks: Mapping[str, range]) -> str:
    """Return the grade whose range contains ``rank``, defaulting to the lowest grade."""
    when_clauses = " ".join(
        f"WHEN {rank} >= {ranks.start} AND {rank} < {ranks.stop} THEN '{grade}'"
        for grade, ranks in grade_ranks.items()
    )
    return f"CASE {when_clauses} ELSE '{GRADES[-1]}' END"


def grade_by_limits(
    amount: str, thresholds: Sequence[int] = RECORDED_GRADE_LIMITS
) -> str:
    """Return the highest of grades A to D whose profit threshold is met, or E if none is."""
    when_clauses = " ".join(
        f"WHEN {amount} >= {threshold}L THEN '{grade}'"
        for grade, threshold in zip(GRADES, thresholds)
    )
    return f"CASE {when_clauses} ELSE '{GRADES[-1]}' END"
