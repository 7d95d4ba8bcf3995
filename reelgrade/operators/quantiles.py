"""Exact and approximate quantiles of non-null integer columns."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

QUARTILES = (Fraction(1, 4), Fraction(3, 4))

# Each bucket is 3% wider than the last, so fewer than 3,000 cover the full bigint range.
_LOG_BUCKET = "signum(value) * ceil(32 * log1p(abs(double(value))))"
_LINEAR_BUCKETS = 4096
_SKETCH_MERGE_GROUPS = 64


class Quantiles(NamedTuple):
    """The row count and each column's requested quantiles, which are omitted for empty input."""

    n_rows: int
    values: dict[str, list[int]]


class _Bucket(NamedTuple):
    low: int
    high: int
    n_rows: int


class _RankSearch(NamedTuple):
    """A search for rank ``position`` among the ``n_rows`` values from ``low`` to ``high``."""

    column: str
    low: int
    high: int
    n_rows: int
    position: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> Quantiles:
    """Return each column's values at ranks ``ceil(probability * n)``, without interpolation."""
    return estimated_quantiles(df, columns, probabilities, rank_error=0.0)


def estimated_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    rank_error: float,
) -> Quantiles:
    """Estimate each column's quantiles to within ``rank_error * n`` ranks of the exact values."""
    return values_at_ranks(
        df, columns, lambda n: [math.ceil(p * n) for p in probabilities], rank_error
    )


def values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Sequence[int]],
    rank_error: float = 0.0,
) -> Quantiles:
    """Return each column's values at the one-based, ascending ranks from ``get_ranks(n_rows)``.

    Avoids a sort by using a histogram to find the bucket containing each rank, then subdividing it
    until it holds one value. This usually takes two or three scans of ``df`` and never more than
    six, for all columns together. Only bucket counts are shuffled. A nonzero ``rank_error`` stops
    the search early, at the minimum of a bucket that holds at most that fraction of the rows.
    """
    histograms = _histograms(
        df, [f"bigint({column})" for column in columns], _LOG_BUCKET
    )
    n_rows = sum(bucket.n_rows for bucket in histograms[0])
    if n_rows == 0:
        return Quantiles(0, {})
    searches = [
        _narrow_search(column, rank, histograms[index])
        for index, column in enumerate(columns)
        for rank in get_ranks(n_rows)
    ]
    tolerance = rank_error * n_rows
    while pending := sorted(
        {s for s in searches if s.low < s.high and s.n_rows > tolerance}
    ):
        narrowed = dict(zip(pending, _refine_searches(df, pending)))
        searches = [narrowed.get(search, search) for search in searches]
    values = {name: [s.low for s in searches if s.column == name] for name in columns}
    return Quantiles(n_rows, values)


def _refine_searches(
    df: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    value_exprs = [
        f"if({s.column} BETWEEN {s.low}L AND {s.high}L, {s.column}, NULL)"
        for s in searches
    ]
    widths = ", ".join(f"{(s.high - s.low) // _LINEAR_BUCKETS + 1}L" for s in searches)
    histograms = _histograms(df, value_exprs, f"value DIV array({widths})[source]")
    return [
        _narrow_search(s.column, s.position, histograms[index])
        for index, s in enumerate(searches)
    ]


def _histograms(
    df: DataFrame, value_exprs: Sequence[str], bucket_expr: str
) -> dict[int, list[_Bucket]]:
    """Count the non-null values of several expressions by bucket, in one scan."""
    counts = (
        df.selectExpr(f"posexplode(array({', '.join(value_exprs)})) AS (source, value)")
        .where("value IS NOT NULL")
        .groupBy("source", F.expr(bucket_expr))
        .agg(F.expr("min(value)"), F.expr("max(value)"), F.expr("count(*)"))
    )
    histograms = defaultdict(list)
    for source, _, low, high, n_rows in counts.collect():
        histograms[source].append(_Bucket(low, high, n_rows))
    return histograms


def _narrow_search(column: str, rank: int, histogram: Sequence[_Bucket]) -> _RankSearch:
    for bucket in sorted(histogram):
        if 1 <= rank <= bucket.n_rows:
            return _RankSearch(column, *bucket, rank)
        rank -= bucket.n_rows
    raise ValueError(f"a wanted position lies outside the values of {column}")


def sketched_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> Quantiles:
    """Estimate thousands of quantiles at once, within ``rank_error * n`` ranks at double precision.

    Nulls are ignored, and all-null columns are omitted. One scan builds a sketch per partition. A
    fixed number of tasks merge the sketches, then their evenly spaced quantiles are combined, so
    no single process receives every sketch. Each stage uses half the error budget.
    """
    n_points = math.ceil(2 / rank_error)
    probability_grid = ", ".join(
        f"{(point + 0.5) / n_points}D" for point in range(n_points)
    )
    values = df.selectExpr(
        f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merger",
        f"posexplode(array({', '.join(columns)})) AS (source, value)",
    )
    merged = values.groupBy("source", "merger").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(value) AS n_values"),
        F.expr(
            f"percentile_approx(value, array({probability_grid}), {n_points}) AS points"
        ),
    )
    n_rows, summaries = 0, defaultdict(list)
    for summary in merged.collect():
        n_rows += summary.n_rows
        if summary.n_values:
            summaries[columns[summary.source]].append(summary)
    quantiles = {
        name: _weighted_quantiles(partials, probabilities)
        for name, partials in summaries.items()
    }
    return Quantiles(n_rows // len(columns), quantiles)


def _weighted_quantiles(
    summaries: Sequence[Row], probabilities: Sequence[float]
) -> list[int]:
    """Compute overall quantiles from each group's equal-length ``points``, weighted by its size."""
    points = np.array([summary.points for summary in summaries])
    weights = np.repeat(
        [float(summary.n_values) for summary in summaries], points.shape[1]
    )
    return np.quantile(
        points.ravel(), probabilities, weights=weights, method="inverted_cdf"
    ).tolist()
