"""Feature scaling by the interquartile range (IQR), which is robust to outliers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelgrade.operators.quantiles import QUARTILES, exact_quantiles


def fit_spreads(rows: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return each column's exact interquartile range, or 0 if there are no rows."""
    quartiles = exact_quantiles(rows, columns, QUARTILES).values
    iqrs = {column: upper - lower for column, (lower, upper) in quartiles.items()}
    return iqrs or dict.fromkeys(columns, 0)


def scale_column(column: str, iqr: int) -> str:
    """Build SQL that divides a column by its IQR, without centring. An IQR of 0 yields 0."""
    return f"{column} / {iqr}D" if iqr else "0D"


def indicator_quartiles(n_ones: str, n_rows: int) -> list[str]:
    """Build SQL for the lower and upper quartiles of a 0/1 column from its count of ones."""
    return [f"bigint({n_ones} > {n_rows - math.ceil(p * n_rows)})" for p in QUARTILES]
