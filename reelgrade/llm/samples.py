"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashes are bucketed into about 250 log-scale levels, each about 20% wider than the previous one.
_LEVELS_PER_DOUBLING = 4


def bottom_k_by_hash(
    df: DataFrame, n: int, hash_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the ``n`` rows of a materialized table with the lowest ``hash_col``, a non-null 64-bit hash.

    A plain sort and limit sends ``n`` rows from every partition to one task. Prefiltering with a
    histogram of the hashes shuffles little more than ``n`` rows, regardless of the partition count.
    """
    return (
        df.where(_hash_level(hash_col) <= _find_cutoff_level(df, n, hash_col))
        .orderBy(hash_col, tiebreak_col)
        .limit(n)
    )


def _hash_level(hash_col: str) -> Column:
    return F.floor(_LEVELS_PER_DOUBLING * F.log2(F.col(hash_col) + 2.0**63 + 1))


def _find_cutoff_level(df: DataFrame, n: int, hash_col: str) -> int:
    """Return the level of the ``n``-th lowest hash, or the highest level if there are fewer rows."""
    level = 0
    for level, count in sorted(df.groupBy(_hash_level(hash_col)).count().collect()):
        n -= count
        if n <= 0:
            break
    return level
