"""Checkpoint helpers that limit shuffle file and size estimate growth in multi-step jobs."""

from pyspark.sql import DataFrame

from reelgrade.sources.storage import materialize


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then delete its upstream shuffle files from the executors.

    Spark otherwise keeps them until garbage collection, so a job that shuffles its text several
    times would need disk space for every copy at once. The checkpoint never reads them again.
    """
    projected_df = df.select("*")
    materialized_df = materialize(projected_df)
    lineage_rdd = projected_df.rdd
    # Spark only cleans dependencies it has already resolved; toDebugString() resolves them.
    lineage_rdd.toDebugString()
    lineage_rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, caching it first to give the optimizer accurate size statistics.

    A plain checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop,
    the estimate's digit count grows exponentially until query planning dominates the runtime.
    """
    cached_df = df.persist()
    try:
        cached_df.count()
        return materialize(cached_df.select("*"))
    finally:
        cached_df.unpersist()
