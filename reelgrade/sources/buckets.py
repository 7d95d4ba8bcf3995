"""Read and write tables bucketed by a join key, so joins on that key do not reshuffle them."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write ``df`` to a new directory with one Parquet file per bucket."""
    with _temporary_table_name(df.sparkSession) as name:
        writer = (
            df.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(name, format="parquet", path=folder)


@contextmanager
def bucketed(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str], n_buckets: int
) -> Iterator[DataFrame]:
    """Yield a table written by ``write_bucketed``. The keys and bucket count must match."""
    with _temporary_table_name(spark) as name:
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE {name} ({schema}) USING parquet
            CLUSTERED BY ({", ".join(keys)}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"""
        )
        yield spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark stores bucketing metadata only in the catalog. Dropping an external table keeps its files.
    """
    name = f"reelgrade_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
