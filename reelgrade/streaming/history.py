"""Streaming batch history, bucketed so that a new batch can be joined to it without a shuffle."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelgrade.operators.rows import create_local_dataframe
from reelgrade.sources.buckets import bucketed, write_bucketed
from reelgrade.sources.storage import (
    hadoop_path,
    shuffle_partitions,
    get_input_size_bytes,
)
from reelgrade.sources.versions import VersionStore

# Column holding the ID of the batch that ingested each row.
BATCH = "batch_id"

# Compaction interval. Limits the number of files and stale rows that a batch has to scan.
BATCHES_PER_VERSION = 20

# Matches Spark's default per-task limit for the build side of a hash join, which cannot spill.
LOOKUP_BYTES_PER_BUCKET = 10 * 2**20

_LAYOUT = "n_buckets int"


@dataclass(frozen=True)
class HistoryTable:
    """A Parquet table bucketed by ``keys``, with one directory appended per batch.

    The table is periodically compacted into a new version using ``fold``, with the bucket count
    set to the current number of shuffle partitions. Older versions are not read again.
    """

    folder: str
    keys: list[str]
    fold: Callable[[DataFrame], DataFrame]

    @contextmanager
    def add(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Append a batch and yield the stored rows for its keys (all rows if the batch is very large).

        A replayed batch is appended again, so callers must tolerate duplicate rows.
        """
        spark = batch_df.sparkSession
        tagged_df = with_batch_id(batch_df, batch_id)
        versions = VersionStore(spark, _absolute_path(spark, self.folder))
        schema = tagged_df.schema.toDDL()
        if batch_id > 0 and versions.latest() is None:
            raise RuntimeError(
                f"{self.folder} lacks the earlier batches; start a new store"
            )
        if batch_id % BATCHES_PER_VERSION == 0:
            self._start_version(versions, schema, batch_id)

        data_dir, n_buckets = _latest_layout(versions)
        batch_dir = f"{data_dir}/{uuid.uuid4().hex}"
        write_bucketed(tagged_df, batch_dir, self.keys, n_buckets)
        with (
            bucketed(spark, batch_dir, schema, self.keys, n_buckets) as appended_df,
            bucketed(
                spark, f"{data_dir}/*", schema, self.keys, n_buckets
            ) as history_df,
        ):
            use_semi_join = (
                batch_id > 0
                and get_input_size_bytes(appended_df)
                <= n_buckets * LOOKUP_BYTES_PER_BUCKET
            )
            batch_keys_df = appended_df.select(*self.keys).hint("shuffle_hash")
            yield (
                history_df.join(batch_keys_df, self.keys, "left_semi")
                if use_semi_join
                else history_df
            )

    def _start_version(
        self, versions: VersionStore, schema: str, batch_id: int
    ) -> None:
        spark, version = versions.spark, versions.begin()
        n_buckets = shuffle_partitions(spark)
        if batch_id > 0:
            data_dir, prev_n_buckets = _latest_layout(versions)
            with bucketed(
                spark, f"{data_dir}/*", schema, self.keys, prev_n_buckets
            ) as history_df:
                compacted_df = self.fold(history_df.where(f"{BATCH} < {batch_id}"))
                write_bucketed(
                    compacted_df, f"{version}/rows/folded", self.keys, n_buckets
                )
        versions.publish(
            create_local_dataframe(spark, [(n_buckets,)], _LAYOUT), version
        )


def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Add the batch ID column used by history tables."""
    return batch_df.withColumn(BATCH, F.lit(batch_id).cast("long"))


def _absolute_path(spark: SparkSession, folder: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against the warehouse."""
    file_system, path = hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def _latest_layout(versions: VersionStore) -> tuple[str, int]:
    (n_buckets,) = versions.read(StructType.fromDDL(_LAYOUT)).first()
    return f"{versions.latest()}/rows", n_buckets
