"""Write streaming queries to a store and read back the results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelgrade.operators.rows import create_local_dataframe
from reelgrade.sources.versions import VersionStore, latest_versions
from reelgrade.streaming.history import HistoryTable, with_batch_id

# Limits the work lost to a crash while processing a large backlog.
FILES_PER_BATCH = 10_000


def get_or_create_artifact(
    spark: SparkSession, artifact_dir: str, build: Callable[[str], DataFrame]
) -> str:
    """Return the directory of an artifact that is built on a stream's first run and then reused.

    ``build`` may write files to that directory, and returns the DataFrame to save there as ``table``.
    """
    versions = VersionStore(spark, artifact_dir)
    if versions.latest() is None:
        version = versions.begin()
        versions.publish(build(version), version)
    return versions.latest()


def append_all(stream_df: DataFrame, store_dir: str) -> DataFrame:
    """Append the stream's rows to a Parquet table and return the table.

    The file sink logs each batch's files, so readers never see a partial or replayed batch.
    """
    table_path = f"{store_dir}/table"
    _run_stream(
        stream_df.writeStream.format("parquet").option("path", table_path), store_dir
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(table_path)


def append_transformed(
    stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame], store_dir: str
) -> DataFrame:
    """Like ``append_all``, but first apply a batch-only transformation to each micro-batch.

    Each batch is published as a version in its own directory, so a replay replaces its output.
    """
    spark = stream_df.sparkSession
    batches_dir = f"{store_dir}/batches"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        VersionStore(batch_df.sparkSession, f"{batches_dir}/{batch_id}").publish(
            transform(batch_df)
        )

    _run_stream(stream_df.writeStream.foreachBatch(publish_batch), store_dir)
    table_paths = [
        f"{version}/table" for version in latest_versions(spark, f"{batches_dir}/*")
    ]
    return (
        spark.read.parquet(*table_paths)
        if table_paths
        else transform(_empty_batch_like(stream_df))
    )


def update_running_totals(
    stream_df: DataFrame,
    history: HistoryTable,
    compute_deltas: Callable[[DataFrame, int], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    store_dir: str,
) -> DataFrame:
    """Apply each batch's signed deltas to the stored totals and return the latest totals.

    ``compute_deltas`` receives the history rows for a batch and the batch ID. ``aggregate`` receives
    the union of the deltas and the previous totals, which have the same columns. Each version of the
    totals is tagged with its batch ID, making replays idempotent.
    """
    spark = stream_df.sparkSession
    totals_dir = f"{store_dir}/totals"
    empty_totals_df = aggregate(
        compute_deltas(with_batch_id(_empty_batch_like(stream_df), 0), 0)
    )

    def publish_totals(batch_df: DataFrame, batch_id: int) -> None:
        versions = VersionStore(batch_df.sparkSession, totals_dir)
        tag = f"-batch-{batch_id}"
        if (versions.latest() or "").endswith(tag):
            return
        with history.add(batch_df, batch_id) as history_df:
            deltas_df = compute_deltas(history_df, batch_id)
            previous_df = versions.read(empty_totals_df.schema)
            totals_df = aggregate(
                deltas_df.unionByName(previous_df) if previous_df else deltas_df
            )
            versions.publish(totals_df, versions.begin() + tag)

    _run_stream(stream_df.writeStream.foreachBatch(publish_totals), store_dir)
    return (
        VersionStore(spark, totals_dir).read(empty_totals_df.schema) or empty_totals_df
    )


def _empty_batch_like(stream_df: DataFrame) -> DataFrame:
    return create_local_dataframe(stream_df.sparkSession, [], stream_df.schema.toDDL())


def _run_stream(writer: DataStreamWriter, store_dir: str) -> None:
    checkpointed_writer = writer.option("checkpointLocation", f"{store_dir}/progress")
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
