"""Deduplication and upserts for keyed, versioned rows that may arrive out of order."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.operators.joins import find_hot_keys, salted_join


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, assuming rows with the same key are identical.

    Streaming deduplication sends all rows for a key to one task. To limit skew from heavily
    duplicated rows, each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def get_latest_versions_per_batch(
    stream: DataFrame, key: str, version: Sequence[str], value: str
) -> DataFrame:
    """Return the key, version and value of the latest row per non-empty key in each Arrow batch.

    This runs map-side, so few rows are shuffled even when a key has many versions.
    """

    def keep_latest_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "ascending") for name in version])
            yield sorted_batch.filter(
                ~sorted_batch[key].to_pandas().duplicated(keep="last").to_numpy()
            )

    versions = stream.where(f"{key} != ''").select(key, *version, value)
    return versions.mapInArrow(keep_latest_per_key, versions.schema)


def value_changes(
    rows: DataFrame, key: str, version: Sequence[str], value: str, known: str
) -> DataFrame:
    """Return a changelog of each key's latest ``value``, as rows with a ``sign``.

    Rows matching the ``known`` predicate are the existing state; the rest are new. A newer version
    emits its value with sign 1 and retracts the previous one with sign -1. Other rows emit nothing.
    """
    latest_expr = f"max(struct({', '.join(version)}, {value} AS _value))"
    return (
        rows.groupBy(key)
        .agg(
            F.expr(f"{latest_expr} AS new"),
            F.expr(f"{latest_expr} FILTER (WHERE {known}) AS old"),
        )
        .where("new IS DISTINCT FROM old")
        .selectExpr("stack(2, new, 1L, old, -1L) AS (changed, sign)")
        .where("changed IS NOT NULL")
        .selectExpr(f"changed._value AS {value}", "sign")
    )


def get_latest_versions(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` for each non-empty key.

    Uses an aggregate rather than a window, so partial aggregation reduces a key with many versions
    to one row per task before the shuffle.
    """
    non_key_columns = ", ".join(column for column in rows.columns if column != key)
    return (
        rows.where(f"{key} != ''")
        .groupBy(key)
        .agg(
            F.expr(
                f"max_by(struct({non_key_columns}), struct({', '.join(version)})) AS newest"
            )
        )
        .select(key, "newest.*")
    )


def upsert(
    target: DataFrame, updates: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Replace all target rows for each updated key with its latest version, inserting new keys.

    ``target`` also has the version columns, which are null in rows that were never updated. Updates
    are compared with previously applied versions, so duplicate and stale updates have no effect.
    """
    was_updated = f"{version[0]} IS NOT NULL"
    latest = get_latest_versions(
        updates.unionByName(target.where(was_updated)), key, version
    )
    (hot_target_keys,) = find_hot_keys((target, key))
    unchanged = salted_join(
        target.where(f"NOT ({was_updated})"),
        updates.where(f"{key} != ''").select(key).distinct(),
        [key],
        "left_anti",
        hot_left=hot_target_keys,
    )
    return unchanged.unionByName(latest)
