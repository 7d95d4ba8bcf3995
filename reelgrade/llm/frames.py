"""Broadcast and salted joins for attaching a narrow result table to a corpus of any size or skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelgrade.llm.columns import temp_column_name
from reelgrade.sources.storage import materialize, shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 24
_SALTS_PER_PARTITION = 4


def fits_broadcast(table: DataFrame) -> bool:
    """Estimate whether a materialized table, including nested values, fits in ``BROADCAST_BYTES``."""
    field_bytes = (
        _estimate_bytes(table[field.name], field.dataType) for field in table.schema
    )
    row_bytes = sum(field_bytes, F.lit(_BYTES_PER_HASHED_ROW))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a Spark row: one 8-byte word plus any variable-length data."""
    word_bytes = F.lit(8).cast("long")
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                word_bytes,
            )
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                word_bytes,
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            )
        case MapType():
            payload_bytes = _estimate_bytes(F.map_keys(value), ArrayType(kind.keyType))
            payload_bytes += _estimate_bytes(
                F.map_values(value), ArrayType(kind.valueType)
            )
        case _:
            return word_bytes
    return word_bytes + F.coalesce(payload_bytes, F.lit(0))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits, to avoid shuffling document text."""
    return F.broadcast(table) if fits_broadcast(table) else table


def salt_column(rows: DataFrame, spread_by: Column) -> Column:
    """Return a salt with just enough distinct values to spread one key's rows over all partitions."""
    n_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    return F.pmod(F.xxhash64(spread_by), F.lit(n_salts))


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Left-join a lookup table with one row per ``key`` onto skewed rows, using null-safe equality.

    Salting on ``spread_by`` spreads each key's rows over all partitions. A lookup row is replicated
    only for the salts that occur with its key, so a rare key costs one copy. ``rows`` is read twice.
    """
    salt_col = temp_column_name()
    salted_df = rows.withColumn(salt_col, salt_column(rows, spread_by))
    replicated_df = _join(
        salted_df.select(key, salt_col).distinct(), table, [key], "inner"
    )
    return _join(salted_df, replicated_df, [key, salt_col], "left").drop(salt_col)


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Like ``salted_lookup``, but broadcast the materialized table if it fits, avoiding a shuffle."""
    if fits_broadcast(table):
        return _join(rows, F.broadcast(table), [key], "left")
    return salted_lookup(rows, table, key, spread_by)


def _join(
    rows: DataFrame, table: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    aliases = {key: temp_column_name() for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    left_df = rows.drop(*(name for name in table.columns if name not in join_keys))
    return left_df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. Rows with null ids are all kept.

    Duplicates are detected by shuffling only the ids; text is then shuffled only for duplicate ids.
    """
    counts_df = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids_df = materialize(counts_df.where("count > 1").select("doc_id"))
    if duplicate_ids_df.isEmpty():
        return docs
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df)
    duplicates_df = docs.join(duplicate_ids_df, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    sort_key = F.struct("row.text", F.col("row").cast("string"))
    deduplicated_df = duplicates_df.groupBy("row.doc_id").agg(
        F.max_by("row", sort_key).alias("row")
    )
    unique_df = docs.join(duplicate_ids_df, "doc_id", "left_anti")
    return (
        docs.limit(0)
        .unionByName(unique_df)
        .unionByName(deduplicated_df.select("row.*"))
    )
