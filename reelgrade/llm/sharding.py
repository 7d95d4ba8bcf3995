"""Training shards that preserve the corpus's source mixture, using stratified interleaving.

Each source's rows are shuffled by a seeded hash and ranked. Row ``r`` of ``n`` gets the fractional
rank ``(r + 0.5) / n``. After sorting by that rank, any contiguous range contains each source in
proportion, so the sorted rows are simply split into equal parts. Both rankings use range
partitioning, so a large source spans as many tasks as it needs. Everything runs in the JVM.

A null source forms its own stratum, and a null key is treated like any other key. Empty input gives
empty output. If there are fewer rows than shards, the trailing shards are empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.columns import temp_column_name
from reelgrade.llm.frames import lookup_join
from reelgrade.operators.ordering import number_rows
from reelgrade.sources.storage import materialize


def assign_shards(
    df: DataFrame,
    n_shards: int,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index within it.

    Shard row counts differ by at most one. Duplicate rows each get their own slot, and the result
    is independent of input order. All columns are shuffled twice, so drop wide columns first or use
    ``write_shards``.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    hashed = df.select(
        F.struct("*").alias("row"),
        F.col(source).alias("stratum"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
    )
    sort_keys = ["stratum", "draw", F.xxhash64(F.col("row").cast("string"))]
    by_source, n_rows = number_rows(hashed, sort_keys, "place", keep=["row", "stratum"])
    agg_exprs = F.min("place").alias("first"), F.count("*").alias("n")
    stratum_stats = by_source.groupBy("stratum").agg(*agg_exprs)
    ranked = lookup_join(
        by_source, materialize(stratum_stats), "stratum", spread_by=F.col("place")
    )
    fractional_ranks = ranked.selectExpr(
        "row", "stratum", "(place - first + 0.5D) / n AS fraction"
    )
    interleaved = number_rows(
        fractional_ranks, ["fraction", "stratum"], "place", keep=["row"]
    ).rows

    size, remainder = divmod(n_rows, n_shards)
    boundary = remainder * (size + 1)
    shard = F.expr(
        f"IF(place < {boundary}, place DIV {size + 1}, (place - {remainder}) DIV {max(size, 1)})"
    )
    slot = F.col("place") - shard * size - F.least(shard, F.lit(remainder))
    sharded_row = (
        F.col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return interleaved.select(sharded_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 42,
) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard and sorted by slot.

    Row placement matches ``assign_shards``. If (key, source) is unique, only those two columns are
    ranked. Otherwise full rows are ranked, so null or duplicate keys neither share a slot nor skew
    a single task. A large shard is written by several tasks, and sorting its files by name gives
    slot order.
    """
    df = docs.drop("shard", "slot")
    keys = docs.select(key, source)
    if (
        keys.groupBy(key, source)
        .agg(F.count("*").alias("_n"))
        .where("_n > 1")
        .isEmpty()
    ):
        join_key = temp_column_name()
        key_struct = F.struct(key, source).alias(join_key)
        slots = assign_shards(keys, n_shards, source, key, seed).select(
            key_struct, "shard", "slot"
        )
        sharded = df.select("*", key_struct).join(slots, join_key).drop(join_key)
    else:
        sharded = assign_shards(df, n_shards, source, key, seed)
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
