"""Equi-joins for keys that are skewed on one or both sides.

Each hot key is salted over a 2D grid of cells. A left row is assigned to one grid row and a right
row to one grid column, and each is replicated along it, so every pair matches in exactly one cell.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.functions.literals import literal, literal_list
from reelgrade.sources.storage import shuffle_partitions, get_input_size_bytes

HotKeys = Mapping[int, float]
"""Estimated row counts of the most frequent keys, indexed by the ``xxhash64`` of the key."""

SaltGrids = Mapping[int, tuple[int, int]]
"""The number of left and right salt buckets for each hot key."""

# A key is split until each cell has at most this many rows per side and this many joined pairs.
ROWS_PER_CELL = 50_000
PAIRS_PER_CELL = 4_000_000
# Keys past this limit each hold under 0.01% of the rows and are left to adaptive query execution.
MAX_HOT_KEYS = 10_000
# Sample a few hundred rows per shuffle partition, regardless of table size.
_SAMPLE_BYTES_PER_PARTITION = 2**16
_MIN_SIGHTINGS = 8
# Cells are hash partitioned; more than a few per partition would not reduce skew any further.
_CELLS_PER_PARTITION = 8


def find_hot_keys(*table_keys: tuple[DataFrame, str]) -> list[HotKeys]:
    """Estimate the hot keys of each (source table, key expression) pair from a sample.

    A key that is hot in one table is counted in all of them, in one job over their key columns.
    The estimates only affect how a join is partitioned, never its result.
    """
    sample_bytes = _SAMPLE_BYTES_PER_PARTITION * shuffle_partitions(
        table_keys[0][0].sparkSession
    )
    samples, count_exprs = [], []
    for source, (source_df, key) in enumerate(table_keys):
        fraction = min(1.0, sample_bytes / max(get_input_size_bytes(source_df), 1))
        sampled = source_df.sample(fraction, seed=0)
        samples.append(
            sampled.selectExpr(f"xxhash64({key}) AS key", f"{source} AS source")
        )
        count_exprs.append(f"count_if(source = {source}) / {literal(fraction)}")
    estimates = F.expr(f"array({', '.join(count_exprs)}) AS n"), F.expr(
        "count(*) AS sightings"
    )
    key_counts = reduce(DataFrame.union, samples).groupBy("key").agg(*estimates)
    may_need_salting = (
        f"array_max(n) > {min(ROWS_PER_CELL, math.isqrt(PAIRS_PER_CELL))}"
    )
    hot_keys_df = key_counts.where(
        f"sightings >= {_MIN_SIGHTINGS} AND {may_need_salting}"
    )
    rows = hot_keys_df.orderBy(F.array_max("n").desc(), "key").take(MAX_HOT_KEYS)
    return [
        {key: n[source] for key, n, _ in rows if n[source]}
        for source in range(len(table_keys))
    ]


def propagate_hot_keys(
    source_df: DataFrame, key: str, join_key: str, other_hot_keys: HotKeys
) -> HotKeys:
    """Estimate which values of ``key`` become hot after a join to a table with hot join keys."""
    if not other_hot_keys:
        return {}
    fanout = (
        f"map({literal_list(chain(*other_hot_keys.items()))})[xxhash64({join_key})]"
    )
    grouped = source_df.where(_key_hash_in(join_key, other_hot_keys)).groupBy(
        F.expr(f"xxhash64({key})")
    )
    counts = grouped.agg(F.expr(f"sum({fanout}) AS n"))
    return dict(counts.orderBy(F.desc("n")).take(MAX_HOT_KEYS))


def plan_salt_grids(
    spark: SparkSession, hot_left: HotKeys, hot_right: HotKeys
) -> SaltGrids:
    """Size each key's salt grid by splitting the larger side until its cells are small enough."""
    max_cells = _CELLS_PER_PARTITION * shuffle_partitions(spark)
    grids = {}
    for key in hot_left.keys() | hot_right.keys():
        bucket_sizes = [hot_left.get(key, 1), hot_right.get(key, 1)]
        n_buckets = [1, 1]
        while math.prod(n_buckets) < max_cells and (
            max(bucket_sizes) > ROWS_PER_CELL
            or math.prod(bucket_sizes) > PAIRS_PER_CELL
        ):
            larger_side = bucket_sizes.index(max(bucket_sizes))
            bucket_sizes[larger_side] /= 2
            n_buckets[larger_side] *= 2
            grids[key] = tuple(n_buckets)
    return grids


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, salting the hot values of the first join key."""
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        hot_right and how != "inner"
    ):
        raise ValueError(f"copying rows would change the result of a {how} join")
    grids = plan_salt_grids(left.sparkSession, hot_left or {}, hot_right or {})
    if not grids:
        return left.join(right, list(on), how)
    left, right = (
        with_salt_cells(df, on[0], grids, side) for side, df in enumerate((left, right))
    )
    return left.join(right, [*on, "_cell"], how).drop("_cell")


def with_salt_cells(
    rows: DataFrame, key: str, grids: SaltGrids, side: int
) -> DataFrame:
    """Add the salt column ``_cell`` to the left (0) or right (1) side, replicating rows per cell.

    A retried task may see its rows in a different order. Sorting hot rows by content hash first
    makes the salt deterministic, so no row is lost or duplicated. Streaming queries cannot sort or
    number rows, so they derive the salt from the content hash and partition ID.
    """
    keys_by_grid = defaultdict(list)
    for key_hash, grid in grids.items():
        keys_by_grid[grid].append(key_hash)

    def n_buckets_expr(join_side: int) -> str:
        cases = [
            f"WHEN {_key_hash_in(key, key_hashes)} THEN {grid[join_side]}"
            for grid, key_hashes in sorted(keys_by_grid.items())
            if grid[join_side] > 1
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"

    columns, salt_expr = rows.columns, "0"
    rows = rows.selectExpr(
        "*", f"{n_buckets_expr(side)} AS _own", f"{n_buckets_expr(1 - side)} AS _other"
    )
    if any(grid[side] > 1 for grid in keys_by_grid):
        rows = rows.selectExpr("*", "if(_own > 1, xxhash64(struct(*)), 0) AS _content")
        salt_expr = "xxhash64(_content, spark_partition_id())"
        if not rows.isStreaming:
            rows = rows.sortWithinPartitions("_content")
            salt_expr = "monotonically_increasing_id() + hash(spark_partition_id())"
    salted = rows.selectExpr("*", f"int(pmod({salt_expr}, _own)) AS _part")
    replicated = salted.selectExpr("*", "explode(sequence(0, _other - 1)) AS _copy")
    cell_expr = "_copy * _own + _part" if side else "_part * _other + _copy"
    return replicated.selectExpr(*columns, f"{cell_expr} AS _cell")


def _key_hash_in(key: str, hashes: Collection[int]) -> str:
    return f"xxhash64({key}) IN ({literal_list(sorted(hashes))})"
