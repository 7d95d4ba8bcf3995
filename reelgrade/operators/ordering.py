"""Row numbers and running totals over a whole table, without a global window.

Both operators range partition the table, compute within each partition and add an offset for the
preceding partitions. The partitions are checkpointed first: range boundaries come from a sample,
so recomputing them after an executor failure could move rows between partitions.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrade.functions.literals import literal_list
from reelgrade.sources.storage import materialize

# ``monotonically_increasing_id`` stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


class NumberedRows(NamedTuple):
    """A DataFrame ordered by its row number column, and its row count."""

    rows: DataFrame
    n_rows: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str,
    keep: Sequence[str] | None = None,
) -> NumberedRows:
    """Return consecutive zero-based row numbers in ``output_column``, then the ``keep`` columns.

    Numbering is deterministic if ``order_by`` distinguishes all rows that differ in a ``keep``
    column. Ties are broken by source partition ID, so a large group of duplicates is spread over
    several range partitions.
    """
    keep = df.columns if keep is None else keep
    ordered = df.selectExpr("*", "spark_partition_id() AS _origin").orderBy(
        *order_by, "_origin"
    )
    partitioned = materialize(
        ordered.selectExpr(
            *keep,
            "spark_partition_id() AS _slice",
            f"{_ROW_INDEX_IN_PARTITION} AS _place",
        )
    )
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    *offsets, n_rows = accumulate(
        (partition_sizes.get(i, 0) for i in partition_ids), initial=0
    )
    row_number = f"array({literal_list(offsets)})[_slice] + _place"
    return NumberedRows(
        partitioned.selectExpr(f"{row_number} AS {output_column}", *keep), n_rows
    )


def running_totals(
    df: DataFrame, group_by: str, order_by: str, weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each weight column.

    These sum the weight over the group's preceding rows and over all its rows, respectively. The
    input must be aggregated to one row per non-null ``group_by`` and ``order_by`` value. Regardless
    of group size, a task sees either one partition of it or one summary row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(group_by, order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_sums = partitioned.groupBy(group_by, "_slice").agg(
        *(F.expr(f"sum({w}) AS {w}") for w in weights)
    )
    offsets = partition_sums.selectExpr(
        group_by,
        "_slice",
        *(
            f"sum({w}) OVER (PARTITION BY {group_by} ORDER BY _slice) - {w} AS _{w}"
            for w in weights
        ),
        *(f"sum({w}) OVER (PARTITION BY {group_by}) AS {w}_total" for w in weights),
    )
    window_spec = (
        f"PARTITION BY {group_by}, _slice ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return partitioned.join(offsets, [group_by, "_slice"]).selectExpr(
        *df.columns,
        *(f"_{w} + sum({w}) OVER ({window_spec}) - {w} AS {w}_before" for w in weights),
        *(f"{w}_total" for w in weights),
    )
