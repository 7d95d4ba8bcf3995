"""Row-level DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert a ``{name: expression}`` mapping to aliased ``selectExpr`` arguments."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def all_not_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true when all the columns are non-null."""
    return " AND ".join(f"`{column}` IS NOT NULL" for column in columns)


def drop_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. Empty strings and NaN do not count as null.

    Predicate pushdown copies a projection's expressions into the filter, so every parsed column
    would be parsed again for its null check. The ``inline`` generator blocks that pushdown.
    """
    return df.selectExpr("inline(array(struct(*)))").where(all_not_null(df.columns))


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side records that needs no Spark tasks to compute."""
    struct_type = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*records)] or [[] for _ in struct_type]
    return spark.createDataFrame(pa.table(columns, struct_type.names), struct_type)
