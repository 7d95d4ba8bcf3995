"""Write or display a job's result, and report its row count and schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelgrade.sources.csv_files import write_csv
from reelgrade.sources.storage import materialize


@dataclass(frozen=True)
class Report:
    """A result's schema, total row count and, if it has that label, profitable row count."""

    schema: StructType
    counts: dict[str, int]

    def __str__(self) -> str:
        counts = "\n".join(f"{name}: {count}" for name, count in self.counts.items())
        return f"{self.schema.treeString()}\n{counts}"


def write_result(df: DataFrame, path: str, file_format: str = "parquet") -> Report:
    """Write ``df`` to a new directory and count its rows in one pass. CSV stores arrays as JSON."""
    observed_df, observation = _observe_counts(df)
    if file_format == "csv":
        array_columns = (
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        )
        write_csv(
            observed_df.withColumns({name: F.to_json(name) for name in array_columns}),
            path,
        )
    else:
        observed_df.write.format(file_format).save(path)
    return Report(df.schema, observation.get)


def show_result(df: DataFrame, n_rows: int = 20) -> Report:
    """Materialize ``df`` and count its rows in one pass, then print the first ``n_rows``."""
    observed_df, observation = _observe_counts(df)
    materialize(observed_df).show(n_rows, truncate=60)
    return Report(df.schema, observation.get)


def _observe_counts(df: DataFrame) -> tuple[DataFrame, Observation]:
    count_exprs = ["count(*) AS rows"]
    if "profitable" in df.columns:
        count_exprs.append("count_if(profitable = 1) AS `profitable rows`")
    observation = Observation()
    return df.observe(observation, *map(F.expr, count_exprs)), observation
