"""Locate and read Parquet or CSV source tables, in batch or streaming mode."""

from collections.abc import Iterable, Mapping
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelgrade.sources.csv_files import read_csv, read_options
from reelgrade.sources.schemas import COLUMN_ALIASES, OPTIONAL_COLUMNS, SCHEMAS
from reelgrade.sources.storage import any_path_matches

Locations = str | PathLike | Mapping[str, str | PathLike]
"""A job's input paths: a directory with ``<table>.parquet`` or ``<table>.csv`` for each table,
or a mapping from table name to a file or directory. A mapping may also point to outputs of earlier
jobs, which are then reused instead of recomputed."""

# Location keys for the Parquet output of ``prepare_training`` and the store of ``train_models``.
PREPARED, MODELS = "prepared", "models"

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")


class SourceError(ValueError):
    """Raised when a source table cannot be found or is missing a required column."""


def discover_tables(spark: SparkSession, input_dir: str | PathLike) -> dict[str, str]:
    """Return the paths of the source tables found in a directory, keyed by table name."""
    return {
        table: path
        for table in SCHEMAS
        if (path := _find_table_path(spark, input_dir, table))
    }


def locate(spark: SparkSession, locations: Locations, table: str) -> str:
    """Resolve a table name to its file or directory path."""
    is_directory = not isinstance(locations, Mapping)
    path = (
        _find_table_path(spark, locations, table)
        if is_directory
        else locations.get(table)
    )
    if path is None:
        raise SourceError(f"found no {table} table in {locations}")
    return str(path).rstrip("/")


def get_explicit_location(locations: Locations, name: str) -> str | None:
    """Return the mapped path of an earlier job's output, or None. Never searches directories."""
    is_explicit = isinstance(locations, Mapping) and name in locations
    return str(locations[name]).rstrip("/") if is_explicit else None


def require_columns(df: DataFrame, columns: Iterable[str], path: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SourceError`` naming ``path`` if a column is missing."""
    if missing := sorted({*columns} - {*df.columns}):
        raise SourceError(f"{path} lacks the columns {', '.join(missing)}")
    return df


def read_whole_table(
    spark: SparkSession, locations: Locations, table: str
) -> DataFrame:
    """Read all columns of a source table, validating that the required ones are present."""
    path = locate(spark, locations, table)
    return _apply_column_aliases(_read_raw_table(spark, path, table), table, path)


def read_table(spark: SparkSession, locations: Locations, table: str) -> DataFrame:
    """Read a source table with its declared schema, failing if a required column is missing."""
    return _cast_to_schema(read_whole_table(spark, locations, table), table)


def stream_table(
    spark: SparkSession,
    locations: Locations,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    path = locate(spark, locations, table)
    # File streams require a directory or glob, so convert a single file's path to a glob.
    pattern = (
        f"{path[:-1]}[{path[-1]}]"
        if path.endswith((".parquet", *_CSV_SUFFIXES))
        else path
    )
    reader = spark.readStream.schema(_read_raw_table(spark, path, table).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_csv_source(spark, path):
        stream_df = reader.options(**read_options(spark)).csv(pattern)
    else:
        stream_df = reader.parquet(pattern)
    return _cast_to_schema(_apply_column_aliases(stream_df, table, path), table)


def _read_raw_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    if not any_path_matches(spark, path):
        raise SourceError(f"found no {table} table at {path}")
    if _is_csv_source(spark, path):
        return read_csv(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # A streaming source is empty until its first file arrives, so use the declared schema.
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _apply_column_aliases(df: DataFrame, table: str, path: str) -> DataFrame:
    aliases = {old: new for old, new in COLUMN_ALIASES.items() if new not in df.columns}
    required = {*SCHEMAS[table].names} - {*OPTIONAL_COLUMNS}
    return require_columns(df.withColumnsRenamed(aliases), required, path)


def _find_table_path(
    spark: SparkSession, input_dir: str | PathLike, table: str
) -> str | None:
    stem = f"{str(input_dir).rstrip('/')}/{table}"
    candidates = (stem + suffix for suffix in (".parquet", *_CSV_SUFFIXES, ""))
    return next((path for path in candidates if any_path_matches(spark, path)), None)


def _is_csv_source(spark: SparkSession, path: str) -> bool:
    if path.endswith(".parquet"):
        return False
    return path.endswith(_CSV_SUFFIXES) or any_path_matches(spark, f"{path}/*.csv*")


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SCHEMAS[table]
            if field.name in df.columns
        )
    )
