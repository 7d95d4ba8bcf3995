"""Test helpers for running jobs and comparing results with DuckDB or brute-force references."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from itertools import product
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from reelgrade.operators import joins, vocabulary
from reelgrade.sources.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}

# Disable auto broadcast joins and partition coalescing so Spark plans small tables like large ones.
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def planned_as_if_large(spark):
    """Apply MANY_PARTITIONS and force the large-input code paths: salted joins and vocabulary joins."""
    with session_settings(
        spark, MANY_PARTITIONS
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_CELL", 20)
        patch.setattr(vocabulary, "HEAD_SIZE", 3)
        yield


def run_concurrently(
    run_job: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run jobs in a thread pool, since a job on small tables uses only about one core."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def get_reference_sql(job) -> str | None:
    """Return a job's reference SQL, stored under its uppercased name in `<module>_sql`, or None."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, _spark_type(str(dtype))) for name, dtype, *_ in expected.description
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected.fetchall())


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual, expected = (
        sorted(map(_flat, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == [
                _approx(value) if isinstance(value, float) else value
                for value in expected_row
            ]


def _flat(row) -> list:
    """Return a row's values, with each array replaced by its length followed by its elements."""
    parts = (
        [len(value), *value] if isinstance(value, list) else [value] for value in row
    )
    return [item for part in parts for item in part]


def _sort_key(row) -> list[str]:
    return [
        f"{value:.7e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _approx(value: float):
    return pytest.approx(value, rel=1e-9, abs=1e-12)


def pairwise_auc(scores, labels) -> float:
    """Compute AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    )
    return concordant / (len(positives) * len(negatives))


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
