"""Hash-based shuffling and train/test splitting, reproducible on any cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelgrade.operators.ordering import NumberedRows, number_rows

SEED = 42
TRAIN_PERCENT = 80


def key_bucket(key: str, n_buckets: int, seed: int = SEED) -> str:
    """Build SQL for a zero-based hash bucket that depends only on the key's text and the seed.

    Uses MD5 so that other systems can reproduce the assignment.
    """
    digest = f"md5(concat('{seed}:', string({key})))"
    return f"int(bigint(conv(substring({digest}, 1, 8), 16, 10)) % {n_buckets})"


def with_train_test_split(
    df: DataFrame, key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, 'train' or 'test'. Rows with the same key always share a split."""
    split_expr = f"if({key_bucket(key, 100, seed)} < {train_percent}, 'train', 'test')"
    return df.selectExpr("*", f"{split_expr} AS split")


def shuffle(
    df: DataFrame,
    output_column: str,
    keep: Sequence[str] | None = None,
    seed: int = SEED,
) -> NumberedRows:
    """Sort rows by a seeded hash of all columns and number them from 0 in ``output_column``."""
    keep = df.columns if keep is None else keep
    hashed = df.selectExpr(*keep, f"xxhash64({seed}, struct(*)) AS _hash")
    return number_rows(hashed, ["_hash", *keep], output_column, keep)
