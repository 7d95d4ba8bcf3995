"""Save and load bounded-size fitted models as single ``.npz`` files on any Spark-readable storage."""

import io

import numpy as np
from pyspark.sql import SparkSession

from reelgrade.llm.shared_files import create_file
from reelgrade.sources.storage import any_path_matches


def save_arrays(spark: SparkSession, location: str, **arrays) -> None:
    """Write named arrays to a new ``.npz`` file. Raise ``FileExistsError`` if it already exists."""
    if any_path_matches(spark, location):
        raise FileExistsError(location)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    create_file(spark, location, buffer.getvalue())


def load_arrays(spark: SparkSession, location: str) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays``. Pickle is disabled, and a truncated file raises."""
    content = spark.read.format("binaryFile").load(str(location)).first()["content"]
    with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
        return dict(arrays)
