"""Apply NumPy and Arrow functions to a text column in batches of bounded byte size."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrade.llm.arrays import lengths_to_offsets, run_offsets
from reelgrade.llm.columns import to_valid_utf8, temp_column_name
from reelgrade.llm.shared_files import create_file, qualify_path
from reelgrade.sources.storage import make_scratch_path

# A worker needs about 30x this much memory. A text over the limit gets its own batch.
BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = weakref.WeakSet()
_ship_library_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package_dir = Path(__file__).parents[1]
    with _ship_library_lock:
        # A library imported from an archive was submitted with the job, so executors already have it.
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = qualify_path(
            spark, make_scratch_path(spark, package_dir.name) + ".zip"
        )
        create_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_library.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at just under ``BATCH_BYTES``, unless a limit is already configured.

    Both the JVM and the Python worker buffer a whole Arrow batch, which by default can be many
    times that size.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, BATCH_BYTES * 7 // 8)


def release_unused_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers across tasks, and each would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices of similar weight, each exceeding ``limit`` by at most one item."""
    offsets = lengths_to_offsets(weights + 1)
    n_slices = -(-offsets[-1] // limit)
    for start, end in pairwise(
        run_offsets(offsets[:-1] * n_slices // max(offsets[-1], 1))
    ):
        yield slice(start, end)


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split an array of texts into slices of up to roughly ``batch_bytes`` each."""
    return slices_by_weight(pc.binary_length(texts).to_numpy(), batch_bytes)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], pa.StructArray],
    split_batch: Callable[[pa.Array], Iterable[slice]] = text_slices,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``input_col``.

    Only ``input_col`` is serialized to Python; the other columns stay in the JVM.
    """

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in split_batch(values):
                yield compute(values[chunk])
            del values
            release_unused_memory()

    ship_library(df.sparkSession)
    result_col = temp_column_name()
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its output.
    df = df.withColumn(result_col, compute_udf.asNondeterministic()(input_col))
    fields = df.schema[result_col].dataType.names
    return df.withColumns({name: F.col(result_col)[name] for name in fields}).drop(
        result_col
    )


def map_text_batches(
    df: DataFrame,
    schema: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches whose ``text`` column is non-null and bounded in size."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(
            batch[chunk]
            for batch in batches
            for chunk in text_slices(batch["text"], batch_bytes)
        )
        release_unused_memory()

    ship_library(df.sparkSession)
    return df.withColumn("text", to_valid_utf8("text")).mapInArrow(
        transform_partition, schema
    )
