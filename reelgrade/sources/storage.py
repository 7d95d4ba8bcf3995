"""Shared storage for intermediate results, on any file system that Spark can access."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# DataFrames checkpointed by the current job. Only set inside ``releases_checkpoints``.
_materialized_dfs: ContextVar[list[DataFrame]] = ContextVar("written")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, set up to take checkpoints.

    Only a single-machine session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors reach"
            )
        checkpoint_dir = _create_temp_dir()
    if active_dir is None or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_temp_dir() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="reelgrade-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    The result has the same partitions and row order within them on every read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _materialized_dfs.get([]).append(checkpointed_df)
    return checkpointed_df


def releases_checkpoints[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to delete the checkpoints it created, except those its result depends on."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        checkpointed_dfs, referenced_dirs = [], set()
        token = _materialized_dfs.set(checkpointed_dfs)
        try:
            result = job(*args, **kwargs)
            referenced_dirs = _get_checkpoint_dirs(result)
            return result
        finally:
            _materialized_dfs.reset(token)
            for df in checkpointed_dfs:
                for checkpoint_dir in _get_checkpoint_dirs(df) - referenced_dirs:
                    file_system, path = hadoop_path(df.sparkSession, checkpoint_dir)
                    file_system.delete(path, True)

    return wrapper


def _get_checkpoint_dirs(df: DataFrame) -> set[str]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    paths = (
        scan.rdd().getCheckpointFile()
        for scan in scans
        if scan.nodeName() == "LogicalRDD"
    )
    return {path.get() for path in paths if path.isDefined()}


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of files and directories that match a Hadoop glob pattern."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether a literal path or Hadoop glob pattern matches any file or directory."""
    return len(_glob(spark, pattern)) > 0


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob(spark: SparkSession, pattern: str):
    file_system, path = hadoop_path(spark, pattern)
    return file_system.globStatus(path) or ()


def get_input_size_bytes(source_df: DataFrame) -> int:
    """Return the total file size of an untransformed table scan, without running a Spark job."""
    return int(source_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
