"""Store tables as immutable, versioned snapshots. Existing files are never modified or deleted."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelgrade.sources.storage import list_matching_paths


def latest_versions(spark: SparkSession, dir_pattern: str) -> list[str]:
    """Return the latest committed version in each directory that matches a glob pattern."""
    markers = list_matching_paths(spark, f"{dir_pattern}/*/table/_SUCCESS")
    sorted_versions = (marker.removesuffix("/table/_SUCCESS") for marker in markers)
    return list(
        {version.rpartition("/")[0]: version for version in sorted_versions}.values()
    )


@dataclass(frozen=True)
class VersionStore:
    """A single-writer store with one numbered subdirectory per version.

    A version is committed once Spark writes the ``_SUCCESS`` marker for its ``table``. Readers
    ignore directories left by interrupted writes and continue to see the previous version.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return next(iter(latest_versions(self.spark, self.folder)), None)

    def tables(self) -> list[str]:
        """Return the table paths of all committed versions, oldest first."""
        markers = list_matching_paths(self.spark, f"{self.folder}/*/table/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def read(self, schema: StructType) -> DataFrame | None:
        """Read the table of the latest committed version, if any."""
        latest = self.latest()
        return (
            self.spark.read.schema(schema).parquet(f"{latest}/table")
            if latest
            else None
        )

    def begin(self) -> str:
        """Return a unique directory path for the next version's table and related artifacts."""
        latest = self.latest()
        next_version = (
            int(latest.rpartition("/")[2].partition("-")[0]) + 1 if latest else 0
        )
        return f"{self.folder}/{next_version:010d}-{uuid.uuid4().hex}"

    def publish(self, df: DataFrame, version_dir: str | None = None) -> None:
        """Write and commit ``df`` as a new version, using a path from ``begin`` if given."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{version_dir or self.begin()}/table")
