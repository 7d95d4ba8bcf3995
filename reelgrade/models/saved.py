"""Save trained models with their encoder, and load them by target and classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelgrade.models.classifiers import Classifier, Model
from reelgrade.models.encoder import Encoder
from reelgrade.models.experiment import Target
from reelgrade.operators.concurrency import run_concurrently
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.sources.tables import SourceError
from reelgrade.sources.versions import VersionStore

_MANIFEST_SCHEMA = "target string, model string, settings string, subfolder string"


def save_models(
    spark: SparkSession,
    path: str,
    encoder: Encoder,
    models: Mapping[tuple[Target, Classifier], Model],
) -> DataFrame:
    """Write a new version under ``path``, publish it once complete and return its manifest."""
    store = VersionStore(spark, path)
    version_path, manifest_rows = store.begin(), []
    write_jobs = [partial(encoder.save, spark, f"{version_path}/encoder")]
    for i, ((target, classifier), model) in enumerate(models.items()):
        manifest_rows.append(
            (target.column, classifier.name, repr(classifier), f"model-{i}")
        )
        write_jobs.append(partial(model.save, f"{version_path}/model-{i}"))
    run_concurrently(spark, write_jobs)
    manifest_df = create_local_dataframe(spark, manifest_rows, _MANIFEST_SCHEMA)
    store.publish(manifest_df, version_path)
    return manifest_df


@dataclass(frozen=True)
class SavedModels:
    """The latest complete version written to a directory by ``save_models``."""

    spark: SparkSession
    encoder: Encoder
    folders: Mapping[Sequence[str], str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SavedModels":
        version_path = VersionStore(spark, path).latest()
        if version_path is None:
            raise SourceError(f"found no saved models in {path}")
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{version_path}/table")
            .collect()
        )
        paths = {
            (row.target, row.settings): f"{version_path}/{row.subfolder}"
            for row in manifest
        }
        return cls(spark, Encoder.load(spark, f"{version_path}/encoder"), paths)

    def load(self, target: Target, classifier: Classifier) -> Model | None:
        """Load the model for this target and classifier, or return None if none was saved."""
        path = self.folders.get((target.column, repr(classifier)))
        return path and classifier.load(self.spark, path, len(target.classes))
