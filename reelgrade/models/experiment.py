"""Fit classifiers on the train split and evaluate them on the test split."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.functions.literals import literal_list
from reelgrade.models.classifiers import Classifier, Model
from reelgrade.models.encoder import Encoder, FeatureSet
from reelgrade.models.examples import Examples
from reelgrade.operators.concurrency import run_concurrently
from reelgrade.operators.metrics import accuracy
from reelgrade.sources.storage import materialize


@dataclass(frozen=True)
class Target:
    """The target column and its classes, which models identify by index."""

    column: str
    classes: tuple[str, ...] | tuple[int, ...]

    @property
    def class_number(self) -> str:
        """SQL expression for the zero-based class index of the target value."""
        return f"array_position(array({literal_list(self.classes)}), {self.column}) - 1"

    def best_class(self, scores_col: str) -> str:
        """Return a SQL expression for the highest-scoring class; ties go to the first class."""
        position = f"int(array_position({scores_col}, array_max({scores_col})))"
        return f"try_element_at(array({literal_list(self.classes)}), {position})"


@dataclass(frozen=True)
class Predictor:
    """A fitted model with the encoder and target that it was trained with."""

    name: str
    encoder: Encoder
    target: Target
    model: Model

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, per-class ``scores`` and the ``predicted`` class."""
        scored_df = self.model.score(self.encoder.vectors(df, keep), "scores")
        predicted_expr = self.target.best_class("scores")
        return scored_df.selectExpr(*keep, "scores", f"{predicted_expr} AS predicted")


@dataclass(frozen=True)
class Experiment:
    """A materialized dataset with a ``split`` column, and the encoder shared by its models."""

    rows: DataFrame
    encoder: Encoder
    # Returns a model previously trained with this encoder, if one exists.
    load_saved: Callable[[Target, Classifier], Model | None] | None = None

    @classmethod
    def of(cls, df: DataFrame, features: FeatureSet) -> "Experiment":
        """Fit the encoder on the train split. Materialize ``df`` first, as it is read repeatedly."""
        return cls(df, Encoder.fit(df.where("split = 'train'"), features))

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")

    def fit(
        self, target: Target, *classifiers: Classifier, rows_per_task: int | None = None
    ) -> list[Predictor]:
        """Fit the classifiers concurrently on the same encoded train split, reusing saved models.

        ``rows_per_task`` controls training parallelism; see ``Examples.arrange``.
        """
        models = {
            c: self.load_saved(target, c) if self.load_saved else None
            for c in classifiers
        }
        if unfitted := [
            classifier for classifier, model in models.items() if model is None
        ]:
            df = self.train.selectExpr(
                f"{target.class_number} AS label", *self.encoder.columns
            )
            examples = Examples.arrange(
                df, self.encoder, len(target.classes), rows_per_task
            )
            fit_jobs = (partial(classifier.fit, examples) for classifier in unfitted)
            models.update(
                zip(unfitted, run_concurrently(self.rows.sparkSession, fit_jobs))
            )
        return [Predictor(c.name, self.encoder, target, models[c]) for c in classifiers]

    def held_out(
        self, predictors: Sequence[Predictor], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score the test split with each predictor. All predictors must share a target.

        Returns ``model``, the ``keep`` columns, ``actual``, ``predicted`` and ``scores``. Rows are
        encoded once and scored by all models in one pass. The scores are materialized so that the
        models are not serialized again for every downstream stage.
        """
        (target,) = {predictor.target for predictor in predictors}
        scored_df = self.encoder.vectors(
            self.test, [*keep, f"{target.column} AS actual"]
        )
        for i, predictor in enumerate(predictors):
            scored_df = predictor.model.score(scored_df, f"_scores_{i}")
        map_entries = ", ".join(
            f"'{p.name}', _scores_{i}" for i, p in enumerate(predictors)
        )
        predicted_expr = f"{target.best_class('scores')} AS predicted"
        return (
            materialize(scored_df.drop("features"))
            .selectExpr("*", f"explode(map({map_entries})) AS (model, scores)")
            .selectExpr("model", *keep, "actual", predicted_expr, "scores")
        )


def accuracy_by_model(predictions: DataFrame) -> dict[str, float]:
    """Return the accuracy of each model present in the held-out predictions."""
    return dict(
        predictions.groupBy("model")
        .agg(F.expr(accuracy("actual", "predicted")))
        .collect()
    )
