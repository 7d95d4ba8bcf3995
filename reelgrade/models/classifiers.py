"""Spark ML random forest and logistic regression classifiers with a common interface."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from reelgrade.models.examples import Examples
from reelgrade.operators.concurrency import run_concurrently
from reelgrade.operators.sampling import SEED
from reelgrade.sources.storage import any_path_matches

_RAW_OUTPUT_ONLY = {
    "rawPredictionCol": "_raw",
    "probabilityCol": "",
    "predictionCol": "",
}


class Model(Protocol):
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Score ``features`` into ``output_col``, one score per class; higher is more likely."""

    def save(self, path: str) -> None:
        """Save the model to a new directory."""


class Classifier(Protocol):
    name: ClassVar[str]

    def fit(self, examples: Examples) -> Model:
        """Fit a model. The training set may be empty or missing some classes."""

    def load(self, spark: SparkSession, path: str, n_classes: int) -> Model:
        """Load a saved model of this type."""


@dataclass(frozen=True)
class ForestModel:
    """Fitted random forest. Scores are class probabilities, uniform if it had no training data."""

    forest: RandomForestClassificationModel | None
    n_classes: int

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df, (raw_col,) = _with_raw_outputs(df, [self.forest])
        prob_exprs = (
            (
                f"{raw_col}[{i}] / {self.forest.getNumTrees}"
                if raw_col
                else f"1D / {self.n_classes}"
            )
            for i in range(self.n_classes)
        )
        return scored_df.selectExpr(
            *df.columns, f"array({', '.join(prob_exprs)}) AS {output_col}"
        )

    def importances(self) -> dict[int, float]:
        """Return nonzero impurity-based importances by slot, averaged over trees that split."""
        importances = (
            [] if self.forest is None else self.forest.featureImportances.toArray()
        )
        return {slot: float(value) for slot, value in enumerate(importances) if value}

    def save(self, path: str) -> None:
        _save_submodels([self.forest], path)


@dataclass(frozen=True)
class RandomForest:
    """Random forest classifier using bootstrap sampling and Gini impurity."""

    name: ClassVar[str] = "random_forest"

    trees: int = 100
    max_depth: int = 10
    seed: int = SEED

    def fit(self, examples: Examples) -> ForestModel:
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            cacheNodeIds=True,
            **_RAW_OUTPUT_ONLY,
        )
        forest = (
            _fit_without_summary(estimator, examples.rows) if examples.n_rows else None
        )
        return ForestModel(forest, len(examples.class_sizes))

    def load(self, spark: SparkSession, path: str, n_classes: int) -> ForestModel:
        (forest,) = _load_submodels(spark, RandomForestClassificationModel, path, 1)
        return ForestModel(forest, n_classes)


@dataclass(frozen=True)
class LogisticModel:
    """Fitted logistic regression. Scores are the probabilities of classes 0 and 1."""

    model: LogisticRegressionModel | None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df, (raw_col,) = _with_raw_outputs(df, [self.model])
        prob = f"1 / (1 + exp(-{raw_col}[1]))" if raw_col else "0.5D"
        return scored_df.selectExpr(
            *df.columns, f"array(1 - {prob}, {prob}) AS {output_col}"
        )

    def save(self, path: str) -> None:
        _save_submodels([self.model], path)


@dataclass(frozen=True)
class Logistic:
    """Binary logistic regression with an intercept."""

    name: ClassVar[str] = "logistic"

    max_iterations: int = 20
    tolerance: float = 1e-6
    l2_penalty: float = 0.0

    def fit(self, examples: Examples) -> LogisticModel:
        return LogisticModel(self.fit_class(examples, 1) if examples.n_rows else None)

    def load(self, spark: SparkSession, path: str, n_classes: int) -> LogisticModel:
        return LogisticModel(*_load_submodels(spark, LogisticRegressionModel, path, 1))

    def fit_class(
        self, examples: Examples, class_index: int
    ) -> LogisticRegressionModel:
        """Fit a one-vs-rest model for the given class."""
        estimator = LogisticRegression(
            maxIter=self.max_iterations,
            tol=self.tolerance,
            regParam=self.l2_penalty,
            **_RAW_OUTPUT_ONLY,
        )
        return _fit_without_summary(estimator, examples.one_against_rest(class_index))


@dataclass(frozen=True)
class OneVsRestModel:
    """Fitted one-vs-rest model. Scores are log-odds, null for classes with no training data."""

    models: Sequence[LogisticRegressionModel | None]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df, raw_cols = _with_raw_outputs(df, self.models)
        log_odds = ", ".join(f"{col}[1]" if col else "double(NULL)" for col in raw_cols)
        return scored_df.selectExpr(*df.columns, f"array({log_odds}) AS {output_col}")

    def save(self, path: str) -> None:
        _save_submodels(self.models, path)


@dataclass(frozen=True)
class OneVsRest:
    """One logistic regression per class, fitted concurrently.

    PySpark's own ``OneVsRest`` scores row by row in Python; this one stays in the JVM.
    """

    name: ClassVar[str] = "logistic_one_vs_rest"

    base: Logistic = Logistic()

    def fit(self, examples: Examples) -> OneVsRestModel:
        seen_classes = [i for i, size in enumerate(examples.class_sizes) if size]
        fit_jobs = (partial(self.base.fit_class, examples, i) for i in seen_classes)
        models = dict(
            zip(seen_classes, run_concurrently(examples.rows.sparkSession, fit_jobs))
        )
        return OneVsRestModel([models.get(i) for i in range(len(examples.class_sizes))])

    def load(self, spark: SparkSession, path: str, n_classes: int) -> OneVsRestModel:
        return OneVsRestModel(
            _load_submodels(spark, LogisticRegressionModel, path, n_classes)
        )


def _save_submodels(models: Sequence, path: str) -> None:
    for i, model in enumerate(models):
        if model is not None:
            model.save(f"{path}/{i}")


def _load_submodels(
    spark: SparkSession, model_cls: type, path: str, n_models: int
) -> list:
    def load(model_path: str):
        return (
            model_cls.load(model_path) if any_path_matches(spark, model_path) else None
        )

    return run_concurrently(
        spark, (partial(load, f"{path}/{i}") for i in range(n_models))
    )


def _fit_without_summary(estimator: Estimator, df: DataFrame):
    """Fit a Spark ML model and detach its training summary.

    The summary references the session and would be serialized with the model for every task. In
    Spark 4.1 that fails once anything in the session has used an ``Observation``.
    """
    model = estimator.fit(df)
    model._java_obj.setSummary(getattr(df.sparkSession._jvm, "scala.Option").empty())
    return model


def _with_raw_outputs(
    df: DataFrame, models: Sequence
) -> tuple[DataFrame, list[str | None]]:
    """Add a raw prediction array per non-None model; return the DataFrame and the column names."""
    raw_cols = [
        None if model is None else f"_raw_{i}" for i, model in enumerate(models)
    ]
    for model, col in zip(models, raw_cols):
        if col:
            df = model.transform(df).withColumnRenamed("_raw", col)
    return (
        df.withColumns({col: vector_to_array(col) for col in raw_cols if col}),
        raw_cols,
    )
