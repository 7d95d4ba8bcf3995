"""Train the study's models once, and score submitted movies with them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelgrade.models.classifiers import Model
from reelgrade.models.encoder import Encoder
from reelgrade.models.experiment import Target
from reelgrade.models.saved import SavedModels, save_models
from reelgrade.operators.concurrency import run_concurrently
from reelgrade.plans.forecasts import parse_submissions
from reelgrade.plans.studies import GRADE, STUDY_MODELS, build_grade_experiment
from reelgrade.sources.storage import make_scratch_path, releases_checkpoints
from reelgrade.sources.tables import (
    MODELS,
    Locations,
    SourceError,
    get_explicit_location,
    read_table,
)

FORESTS = ("grade_forest", "profit_forest")

_FOREST_PREDICTION_EXPRS = (
    GRADE.best_class("grade_forest"),
    "array_max(grade_forest)",
    "profit_forest[1]",
)
_LOGISTIC_PREDICTION_EXPRS = (GRADE.best_class("grade_logistic"), "profit_logistic[1]")


@dataclass(frozen=True)
class MovieScorer:
    """A subset of the trained ``STUDY_MODELS``, keyed by name, and their fitted encoder."""

    encoder: Encoder
    models: Mapping[str, Model]

    @classmethod
    def train(
        cls,
        spark: SparkSession,
        locations: Locations,
        model_names: Sequence[str] = tuple(STUDY_MODELS),
    ) -> "MovieScorer":
        """Train the same models that ``compare_multiclass`` and ``compare_binary`` evaluate."""
        experiment = build_grade_experiment(spark, locations)

        def fit_models(target: Target) -> dict[str, Model]:
            selected_names = [
                name for name in model_names if STUDY_MODELS[name][0] == target
            ]
            predictors = experiment.fit(
                target, *(STUDY_MODELS[name][1] for name in selected_names)
            )
            return {
                name: predictor.model
                for name, predictor in zip(selected_names, predictors)
            }

        targets = dict.fromkeys(STUDY_MODELS[name][0] for name in model_names)
        results = run_concurrently(
            spark, (partial(fit_models, target) for target in targets)
        )
        return cls(
            experiment.encoder,
            {name: model for models in results for name, model in models.items()},
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        model_names: Sequence[str] = tuple(STUDY_MODELS),
    ) -> "MovieScorer":
        """Load the named models from the latest version written by ``save``."""
        saved_models = SavedModels.open(spark, model_dir)
        models = run_concurrently(
            spark,
            (partial(saved_models.load, *STUDY_MODELS[name]) for name in model_names),
        )
        if None in models:
            raise SourceError(
                f"{model_dir} lacks the model {model_names[models.index(None)]}"
            )
        return cls(saved_models.encoder, dict(zip(model_names, models)))

    def save(self, spark: SparkSession, model_dir: str) -> DataFrame:
        """Save the encoder and models as a new version in ``model_dir`` and return a listing."""
        models = {STUDY_MODELS[name]: model for name, model in self.models.items()}
        return save_models(spark, model_dir, self.encoder, models)

    def score(self, parsed_df: DataFrame) -> DataFrame:
        """Score parsed submissions with the forests. Unscorable rows get null predictions."""
        output_columns = ("predicted_grade", "grade_probability", "profit_probability")
        return self._forecast(parsed_df, output_columns, _FOREST_PREDICTION_EXPRS)

    def score_by_all(self, parsed_df: DataFrame) -> DataFrame:
        """Score parsed submissions with all four models. Unscorable rows get null predictions."""
        forest_columns = (
            "forest_grade",
            "forest_grade_probability",
            "forest_profit_probability",
        )
        output_columns = (
            *forest_columns,
            "logistic_grade",
            "logistic_profit_probability",
        )
        return self._forecast(
            parsed_df,
            output_columns,
            _FOREST_PREDICTION_EXPRS + _LOGISTIC_PREDICTION_EXPRS,
        )

    def _forecast(
        self, parsed_df: DataFrame, output_columns: Sequence[str], exprs: Sequence[str]
    ) -> DataFrame:
        scored_df = self.encoder.vectors(
            parsed_df.fillna(0), keep=["submission_id", "scorable"]
        )
        for name, model in self.models.items():
            scored_df = model.score(scored_df, name)
        prediction_exprs = (
            f"if(scorable, {expr}, NULL) AS {name}"
            for name, expr in zip(output_columns, exprs)
        )
        return scored_df.selectExpr("submission_id", "scorable", *prediction_exprs)


def load_or_train_forests(spark: SparkSession, locations: Locations) -> MovieScorer:
    """Load the two forests from the ``models`` location if set, otherwise train them."""
    if model_dir := get_explicit_location(locations, MODELS):
        return MovieScorer.load(spark, model_dir, FORESTS)
    return MovieScorer.train(spark, locations, FORESTS)


@releases_checkpoints
def train_models(
    spark: SparkSession, locations: Locations, store: str | None = None
) -> DataFrame:
    """Train the study's four models, save them to ``store`` and return a listing.

    Point the ``models`` location at that directory to reuse them in other jobs without retraining.
    """
    return MovieScorer.train(spark, locations).save(
        spark, store or make_scratch_path(spark, "models")
    )


@releases_checkpoints
def score_new_rows(spark: SparkSession, locations: Locations) -> DataFrame:
    """Predict the profit grade and profit probability for every submitted movie."""
    submissions_df = _read_submissions(spark, locations)
    return load_or_train_forests(spark, locations).score(submissions_df)


def score_with_saved_models(
    spark: SparkSession, locations: Locations, store: str | None = None
) -> DataFrame:
    """Score every submitted movie with all four saved models, including the logistic probability.

    If the ``models`` location is set, training is skipped and submissions is the only table read.
    Otherwise ``train_models`` first saves new models to ``store``.
    """
    submissions_df = _read_submissions(spark, locations)
    model_dir = get_explicit_location(locations, MODELS)
    if model_dir is None:
        model_dir = store or make_scratch_path(spark, "models")
        train_models(spark, locations, model_dir)
    return MovieScorer.load(spark, model_dir).score_by_all(submissions_df)


def _read_submissions(spark: SparkSession, locations: Locations) -> DataFrame:
    return parse_submissions(read_table(spark, locations, "submissions")).distinct()
