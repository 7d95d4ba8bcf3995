"""Train and compare classifiers of profit grade and profitability.

Movies are labelled over the whole table and then split by id. Scaling statistics, vocabularies and
models are fitted on the training set only. Votes and popularity are known only after release, so
these studies are explanatory; use ``prerelease_forecast`` to forecast profit.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelgrade.functions.labels import GRADES
from reelgrade.models.classifiers import Classifier, Logistic, OneVsRest, RandomForest
from reelgrade.models.experiment import Experiment, Target, accuracy_by_model
from reelgrade.models.saved import SavedModels
from reelgrade.models.tuning import cross_validate
from reelgrade.operators.metrics import roc_areas
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.operators.sampling import with_train_test_split
from reelgrade.plans.features import MOVIE_FEATURES
from reelgrade.plans.grading import grade_movies, read_outcomes
from reelgrade.sources.storage import materialize, releases_checkpoints
from reelgrade.sources.tables import MODELS, Locations, get_explicit_location

GRADE = Target("grade", GRADES)
PROFITABLE = Target("profitable", (0, 1))

# The four models of the study.
GRADE_FOREST = RandomForest(trees=100, max_depth=10)
GRADE_LOGISTIC = OneVsRest(Logistic(max_iterations=20, tolerance=1e-6))
PROFIT_FOREST = RandomForest(trees=20, max_depth=10)
PROFIT_LOGISTIC = Logistic(max_iterations=20, tolerance=1e-6)
STUDY_MODELS = {
    "grade_forest": (GRADE, GRADE_FOREST),
    "grade_logistic": (GRADE, GRADE_LOGISTIC),
    "profit_forest": (PROFITABLE, PROFIT_FOREST),
    "profit_logistic": (PROFITABLE, PROFIT_LOGISTIC),
}

# The baseline grade models, plus smaller forests and an L2-regularized logistic regression.
TUNING_CANDIDATES = (
    GRADE_FOREST,
    RandomForest(trees=20, max_depth=5),
    RandomForest(trees=50, max_depth=7),
    GRADE_LOGISTIC,
    OneVsRest(Logistic(l2_penalty=0.01)),
)

_STUDY_COLUMNS = (
    "movie_id",
    "revenue",
    "profit",
    "profitable",
    "split",
    *MOVIE_FEATURES.columns,
)


def build_grade_experiment(spark: SparkSession, locations: Locations) -> Experiment:
    """Build an experiment with a train/test split and ``grade`` and ``profitable`` labels."""
    movies = with_train_test_split(read_outcomes(spark, locations), "movie_id")
    return _build_experiment(grade_movies(movies, _STUDY_COLUMNS).rows, locations)


def build_profit_experiment(spark: SparkSession, locations: Locations) -> Experiment:
    """Build an experiment with only the ``profitable`` label, which avoids the grading sort."""
    movies = with_train_test_split(read_outcomes(spark, locations), "movie_id")
    return _build_experiment(materialize(movies.selectExpr(*_STUDY_COLUMNS)), locations)


def _build_experiment(movies: DataFrame, locations: Locations) -> Experiment:
    """Build an experiment, reusing the saved models and encoder if a ``models`` path is given."""
    if models_dir := get_explicit_location(locations, MODELS):
        saved_models = SavedModels.open(movies.sparkSession, models_dir)
        return Experiment(movies, saved_models.encoder, saved_models.load)
    return Experiment.of(movies, MOVIE_FEATURES)


def _count_rows(experiment: Experiment) -> Row:
    return experiment.rows.selectExpr(
        "count(*) AS n_rows",
        "count_if(profitable = 1) AS n_profitable",
        "count_if(split = 'train') AS n_train",
        "count_if(split = 'test') AS n_test",
    ).first()


@releases_checkpoints
def forest_multiclass(spark: SparkSession, locations: Locations) -> DataFrame:
    """Train the multiclass random forest and predict a grade for every prepared row."""
    predictions = _predict_grades(spark, locations, GRADE_FOREST)
    return predictions.selectExpr(
        "* EXCEPT (scores)", "array_max(scores) AS probability"
    )


@releases_checkpoints
def logistic_one_vs_rest(spark: SparkSession, locations: Locations) -> DataFrame:
    """Train one-vs-rest logistic models and return each row's five log-odds and predicted grade."""
    log_odds = (
        f"scores[{index}] AS score_{grade.lower()}"
        for index, grade in enumerate(GRADES)
    )
    predictions = _predict_grades(spark, locations, GRADE_LOGISTIC)
    return predictions.selectExpr("* EXCEPT (scores)", *log_odds)


def _predict_grades(
    spark: SparkSession, locations: Locations, model: Classifier
) -> DataFrame:
    experiment = build_grade_experiment(spark, locations)
    (predictor,) = experiment.fit(GRADE, model)
    predictions = predictor.predict(
        experiment.rows, ["profit_rank", "movie_id", "grade", "split"]
    )
    return predictions.withColumnRenamed("predicted", "predicted_grade")


@releases_checkpoints
def forest_binary(spark: SparkSession, locations: Locations) -> DataFrame:
    """Train the binary random forest and return each row's probability of being profitable."""
    return _predict_profitability(spark, locations, PROFIT_FOREST)


@releases_checkpoints
def logistic_binary(spark: SparkSession, locations: Locations) -> DataFrame:
    """Train the binary logistic model and return each row's probability of being profitable."""
    return _predict_profitability(spark, locations, PROFIT_LOGISTIC)


def _predict_profitability(
    spark: SparkSession, locations: Locations, model: Classifier
) -> DataFrame:
    experiment = build_profit_experiment(spark, locations)
    (predictor,) = experiment.fit(PROFITABLE, model)
    passthrough_columns = ["movie_id", "revenue", "budget", "profitable", "split"]
    return predictor.predict(experiment.rows, passthrough_columns).selectExpr(
        *passthrough_columns,
        "scores[1] AS probability",
        "int(scores[1] > 0.5) AS prediction",
    )


@releases_checkpoints
def compare_multiclass(spark: SparkSession, locations: Locations) -> DataFrame:
    """Train both multiclass models on the same split and compare their test accuracy."""
    experiment = build_grade_experiment(spark, locations)
    predictors = experiment.fit(GRADE, GRADE_FOREST, GRADE_LOGISTIC)
    accuracies = accuracy_by_model(experiment.held_out(predictors))
    n_rows, _, n_train, n_test = _count_rows(experiment)
    return create_local_dataframe(
        spark,
        [
            (model.name, n_rows, n_train, n_test, accuracies.get(model.name))
            for model in predictors
        ],
        "model string, n_rows bigint, n_train bigint, n_test bigint, accuracy double",
    )


def profit_model_areas(experiment: Experiment) -> dict[str, dict[str, float | None]]:
    """Train both binary models and return test ``auc`` and ``auc_hard``, each keyed by model."""
    predictors = experiment.fit(PROFITABLE, PROFIT_FOREST, PROFIT_LOGISTIC)
    test_predictions = experiment.held_out(predictors)
    scored_df = test_predictions.selectExpr(
        "model", "scores[1] AS score", "actual AS label"
    )
    aucs = {row.model: row.asDict() for row in roc_areas(scored_df, "model").collect()}
    return {
        metric: {
            model.name: aucs.get(model.name, {}).get(metric) for model in predictors
        }
        for metric in ("auc", "auc_hard")
    }


@releases_checkpoints
def compare_binary(spark: SparkSession, locations: Locations) -> DataFrame:
    """Train both binary models on the same split and compare their test ROC AUC.

    ``auc`` ranks the test rows by probability, and ``auc_hard`` by predicted class.
    """
    experiment = build_profit_experiment(spark, locations)
    aucs = profit_model_areas(experiment)
    counts = _count_rows(experiment)
    return create_local_dataframe(
        spark,
        [
            (model, *counts, auc, aucs["auc_hard"][model])
            for model, auc in aucs["auc"].items()
        ],
        """model string, n_rows bigint, n_profitable bigint, n_train bigint, n_test bigint,
           auc double, auc_hard double""",
    )


@releases_checkpoints
def profit_calibration(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute calibration curves for both binary models on the test set.

    Rows are binned by predicted probability in steps of 10%. A model is well calibrated where
    ``mean_probability`` is close to ``profitable_share``.
    """
    experiment = build_profit_experiment(spark, locations)
    test_predictions = experiment.held_out(
        experiment.fit(PROFITABLE, PROFIT_FOREST, PROFIT_LOGISTIC)
    )
    probability_bin = F.expr("10 * least(int(10 * scores[1]), 9) AS from_percent")
    return test_predictions.groupBy("model", probability_bin).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(scores[1]) AS mean_probability"),
        F.expr("avg(actual) AS profitable_share"),
    )


@releases_checkpoints
def grade_confusion(spark: SparkSession, locations: Locations) -> DataFrame:
    """Compute the confusion matrix of each multiclass model on the test set."""
    experiment = build_grade_experiment(spark, locations)
    predictors = experiment.fit(GRADE, GRADE_FOREST, GRADE_LOGISTIC)
    counts = (
        experiment.held_out(predictors).groupBy("model", "actual", "predicted").count()
    )
    cells = product((predictor.name for predictor in predictors), GRADES, GRADES)
    all_cells = create_local_dataframe(
        spark, cells, "model string, actual string, predicted string"
    )
    n_rows = "coalesce(count, 0)"
    return all_cells.join(counts, all_cells.columns, "left").selectExpr(
        "model",
        "actual AS grade",
        "predicted AS predicted_grade",
        f"{n_rows} AS n_rows",
        f"{n_rows} / sum(count) OVER (PARTITION BY model, actual) AS share_of_grade",
    )


@releases_checkpoints
def tune_classifiers(
    spark: SparkSession,
    locations: Locations,
    candidates: Sequence[Classifier] = TUNING_CANDIDATES,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate grade models on the training set, then evaluate the best on the test set.

    Returns one row per candidate. The most accurate candidate (the first, on a tie) is refitted on
    the full training set; ``test_accuracy`` is null for the others.
    """
    experiment = build_grade_experiment(spark, locations)
    cv_scores = cross_validate(
        experiment.train, "movie_id", MOVIE_FEATURES, GRADE, candidates, folds
    )
    best_index = max(range(len(candidates)), key=lambda index: cv_scores[index] or 0)
    test_predictions = experiment.held_out(
        experiment.fit(GRADE, candidates[best_index])
    )
    test_scores = {
        best_index: accuracy_by_model(test_predictions).get(candidates[best_index].name)
    }
    return create_local_dataframe(
        spark,
        [
            (
                candidate.name,
                repr(candidate),
                score,
                index == best_index,
                test_scores.get(index),
            )
            for index, (candidate, score) in enumerate(zip(candidates, cv_scores))
        ],
        "model string, settings string, cv_accuracy double, chosen boolean, test_accuracy double",
    )
