"""Test the model training jobs for held-out performance and consistency with each other."""

import logging
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from reelgrade.jobs import JOBS
from reelgrade.models.classifiers import RandomForest
from reelgrade.models.examples import Examples
from reelgrade.plans import features_sql, forecasts_sql, grading_sql, preparation_sql
from reelgrade.plans.features import MOVIE_FEATURES
from reelgrade.plans.forecasts import BAND_FEATURES, PRERELEASE_FEATURES
from reelgrade.plans.overview import profit_study, run_study
from reelgrade.plans.preparation import prepare_training
from reelgrade.plans.scoring import MovieScorer, train_models
from reelgrade.plans.studies import GRADE_FOREST, tune_classifiers
from tests import made_up
from tests.support import assert_same_rows, pairwise_auc, run_concurrently, run_sql

GRADE_JOBS = {
    "random_forest": "forest_multiclass",
    "logistic_one_vs_rest": "logistic_one_vs_rest",
}
PROFIT_JOBS = {"random_forest": "forest_binary", "logistic": "logistic_binary"}
SAMPLE_JOBS = [
    *GRADE_JOBS.values(),
    *PROFIT_JOBS.values(),
    "compare_binary",
    "compare_multiclass",
    "factor_response",
    "feature_importance",
    "feature_matrix_study",
    "grade_confusion",
    "grade_profit_ranges",
    "held_out_predictions",
    "importance_ranking",
    "logistic_coefficients",
    "permutation_importance",
    "prerelease_forecast",
    "profit_calibration",
    "revenue_band_study",
    "score_new_rows",
]
ROWS_FOR_EMPTY_TABLES = {
    "profit_study": 22,
    "compare_multiclass": 2,
    "compare_binary": 2,
    "grade_confusion": 50,
    "feature_importance": 12,
    "logistic_coefficients": 13,
    "revenue_band_study": 2,
    "permutation_importance": 14,
    "prerelease_forecast": 0,
    "profit_calibration": 0,
    "factor_response": 0,
    "feature_matrix_study": 18,
    "score_with_saved_models": 0,
    "stream_score_new_rows": 0,
}


@pytest.fixture(scope="module")
def result(spark, sample_tables):
    """Return a lookup function for job results on the sample tables. Jobs don't share models."""
    futures = run_concurrently(
        lambda name: JOBS[name](spark, sample_tables).toArrow(), SAMPLE_JOBS
    )
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def results_of_nothing(spark, empty_tables):
    job_names = ROWS_FOR_EMPTY_TABLES
    return run_concurrently(
        lambda name: JOBS[name](spark, empty_tables).collect(), job_names
    )


@pytest.fixture(scope="module")
def earlier_results(spark, sample_tables, tmp_path_factory) -> dict[str, str]:
    """Save a prepared table and the models trained on it, and return their paths."""
    folder = tmp_path_factory.mktemp("earlier")
    prepared_path = f"{folder}/prepared"
    models_path = f"{folder}/models"
    prepare_training(spark, sample_tables).write.parquet(prepared_path)
    train_models(spark, {"prepared": prepared_path}, store=models_path)
    return {"prepared": prepared_path, "models": models_path}


@pytest.fixture
def without_training(earlier_results, result, monkeypatch):
    monkeypatch.delattr(Examples, "arrange")


@pytest.fixture(scope="module")
def query(sample_tables):
    return lambda sql: run_sql(sql, sample_tables).df()


def assert_rows_match_on_expected_columns(
    actual: pd.DataFrame, expected: pd.DataFrame
) -> None:
    assert_same_rows(
        actual[expected.columns].itertuples(False), expected.itertuples(False)
    )


def test_features_exclude_targets_and_ids():
    target_columns = {
        "revenue",
        "world_revenue",
        "profit",
        "profit_rank",
        "grade",
        "label",
        "band",
    }
    for features in (MOVIE_FEATURES, PRERELEASE_FEATURES, BAND_FEATURES):
        assert not {*target_columns, "profitable", "movie_id", "title"} & set(
            features.columns
        )


@pytest.mark.parametrize("model", GRADE_JOBS)
def test_grade_predictions_match_reported_accuracy(result, query, model):
    rows = result(GRADE_JOBS[model])
    assert_rows_match_on_expected_columns(
        rows, query(grading_sql.PROFIT_GRADE).drop(columns="profit")
    )
    test = rows[rows.split == "test"]
    reported = result("compare_multiclass").set_index("model").loc[model]
    assert list(reported[:3]) == [len(rows), len(rows) - len(test), len(test)]
    assert reported.accuracy == (test.grade == test.predicted_grade).mean() > 0.35


def test_predicted_grade_has_highest_score(result):
    assert result("forest_multiclass").probability.between(0.2, 1).all()
    rows = result("logistic_one_vs_rest")
    best_column = rows.filter(like="score_").idxmax(axis=1)
    assert (best_column == "score_" + rows.predicted_grade.str.lower()).all()


@pytest.mark.parametrize("model", GRADE_JOBS)
def test_confusion_matrix_matches_held_out_predictions(result, model):
    test = result(GRADE_JOBS[model]).query("split == 'test'")
    held_out = result("held_out_predictions").query("model == @model")
    assert_rows_match_on_expected_columns(test, held_out.drop(columns="model"))
    counts = Counter(zip(test.grade, test.predicted_grade))
    class_sizes = Counter(test.grade)
    expected = [
        (
            model,
            grade,
            pred,
            counts[grade, pred],
            counts[grade, pred] / class_sizes[grade],
        )
        for grade in "ABCDE"
        for pred in "ABCDE"
    ]
    assert_same_rows(
        result("grade_confusion").query("model == @model").itertuples(False), expected
    )
    assert counts["A", "A"] > counts["A", "E"]


@pytest.mark.parametrize("model", PROFIT_JOBS)
def test_profit_predictions_match_reported_auc(result, query, model):
    rows = result(PROFIT_JOBS[model])
    assert_rows_match_on_expected_columns(rows, query(features_sql.TRAIN_TEST_SPLIT))
    assert (rows.prediction == (rows.probability > 0.5)).all()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    reported = result("compare_binary").set_index("model").loc[model]
    n_profitable = (rows.revenue > rows.budget).sum()
    assert list(reported[:4]) == [len(rows), n_profitable, len(train), len(test)]
    assert reported.auc == pytest.approx(
        pairwise_auc(test.probability, test.profitable)
    )
    assert reported.auc_hard == pytest.approx(
        pairwise_auc(test.prediction, test.profitable)
    )
    assert reported.auc > 0.7 and reported.auc_hard > 0.6
    assert train.probability.mean() == pytest.approx(train.profitable.mean(), abs=0.03)


@pytest.mark.parametrize("model", PROFIT_JOBS)
def test_calibration_bins_held_out_probabilities(result, model):
    test = result(PROFIT_JOBS[model]).query("split == 'test'")
    bins = test.groupby((10 * test.probability).astype(int).clip(upper=9))
    expected = [
        (
            model,
            10 * bin_index,
            len(rows),
            rows.probability.mean(),
            rows.profitable.mean(),
        )
        for bin_index, rows in bins
    ]
    calibration = result("profit_calibration").query("model == @model")
    assert_same_rows(calibration.itertuples(False), expected)


def test_permutation_importance_ranks_budget_above_cast_gender(result):
    importances = result("permutation_importance")
    assert_rows_match_on_expected_columns(
        importances, result("importance_ranking")[["feature", "importance"]]
    )
    accuracy_drop = dict(zip(importances.feature, importances.accuracy_drop))
    assert accuracy_drop["budget"] > max(accuracy_drop["second_cast_gender"], 0)


def test_importances_cover_all_features_and_aggregate_to_ranking(result, query):
    features = result("feature_importance")
    ranking = result("importance_ranking")
    ratings = "content_rating=" + query(features_sql.INDEX_CATEGORY).content_rating
    genres = "genres=" + query(features_sql.CATEGORY_VOCABULARY).genre
    assert sorted(features.feature) == sorted(
        [*MOVIE_FEATURES.numeric, *ratings, *genres]
    )
    assert (
        features.importance.min() >= 0 and features.importance.sum() == pytest.approx(1)
    )
    importance = dict(zip(ranking.feature, ranking.importance))
    assert importance == pytest.approx(
        features.groupby("source_column").importance.sum().to_dict()
    )
    assert list(ranking.importance_rank) == list(range(1, 15))
    assert ranking.importance.is_monotonic_decreasing
    weak_feature_importance = max(
        importance["release_month"], importance["second_cast_gender"]
    )
    assert (
        min(importance["budget"], importance["num_voted_users"])
        > weak_feature_importance
    )


def test_profit_study_matches_individual_jobs(spark, sample_tables, result, caplog):
    with caplog.at_level(logging.INFO, "reelgrade"):
        study = profit_study(spark, sample_tables).collect()
    binary_metrics = result("compare_binary")
    expected = [("rows", "prepared", int(binary_metrics.n_rows[0]), None)]
    expected.append(("rows", "profitable", int(binary_metrics.n_profitable[0]), None))
    for grade, _, lowest, highest in result("grade_profit_ranges").itertuples(
        index=False
    ):
        expected += [
            ("min_profit", grade, lowest, None),
            ("max_profit", grade, highest, None),
        ]
    for section, job in [
        ("accuracy", "compare_multiclass"),
        ("auc", "compare_binary"),
        ("auc_hard", "compare_binary"),
        ("importance", "importance_ranking"),
    ]:
        items = zip(result(job).iloc[:, 0], result(job)[section])
        expected += [(section, item, None, value) for item, value in items]
    assert len(study) == 32 and set(study) == set(expected)
    assert sum("held-out movie" in message for message in caplog.messages) == 5


def test_coefficients_maximise_likelihood(result, query):
    movies = query(grading_sql.OUTCOMES)
    features = movies[list(MOVIE_FEATURES.numeric)].to_numpy(float)
    q1, q3 = np.quantile(features, [0.25, 0.75], axis=0, method="inverted_cdf")
    x = np.column_stack([features / (q3 - q1), np.ones(len(movies))])
    fitted = result("logistic_coefficients")
    probability = (1 + np.tanh(x @ fitted.coefficient / 2)) / 2
    covariance = np.linalg.inv(x.T @ (x * (probability * (1 - probability))[:, None]))
    assert covariance @ x.T @ (movies.profitable - probability) == pytest.approx(
        0, abs=1e-6
    )
    assert list(fitted.std_error) == pytest.approx(np.sqrt(covariance.diagonal()))


def test_every_submission_is_scored_or_flagged(result, query):
    scores = result("score_new_rows")
    assert_rows_match_on_expected_columns(
        scores, query("SELECT DISTINCT submission_id FROM submissions")
    )
    scored = scores[scores.scorable]
    assert_rows_match_on_expected_columns(
        scored, query(forecasts_sql.SCORABLE_SUBMISSIONS)[["submission_id"]]
    )
    assert scores[~scores.scorable].iloc[:, 2:].isna().all(axis=None)
    assert scored.grade_probability.between(0.2, 1).all()
    assert scored.profit_probability.between(0, 1).all()
    by_grade = scored.groupby("predicted_grade").profit_probability.mean()
    assert by_grade["A"] > by_grade["E"]


def test_saved_models_score_submissions_without_retraining(
    spark, sample_tables, earlier_results, result, without_training
):
    models_path = earlier_results["models"]
    locations = {
        "models": models_path,
        "submissions": f"{sample_tables}/submissions.parquet",
    }
    scores = JOBS["score_with_saved_models"](spark, locations).toArrow().to_pandas()
    assert scores[~scores.scorable].iloc[:, 2:].isna().all(axis=None)
    scored = scores[scores.scorable]
    expected = result("score_new_rows").query("scorable")
    assert_same_rows(scored.iloc[:, :5].itertuples(False), expected.itertuples(False))
    assert (
        scored.logistic_profit_probability.corr(scored.forest_profit_probability) > 0.6
    )
    by_grade = scored.groupby("logistic_grade").logistic_profit_probability.mean()
    assert by_grade["A"] > by_grade["E"]
    (grade_forest,) = MovieScorer.load(
        spark, models_path, ["grade_forest"]
    ).models.values()
    assert grade_forest.forest.getNumTrees == 100


def test_study_runs_from_saved_artifacts_without_source_tables(
    spark, earlier_results, result, without_training
):
    metrics, predictions = (
        df.toArrow().to_pandas() for df in run_study(spark, earlier_results)
    )
    metrics_by_section = metrics.groupby("section").learned_value.agg(list)
    assert metrics_by_section["accuracy"] == list(result("compare_multiclass").accuracy)
    assert metrics_by_section["auc"] == list(result("compare_binary").auc)
    test = result("forest_multiclass").query("split == 'test'")[predictions.columns]
    assert len(predictions) == 5 and {*predictions.itertuples(False)} <= {
        *test.itertuples(False)
    }


def test_features_zeroed_by_scaling_have_zero_importance(result, query):
    study = (
        result("feature_matrix_study").set_index(["section", "item"]).value.sort_index()
    )
    scaler_stats = query(features_sql.SCALER_QUARTILES)
    assert sorted(study["importance"].index) == sorted(scaler_stats.feature)
    assert study["importance"].sum() == pytest.approx(1)
    assert (study["importance"][scaler_stats.feature[scaler_stats.erased]] == 0).all()
    for section, min_score in {"accuracy": 0.35, "auc": 0.7, "auc_hard": 0.6}.items():
        assert len(study[section]) == 2 and study[section].min() >= min_score


def test_profit_probability_increases_with_vote_count(result, query):
    movies = query(grading_sql.OUTCOMES)
    response = result("factor_response")
    indices = [-(-k * len(movies) // 10) - 1 for k in range(1, 10)]
    deciles = {
        (name, v)
        for name in MOVIE_FEATURES.numeric
        for v in np.sort(movies[name])[indices]
    }
    assert sorted(zip(response.feature, response.feature_value)) == sorted(deciles)
    votes = response.query("feature == 'num_voted_users'").sort_values("feature_value")
    assert votes.mean_probability.iloc[-1] > votes.mean_probability.iloc[0] + 0.05


def test_forecast_covers_years_after_cutoff(result, query):
    movies = query(grading_sql.OUTCOMES)[
        ["movie_id", "release_year", "budget", "profitable"]
    ]
    cutoff = np.quantile(movies.release_year, 0.8, method="inverted_cdf")
    forecast = result("prerelease_forecast")
    assert_rows_match_on_expected_columns(
        forecast, movies[movies.release_year > cutoff]
    )
    assert pairwise_auc(forecast.probability, forecast.profitable) > 0.55


def test_band_models_meet_majority_baseline_within_tolerance(result, query):
    movies = query(preparation_sql.TOP_GROSSING_CATALOG)
    study = result("revenue_band_study")
    assert set(movies) == {
        "movie_id",
        "title",
        "world_revenue",
        "band",
        *BAND_FEATURES.columns,
    }
    assert set(zip(study.n_rows, study.n_bands)) == {
        (len(movies), movies.band.nunique())
    }
    assert (study.n_bands_predicted >= 2).all()
    assert (study.accuracy >= study.majority_accuracy - 0.08).all()


def test_tuning_evaluates_only_best_candidate_on_test_set(spark, sample_tables):
    candidates = [
        RandomForest(trees=1, max_depth=0),
        RandomForest(trees=8, max_depth=5),
    ]
    baseline, best = tune_classifiers(
        spark, sample_tables, candidates, folds=2
    ).collect()
    assert (baseline.chosen, baseline.test_accuracy, best.chosen) == (False, None, True)
    assert baseline.cv_accuracy < best.cv_accuracy and best.test_accuracy > 0.35


def test_default_tuning_candidates_include_study_models(spark, dirty_tables):
    rows = tune_classifiers(spark, dirty_tables, folds=2).collect()
    assert rows[0].settings == repr(GRADE_FOREST)
    assert {row.model for row in rows} == {*GRADE_JOBS}
    assert [row.cv_accuracy for row in rows if row.chosen] == [
        max(r.cv_accuracy for r in rows)
    ]


@pytest.mark.parametrize("name", ROWS_FOR_EMPTY_TABLES)
def test_empty_tables_produce_null_or_zero_metrics(results_of_nothing, name):
    rows = results_of_nothing[name].result()
    assert len(rows) == ROWS_FOR_EMPTY_TABLES[name]
    assert not any(value for row in rows for value in row if not isinstance(value, str))


def test_constant_features_have_zero_importance(spark, tmp_path):
    study = profit_study(
        spark, made_up.write_tables(tmp_path, **made_up.make_matching_rows([3, 2, 1]))
    )
    metrics = study.toArrow().to_pandas().set_index(["section", "item"])
    assert metrics.exact_value["max_profit"].to_dict() == {"A": 3, "B": 2, "C": 1}
    assert list(metrics.learned_value["importance"]) == [0] * 14
