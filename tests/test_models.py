"""Tests for encoders and classifiers on small synthetic datasets with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from reelgrade.models.classifiers import Logistic, OneVsRest, RandomForest
from reelgrade.models.encoder import Encoder, FeatureSet
from reelgrade.models.examples import Examples
from reelgrade.models.experiment import Experiment, Target, accuracy_by_model
from reelgrade.models.inference import INTERCEPT, ConvergenceError, logistic_estimates
from reelgrade.models.permutation import accuracy_drops, partial_dependence
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.operators.sampling import with_train_test_split
from reelgrade.operators.vocabulary import Categorical
from reelgrade.sources.storage import materialize
from tests.support import assert_same_rows

FEATURES = FeatureSet(
    ("signal", "noise", "flat"), (Categorical("kind"), Categorical("tags", "|"))
)
SCHEMA = "signal int, noise int, flat int, kind string, tags string"
LEVEL = Target("level", ("low", "never", "middle", "high"))
SMALL_FOREST = RandomForest(trees=21, max_depth=5)


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic experiment whose ``level`` label depends only on ``signal``."""
    df = spark.range(1500).selectExpr(
        "id",
        "pmod(hash(id, 1), 90) AS signal",
        "5000 + pmod(hash(id, 2), 50) AS noise",
        "7 AS flat",
        "string(pmod(hash(id, 3), 3)) AS kind",
        "concat('a', pmod(hash(id, 4), 3), '|b') AS tags",
        "array('low', 'middle', 'high')[int(signal DIV 30)] AS level",
    )
    return Experiment.of(materialize(with_train_test_split(df, "id")), FEATURES)


@pytest.fixture(scope="module")
def predictors(planted):
    return planted.fit(LEVEL, SMALL_FOREST, OneVsRest())


class TestEncoder:
    @pytest.fixture(params=["inline", "joined"])
    def encoder(self, spark, request):
        if request.param == "joined":
            request.getfixturevalue("as_if_large")
        kinds = "zzzaabbc"
        tags = ["x|x|x", "y", "y", *["w"] * 5]
        records = [(n + 1, -10 * n, 7, kinds[n], tags[n]) for n in range(8)]
        return Encoder.fit(create_local_dataframe(spark, records, SCHEMA), FEATURES)

    def test_scales_normalizes_and_ignores_unseen_categories(self, spark, encoder):
        input_df = create_local_dataframe(
            spark, [(12, -40, 9, "b", "y|new|w|y|x"), (0, 0, 5, "new", "")], SCHEMA
        )
        assert encoder.spreads == {"signal": 4, "noise": 40, "flat": 0}
        expected = [[[x / 8 for x in (3, -1, 0, 0, 0, 1, 0, 1, 1, 1)]], [[0.0] * 10]]
        assert_same_rows(encoder.arrays(input_df, keep=[]).collect(), expected)

    def test_variant_matches_encoding_of_modified_row(self, spark, encoder):
        input_df = create_local_dataframe(
            spark, [(12, -41, 9, "b", "y|new|w|y|x"), (1, 0, 5, "new", "")], SCHEMA
        )
        base_features = np.array(
            [row.features for row in encoder.plain_arrays(input_df).collect()]
        ).T
        for value in (0, -7):
            expected = encoder.arrays(
                input_df.withColumn("signal", F.lit(value)), keep=[]
            ).collect()
            actual = encoder.variant("signal", value)(base_features).T.tolist()
            assert sorted(actual) == sorted(row.features for row in expected)

    def test_maps_slots_to_feature_names_and_source_columns(self, spark, encoder):
        slots = sorted(encoder.without_implied_slots().slots(spark).collect())
        expected_names = (
            "signal noise flat kind=z kind=a kind=b tags=w tags=x tags=y".split()
        )
        assert [(row.slot, row.feature) for row in slots] == list(
            enumerate(expected_names)
        )
        source_columns = [encoder.source_column(slot) for slot in (2, 3, 6, 7)]
        assert source_columns == ["flat", "kind", "kind", "tags"]

    def test_save_load_round_trip_preserves_encoding(self, spark, encoder, tmp_path):
        encoder.save(spark, str(tmp_path))
        input_df = create_local_dataframe(spark, [(1, 2, 3, "c", "y|x")], SCHEMA)
        loaded = Encoder.load(spark, str(tmp_path))
        assert (
            loaded.entries(input_df, keep=[]).collect()
            == encoder.entries(input_df, keep=[]).collect()
        )


def test_duplicate_examples_are_preserved_and_spread_across_partitions(spark):
    df = spark.range(160_500).selectExpr("id % 2 AS label", "label * id AS x")
    examples = Examples.arrange(
        df, Encoder({"x": 1}, [], normalized=False), n_classes=3
    )
    duplicates_df = examples.rows.where("label = 0").selectExpr(
        "spark_partition_id() AS part"
    )
    partition_sizes = [
        size for _, size in duplicates_df.groupBy("part").count().collect()
    ]
    assert examples.class_sizes == (80_250, 80_250, 0)
    assert (sum(partition_sizes), len(partition_sizes)) == (80_250, 7)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_examples_are_sparse_and_fit_same_models_as_dense_vectors(planted):
    train_df = planted.train.withColumns(
        {
            "label": F.expr("int(signal > 25 + id % 40)"),
            "kind": F.expr("string(id % 40)"),
        }
    )
    examples = Examples.arrange(train_df, Encoder.fit(train_df, FEATURES), n_classes=2)
    vectors = [row.features for row in examples.rows.collect()]
    assert all(len(vector.values) == vector.numNonzeros() for vector in vectors)
    dense_df = examples.rows.withColumn(
        "features", array_to_vector(vector_to_array("features"))
    )
    for classifier in (SMALL_FOREST, Logistic()):
        sparse_model, dense_model = (
            classifier.fit(e) for e in (examples, replace(examples, rows=dense_df))
        )
        assert (
            sparse_model.score(dense_df, "s").collect()
            == dense_model.score(dense_df, "s").collect()
        )


def test_logistic_fit_uses_all_rows_in_fewer_partitions(planted):
    train_df = planted.train.withColumn("label", F.expr("int(signal > 25 + id % 40)"))
    examples = Examples.arrange(
        train_df, planted.encoder, n_classes=2, rows_per_task=70
    )
    coalesced_df = examples.one_against_rest(1)
    assert (
        4
        <= coalesced_df.rdd.getNumPartitions()
        <= examples.rows.rdd.getNumPartitions() / 3
    )
    assert sorted(coalesced_df.collect(), key=repr) == sorted(
        examples.rows.collect(), key=repr
    )


def test_models_reach_high_holdout_accuracy(planted, predictors):
    accuracies = accuracy_by_model(planted.held_out(predictors))
    assert accuracies.keys() == {"random_forest", "logistic_one_vs_rest"}
    assert min(accuracies.values()) > 0.85


def test_scoring_works_in_session_with_observed_metrics(planted, predictors):
    for predictor in predictors:
        observation = Observation()
        scored_df = predictor.predict(planted.test, []).observe(
            observation, F.count("*").alias("n")
        )
        assert len(scored_df.collect()) == observation.get["n"] > 0


def test_signal_has_highest_feature_importance(predictors):
    importances = predictors[0].model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) == FEATURES.numeric.index("signal")
    assert FEATURES.numeric.index("flat") not in importances


def test_only_signal_has_high_permutation_importance(planted, predictors):
    importances = accuracy_drops(predictors[0], planted.test, FEATURES.columns)
    assert importances.pop("signal") > 0.5
    assert importances.pop("flat") == 0
    assert importances == pytest.approx(
        dict.fromkeys(["noise", "kind", "tags"], 0), abs=0.1
    )


def test_forest_partial_dependence_matches_mean_scores_without_exploding_rows(planted):
    df = planted.rows.selectExpr("*", "int(signal > 20 * int(kind) + id % 40) AS yes")
    (forest,) = Experiment(df, planted.encoder).fit(Target("yes", (0, 1)), SMALL_FOREST)
    grid = {"signal": [-3, 45, 45, 80], "noise": [0], "flat": [9]}
    dependence_df = partial_dependence(forest, df, grid)
    actual = {
        (feature, value): mean for feature, value, mean in dependence_df.collect()
    }

    def compute_mean_score(feature: str, value: int) -> float:
        scored_df = forest.predict(df.withColumn(feature, F.lit(value)), keep=[])
        return scored_df.selectExpr("avg(scores[1])").first()[0]

    expected = {
        (feature, v): compute_mean_score(feature, v)
        for feature in grid
        for v in {*grid[feature]}
    }
    assert actual == pytest.approx(expected, abs=1e-13)
    assert (
        "Generate inline"
        not in dependence_df._jdf.queryExecution().optimizedPlan().toString()
    )
    replicated_df = df.selectExpr("*", "explode(sequence(1, 32))").repartition(3)
    assert sorted(partial_dependence(forest, replicated_df, grid).collect()) == sorted(
        dependence_df.collect()
    )
    assert partial_dependence(forest, df.limit(0), grid).collect() == []


def test_forest_scores_equal_mean_tree_probabilities(planted, predictors):
    forest = predictors[0]
    trees = forest.model.forest.trees
    single_row_df = planted.rows.where("id = 5")
    features = planted.encoder.vectors(single_row_df, keep=[]).first().features
    expected = np.mean([tree.predictProbability(features) for tree in trees], axis=0)
    assert (
        len({tree.toDebugString.partition("\n")[2] for tree in trees})
        == SMALL_FOREST.trees
    )
    assert forest.predict(single_row_df, keep=[]).first().scores == pytest.approx(
        expected
    )


def test_class_without_examples_is_never_predicted(planted, predictors):
    forest_rows, logistic_rows = (
        model.predict(planted.test, []).collect() for model in predictors
    )
    assert {row.scores[1] for row in forest_rows} == {0}
    assert {row.scores[1] for row in logistic_rows} == {None}
    assert {row.predicted for row in forest_rows + logistic_rows} == {
        "low",
        "middle",
        "high",
    }


def test_fit_is_independent_of_partitioning_and_test_rows(
    planted, predictors, many_partitions
):
    modified_test_df = planted.test.replace({"1": "unseen"}).replace(
        {5: 10**6}, subset="signal"
    )
    df = materialize(planted.train.union(modified_test_df).repartition(5))
    repartitioned = Experiment.of(df, FEATURES)
    for original, refitted in zip(
        predictors, repartitioned.fit(LEVEL, SMALL_FOREST, OneVsRest())
    ):
        expected = original.predict(planted.rows, ["id"]).collect()
        assert refitted.predict(planted.rows, ["id"]).collect() == expected


def test_fit_on_many_partitions_is_reproducible(planted):
    train_df = planted.train.selectExpr("0 AS label", *FEATURES.columns)
    assert (
        Examples.arrange(train_df, planted.encoder, 1, 120).rows.rdd.getNumPartitions()
        >= 8
    )
    repartitioned = Experiment(
        materialize(planted.rows.repartition(3)), planted.encoder
    )
    first_df, second_df = (
        planted.held_out(
            experiment.fit(LEVEL, SMALL_FOREST, OneVsRest(), rows_per_task=120), ["id"]
        )
        for experiment in (planted, repartitioned)
    )
    assert sorted(first_df.drop("scores").collect()) == sorted(
        second_df.drop("scores").collect()
    )
    forest_filter = "model = 'random_forest'"
    assert (
        first_df.where(forest_filter).collect()
        == second_df.where(forest_filter).collect()
    )


def test_model_save_load_round_trip_preserves_scores(
    spark, planted, predictors, tmp_path
):
    features_df = planted.encoder.vectors(planted.test, keep=[])
    for classifier, (model, model_dir) in zip(
        (SMALL_FOREST, OneVsRest()),
        ((p.model, f"{tmp_path}/{p.name}") for p in predictors),
    ):
        model.save(model_dir)
        loaded = classifier.load(spark, model_dir, len(LEVEL.classes))
        assert (
            loaded.score(features_df, "s").collect()
            == model.score(features_df, "s").collect()
        )


def test_single_class_is_predicted_with_probability_one(planted):
    df = planted.rows.selectExpr("*", "1 AS yes")
    experiment = Experiment(df, planted.encoder)
    for model in experiment.fit(Target("yes", (0, 1)), SMALL_FOREST, Logistic()):
        assert model.predict(df, keep=[]).distinct().collect() == [([0, 1], 1)]


class TestLogisticEstimates:
    def test_matches_closed_form_for_two_by_two_table(self, spark):
        records = [(0, 0)] * 30 + [(0, 1)] * 10 + [(1, 0)] * 5 + [(1, 1)] * 20
        estimates = logistic_estimates(
            create_local_dataframe(spark, records, "x int, y int"), "y", {"x": "x"}
        )
        assert estimates["x"] == pytest.approx(
            (np.log(12), np.sqrt(1 / 30 + 1 / 10 + 1 / 5 + 1 / 20))
        )
        assert estimates[INTERCEPT] == pytest.approx(
            (np.log(1 / 3), np.sqrt(1 / 30 + 1 / 10))
        )

    def test_converges_to_maximum_likelihood_on_heavy_tailed_data(self, spark):
        rng = np.random.default_rng(4)
        x = np.column_stack(
            [rng.pareto(0.7, 2000), rng.standard_cauchy(2000), np.ones(2000)]
        )
        y = (rng.logistic(size=2000) < x @ [0.3, -0.5, -1]).astype(int)
        df = create_local_dataframe(
            spark, zip(x[:, 0], x[:, 1], y), "a double, b double, y bigint"
        )
        coefficients, std_errors = zip(
            *logistic_estimates(df, "y", {"a": "a", "b": "b"}).values()
        )
        probabilities = (1 + np.tanh(x @ coefficients / 2)) / 2
        assert x.T @ (y - probabilities) == pytest.approx(0, abs=1e-5)
        fisher_information = x.T @ (x * (probabilities * (1 - probabilities))[:, None])
        assert std_errors == pytest.approx(
            np.sqrt(np.linalg.inv(fisher_information).diagonal())
        )

    def test_perfect_separation_gives_infinite_standard_errors(self, spark):
        df = spark.range(-5, 5).selectExpr("id AS x", "int(id > 1) AS y")
        slope, intercept = logistic_estimates(df, "y", {"x": "x"}).values()
        assert 1 < -intercept.coefficient / slope.coefficient < 2
        assert slope.std_error == intercept.std_error == np.inf

    def test_raises_when_fit_does_not_converge(self, spark):
        df = spark.range(50).selectExpr("id AS x", "int(id % 3 = 0 OR id > 30) AS y")
        with pytest.raises(ConvergenceError):
            logistic_estimates(df, "y", {"x": "x"}, max_scans=2)

    def test_collinear_predictors_have_undefined_standard_errors(self, spark):
        df = spark.range(50).selectExpr("id % 5 AS x", "int(id % 3 = 0) AS y")
        estimates = logistic_estimates(df, "y", {"x": "x", "twice": "2 * x"})
        assert {estimate.std_error for estimate in estimates.values()} == {None}
