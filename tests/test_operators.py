"""Tests comparing DataFrame operators with brute-force results on skewed input."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgrade.operators import joins
from reelgrade.operators.concurrency import run_concurrently
from reelgrade.operators.joins import (
    find_hot_keys,
    plan_salt_grids,
    salted_join,
    with_salt_cells,
)
from reelgrade.operators.ordering import number_rows, running_totals
from reelgrade.operators.quantiles import (
    QUARTILES,
    estimated_quantiles,
    exact_quantiles,
    sketched_quantiles,
    values_at_ranks,
)
from reelgrade.operators.rows import drop_rows_with_nulls, create_local_dataframe
from reelgrade.operators.sampling import shuffle, with_train_test_split
from reelgrade.operators.statistics import (
    chi_squares,
    correlations,
    distribution_distances,
    estimate_distinct,
)
from reelgrade.operators.vocabulary import Categorical, Vocabulary
from reelgrade.sources.storage import materialize
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_drop_rows_with_nulls_keeps_empty_strings_and_nan(spark):
    records = [("", 1.0), ("a", math.nan), (None, 1.0), ("b", None)]
    df = create_local_dataframe(spark, records, "t string, x double")
    assert [row.t for row in drop_rows_with_nulls(df).collect()] == ["", "a"]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


class TestSaltedJoin:
    @pytest.fixture
    def sides(self, spark, monkeypatch):
        """Build skewed join inputs with hot keys 0 (left, duplicate rows), 1 (right) and null (both)."""
        monkeypatch.setattr(joins, "ROWS_PER_CELL", 50)
        key_template = (
            "CASE WHEN id % 6 < 2 THEN {} WHEN id % 6 > 2 THEN id DIV 4 END AS key"
        )
        ids_df = spark.range(0, 6000, numPartitions=32)
        left_df = ids_df.selectExpr(
            key_template.format(0), "if(id % 6 < 2, 0, id) AS a"
        )
        right_df = ids_df.selectExpr(key_template.format(1), "id AS b")
        return left_df, right_df, *find_hot_keys((left_df, "key"), (right_df, "key"))

    def test_finds_only_hot_keys_with_counts_for_both_sides(self, spark, sides):
        *_, hot_left, hot_right = sides
        zero_hash, one_hash, null_hash = spark.sql(
            "SELECT xxhash64(0L), xxhash64(1L), xxhash64(NULL)"
        ).first()
        assert hot_left == {zero_hash: 2001, one_hash: 2, null_hash: 1000}
        assert hot_right == {zero_hash: 1, one_hash: 2002, null_hash: 1000}

    def test_inner_join_matches_unsalted_join_and_spreads_hot_keys(self, sides):
        left_df, right_df, hot_left, hot_right = sides
        joined_df = salted_join(
            left_df, right_df, ["key"], hot_left=hot_left, hot_right=hot_right
        )
        assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
        assert largest_partition_share(joined_df.where("key = 0")) < 0.4
        assert largest_partition_share(joined_df.where("key = 1")) < 0.4

    def test_hot_key_on_both_sides_is_spread_over_salt_grid(self, spark, monkeypatch):
        monkeypatch.setattr(joins, "PAIRS_PER_CELL", 10_000)
        left_df, right_df = (
            spark.range(800).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
        )
        hot_left, hot_right = find_hot_keys((left_df, "key"), (right_df, "key"))
        joined_df = salted_join(
            left_df, right_df, ["key"], hot_left=hot_left, hot_right=hot_right
        )
        assert list(plan_salt_grids(spark, hot_left, hot_right).values()) == [(8, 8)]
        assert joined_df.selectExpr("count(*)", "count(DISTINCT a, b)").first() == (
            640_000,
            640_000,
        )
        assert largest_partition_share(joined_df) < 0.25

    @pytest.mark.parametrize("partitions", ["2000", "20000"])
    def test_replication_scales_with_key_frequency_not_partition_count(
        self, spark, configure, partitions
    ):
        keys_df = create_local_dataframe(spark, [(0,), (1,), (2,), (3,)], "key int")
        hashes = [row[0] for row in keys_df.selectExpr("xxhash64(key)").collect()]
        configure({"spark.sql.shuffle.partitions": partitions})
        hot_left = dict(zip(hashes, [40_000, 200_000, 3_000_000, 200_000]))
        grids = plan_salt_grids(spark, hot_left, {hashes[3]: 200_000})
        replica_counts = Counter(
            row.key for row in with_salt_cells(keys_df, "key", grids, side=1).collect()
        )
        assert replica_counts == {0: 1, 1: 4, 2: 64, 3: 128}

    def test_partition_assignment_is_stable_when_task_retry_reorders_rows(self, sides):
        left_df, right_df, _, hot_right = sides

        def collect_partition_assignments(sort_order):
            reordered_df = materialize(right_df.sortWithinPartitions(sort_order))
            joined_df = salted_join(left_df, reordered_df, ["key"], hot_right=hot_right)
            return joined_df.select("a", "b", F.spark_partition_id()).collect()

        assert_same_rows(
            collect_partition_assignments(F.asc("b")),
            collect_partition_assignments(F.desc("b")),
        )

    @pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
    def test_left_joins_match_unsalted_join_and_reject_right_hot_keys(self, sides, how):
        left_df, right_df, hot_left, hot_right = sides
        joined_df = salted_join(left_df, right_df, ["key"], how, hot_left=hot_left)
        assert_same_rows(
            joined_df.collect(), left_df.join(right_df, "key", how).collect()
        )
        with pytest.raises(ValueError, match=how):
            salted_join(left_df, right_df, ["key"], how, hot_right=hot_right)


class TestOrdering:
    def test_row_numbers_are_consecutive_and_sorted(self, spark):
        df = spark.range(0, 5000, numPartitions=7).selectExpr(
            "hash(id) % 40 AS score", "id"
        )
        numbered_df, n_rows = number_rows(df, [F.desc("score"), "id"], "place")
        sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.id))
        assert n_rows == 5000
        assert numbered_df.collect() == [
            (row_number, *row) for row_number, row in enumerate(sorted_rows)
        ]

    def test_duplicate_sort_keys_span_multiple_partitions(self, spark):
        df = spark.range(0, 8000, numPartitions=16).selectExpr(
            "if(id % 2 = 0, 4000, id) AS x"
        )
        numbered_df, _ = number_rows(df, ["x"], "place")
        assert [row.place for row in numbered_df.collect()] == list(range(8000))
        assert largest_partition_share(numbered_df) < 0.25

    def test_row_numbers_are_stable_under_downstream_filters_and_shuffles(self, spark):
        numbered_df, _ = number_rows(
            spark.range(0, 1000, numPartitions=5), [F.desc("id")], "place"
        )
        downstream_df = (
            numbered_df.where("id % 3 = 0")
            .union(numbered_df)
            .coalesce(2)
            .repartition(3)
        )
        assert {row.place + row.id for row in downstream_df.collect()} == {999}

    def test_running_totals_within_large_and_small_groups(self, spark):
        df = spark.range(900).selectExpr(
            "if(id % 2 = 0, 0, id % 101) AS g", "id", "id % 7 AS w"
        )
        records = df.collect()
        totals, expected = Counter(), []
        for group, row_id, weight in records:
            expected.append((group, row_id, weight, totals[group]))
            totals[group] += weight
        actual = running_totals(df, "g", "id", ["w"]).collect()
        assert_same_rows(actual, [(*row, totals[row[0]]) for row in expected])


class TestQuantiles:
    def test_quartiles_are_not_interpolated(self, spark):
        assert exact_quantiles(spark.range(1, 9), ["id"], QUARTILES) == (
            8,
            {"id": [2, 6]},
        )

    def test_matches_full_sort_on_edge_case_distributions(self, spark):
        rng, n_rows = random.Random(3), 3000
        columns = {
            "anywhere": [rng.randint(-(2**63), 2**63 - 1) for _ in range(n_rows)],
            "extremes": [
                rng.choice([-(2**63), 0, 2**63 - 2, 2**63 - 1]) for _ in range(n_rows)
            ],
            "huddled": [-(10**18) + rng.randint(0, 5000) for _ in range(n_rows)],
            "hot": [
                rng.choice([70_000, rng.randint(-(10**5), 10**6)])
                for _ in range(n_rows)
            ],
        }
        schema = ", ".join(f"{name} bigint" for name in columns)
        df = create_local_dataframe(spark, zip(*columns.values()), schema)
        probabilities = [
            Fraction(1, n_rows),
            Fraction(1, 7),
            Fraction(1, 2),
            Fraction(4, 5),
            Fraction(1),
        ]
        assert exact_quantiles(df, list(columns), probabilities).values == {
            name: [sorted(values)[math.ceil(p * n_rows) - 1] for p in probabilities]
            for name, values in columns.items()
        }

    def test_estimates_are_column_values_beyond_double_precision(self, spark):
        df = spark.range(1000).selectExpr(f"{2**53 + 1} + 2 * id AS odd")
        lower, upper = estimated_quantiles(df, ["odd"], QUARTILES, 0.01).values["odd"]
        assert lower - 2**53 in range(479, 521, 2) and upper - 2**53 in range(
            1479, 1521, 2
        )

    def test_empty_input_returns_no_quantiles(self, spark):
        assert exact_quantiles(spark.range(0), ["id"], QUARTILES) == (0, {})

    def test_out_of_range_rank_raises(self, spark):
        with pytest.raises(ValueError, match="outside"):
            values_at_ranks(spark.range(3), ["id"], lambda n_rows: [n_rows + 1])


class TestVocabulary:
    def test_orders_by_frequency_then_code_point(self, spark):
        values = ["x|x|x", "b", "b|", "a|B", "a", None, ""]
        df = create_local_dataframe(
            spark, [(value,) for value in values], "tags string"
        )
        vocabulary_df = Vocabulary.fit(df, Categorical("tags", "|")).table
        expected = [
            (0, "x", 3, 1),
            (1, "a", 2, 2),
            (2, "b", 2, 2),
            (3, "", 1, 1),
            (4, "B", 1, 1),
        ]
        assert vocabulary_df.collect() == expected

    def test_large_vocabulary_indexes_every_category(self, spark):
        df = spark.range(2000).selectExpr(
            "id", "concat('rare', 10000 + id, '|hot||hot') AS tags"
        )
        vocabulary = Vocabulary.fit(df, Categorical("tags", "|", keep_empty=False))
        slots = (
            vocabulary.look_up(df, "matches").selectExpr("id", "matches.slot").collect()
        )
        assert vocabulary.n_slots == 2001
        assert dict(slots) == {row_id: [0, row_id + 1] for row_id in range(2000)}
        categories_df = create_local_dataframe(
            spark, [("hot",), ("rare11999",), ("new",)], "category string"
        )
        assert vocabulary.unknown(categories_df).collect() == [("new",)]


class TestSampling:
    def test_split_depends_only_on_key_and_seed(self, spark):
        keys_df = spark.range(4000)
        split_by_key = dict(with_train_test_split(keys_df, "id").collect())
        assert (
            dict(
                with_train_test_split(keys_df.where("id > 3990"), "id").collect()
            ).items()
            <= split_by_key.items()
        )
        assert (
            dict(with_train_test_split(keys_df, "id", seed=7).collect()) != split_by_key
        )
        for key_range in (range(2000), range(2000, 4000)):
            train_fraction = np.mean(
                [split_by_key[key] == "train" for key in key_range]
            )
            assert train_fraction == pytest.approx(0.8, abs=2 / math.sqrt(2000))

    def test_shuffle_is_deterministic_permutation(self, spark):
        df = spark.range(3000).selectExpr("id DIV 2 AS x")
        shuffled = shuffle(df, "place").rows.collect()
        positions, values = zip(*shuffled)
        assert positions == tuple(range(3000))
        assert sorted(values) == [row.x for row in df.collect()]
        assert abs(np.corrcoef(positions, values)[0, 1]) < 5 / math.sqrt(3000)
        assert shuffle(df.repartition(5), "place").rows.collect() == shuffled
        assert shuffle(df, "place", seed=7).rows.collect() != shuffled


def test_quantile_sketches_stay_within_rank_error_on_many_skewed_partitions(spark):
    df = spark.range(0, 200_000, numPartitions=100).selectExpr(
        "if(id < 30000 OR id % 50 = 0, id, NULL) AS thinned", "bigint(NULL) AS absent"
    )
    values = np.array([n for n in range(200_000) if n < 30_000 or n % 50 == 0])
    probabilities = np.linspace(0, 1, 101)
    n_rows, quantiles = sketched_quantiles(
        df, df.columns, probabilities, rank_error=0.005
    )
    assert n_rows == 200_000 and list(quantiles) == ["thinned"]
    assert np.isin(quantiles["thinned"], values).all()
    assert (
        abs(
            np.searchsorted(values, quantiles["thinned"]) / len(values) - probabilities
        ).max()
        <= 0.005
    )


class TestStatistics:
    def test_correlations_are_numerically_stable_with_large_offsets(self, spark):
        df = spark.range(0, 999, numPartitions=7).selectExpr(
            "id + 1000000000000 AS far",
            "id * id AS square",
            "123456789012345677 AS constant",
        )
        expected = np.corrcoef(np.arange(999), np.arange(999) ** 2)[0, 1]
        actual = {
            (a, b): value for a, b, value in correlations(df, df.columns).collect()
        }
        assert actual == {
            ("constant", "far"): None,
            ("constant", "square"): None,
            ("far", "square"): pytest.approx(expected, rel=1e-6),
        }

    def test_distances_between_distributions(self, spark):
        schema = "near int, same int, apart int"
        baseline_df = create_local_dataframe(
            spark, [(1, 1, 1), (2, 1, 1), (2, 5, 2), (3, 5, 2)], schema
        )
        current_df = create_local_dataframe(spark, [(2, 1, -1), (4, 5, 0)], schema)
        expected = [("near", 4, 2, 0.5, 1), ("same", 4, 2, 0, 0), ("apart", 4, 2, 1, 2)]
        assert (
            distribution_distances(
                baseline_df, current_df, baseline_df.columns
            ).collect()
            == expected
        )
        assert distribution_distances(
            baseline_df, current_df.limit(0), ["near"]
        ).first()[1:] == (4, 0, None, None)

    def test_chi_square_of_perfectly_associated_and_independent_factors(self, spark):
        half_count = 5 * 10**11
        counts = [
            ("perfect", half_count, half_count),
            ("perfect", half_count, 0),
            ("single", 2 * half_count, half_count),
        ]
        counts += [("useless", half_count, half_count // 2)] * 2
        contingency_df = create_local_dataframe(
            spark, counts, "factor string, n_rows bigint, n_positive bigint"
        )
        expected = [
            ("perfect", 2, 1e12, 1.0),
            ("single", 1, None, None),
            ("useless", 2, 0.0, 0.0),
        ]
        assert_same_rows(
            chi_squares(contingency_df, 2 * half_count, half_count).collect(), expected
        )

    def test_distinct_estimates_are_within_five_percent(self, spark):
        fields = {"many": "array(string(id), '', NULL, 'hot')", "none": "array('')"}
        many_stats, none_stats = sorted(
            estimate_distinct(spark.range(200_000), fields).collect()
        )
        assert tuple(many_stats) == ("many", 400_000, pytest.approx(200_001, rel=0.05))
        assert none_stats == ("none", 0, 0)
