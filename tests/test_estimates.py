"""Tests that approximate and pseudo-random jobs stay within their documented error bounds."""

from pathlib import Path

import numpy as np
import pytest

from reelgrade.jobs import JOBS
from reelgrade.plans import audits_sql, grading_sql
from reelgrade.plans.audits import approx_distinct_counts
from reelgrade.plans.factors import approx_roc_curve
from reelgrade.plans.features import (
    MOVIE_FEATURES,
    approx_scaler_quartiles,
    shuffle_rows,
)
from reelgrade.plans.grading import approx_profit_grade, grade_by_approx_thresholds
from tests import made_up
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["larger", "dirty"])
def tables(request, sample_tables, dirty_tables):
    """Return the dataset path. The larger dataset has more rows than the sketches retain."""
    larger_tables = str(Path(sample_tables).with_name("sf0.1"))
    return larger_tables if request.param == "larger" else dirty_tables


@pytest.fixture(scope="module")
def movies(tables):
    return run_sql(f"FROM ({grading_sql.GRADED}) ORDER BY profit_rank", tables).df()


def test_approx_quartiles_are_within_rank_tolerance(spark, tables, movies):
    estimates = approx_scaler_quartiles(spark, tables).collect()
    assert [row.feature for row in estimates] == list(MOVIE_FEATURES.numeric)
    for feature, n_rows, q1, q3, iqr in estimates:
        assert (n_rows, iqr) == (len(movies), q3 - q1)
        for quantile, value in ((0.25, q1), (0.75, q3)):
            ranks = np.flatnonzero(np.sort(movies[feature]) == value) + 1
            assert np.abs(ranks - quantile * n_rows).min() <= 0.001 * n_rows + 1


def test_approx_grades_are_within_rank_tolerance(spark, tables, movies):
    graded_rows = approx_profit_grade(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in graded_rows], zip(movies.movie_id, movies.profit)
    )
    pairs = sorted({(row.profit, row.grade) for row in graded_rows}, reverse=True)
    assert len(pairs) == movies.profit.nunique()
    assert [grade for _, grade in pairs] == sorted(grade for _, grade in pairs)
    tolerance = int(0.001 * len(movies) + 1)
    exact_grades = "".join(movies.grade)
    ranks = movies.groupby("profit").indices
    for profit, grade in pairs:
        assert (
            grade
            in exact_grades[
                max(ranks[profit][0] - tolerance, 0) : ranks[profit][-1] + tolerance + 1
            ]
        )


@pytest.mark.parametrize("n_rows", range(1, 13))
def test_approx_grades_are_exact_for_small_tables(spark, n_rows):
    graded_df = grade_by_approx_thresholds(spark.range(n_rows, 0, -1).toDF("profit"))
    quintiles = np.array_split(range(n_rows), 5)
    expected = [grade for grade, ranks in zip("ABCDE", quintiles) for _ in ranks]
    assert [row.grade for row in graded_df.collect()] == expected


def test_approx_roc_curve_is_within_tolerance(spark, tables, movies):
    by_score = (
        movies.groupby("num_voted_users").profitable.agg(["size", "sum"])[::-1].cumsum()
    )
    exact_fpr, exact_tpr = (
        np.append(0, counts / counts.max())
        for counts in (by_score["size"] - by_score["sum"], by_score["sum"])
    )
    grid = np.linspace(0, 2, 20_001)
    interp_fpr, interp_tpr = (
        np.interp(grid, exact_fpr + exact_tpr, axis) for axis in (exact_fpr, exact_tpr)
    )

    fpr_percents, tprs, aucs = zip(*approx_roc_curve(spark, tables).collect())
    assert fpr_percents == tuple(range(101))
    assert list(tprs) == sorted(tprs) and tprs[0] >= 0 and tprs[-1] <= 1
    assert list(set(aucs)) == [
        pytest.approx(np.trapezoid(exact_tpr, exact_fpr), abs=0.002)
    ]
    for fpr_percent, tpr in zip(fpr_percents, tprs):
        assert (
            np.maximum(abs(interp_fpr - fpr_percent / 100), abs(interp_tpr - tpr)).min()
            <= 0.002
        )


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    exact = sorted(run_sql(audits_sql.EXACT_DISTINCT_COUNTS, tables).fetchall())
    expected = [
        (*row, pytest.approx(distinct, rel=0.05, abs=2)) for *row, distinct in exact
    ]
    assert (
        sorted(map(tuple, approx_distinct_counts(spark, tables).collect())) == expected
    )


def test_shuffle_order_is_uncorrelated_with_profit_and_id(spark, tables, movies):
    shuffled = shuffle_rows(spark, tables).toArrow().to_pandas()
    assert list(shuffled.shuffle_position) == list(range(len(movies)))
    columns = ["movie_id", "num_voted_users", "profit"]
    assert_same_rows(
        *(table[columns].itertuples(index=False) for table in (shuffled, movies))
    )
    correlations = shuffled.rank().corr().shuffle_position[columns]
    assert correlations.abs().max() < 5 / np.sqrt(len(movies))


@pytest.mark.parametrize(
    "name", ["approx_scaler_quartiles", "approx_profit_grade", "shuffle_rows"]
)
def test_empty_tables_return_no_rows(spark, empty_tables, name):
    assert JOBS[name](spark, empty_tables).collect() == []


def test_empty_tables_have_no_distinct_values(spark, empty_tables):
    counts = approx_distinct_counts(spark, empty_tables).drop("field")
    assert counts.collect() == [(0, 0)] * 6


def test_roc_curve_is_empty_for_single_class(spark, tmp_path):
    all_profitable = made_up.write_tables(
        tmp_path, **made_up.make_matching_rows([1, 2])
    )
    assert approx_roc_curve(spark, all_profitable).collect() == []
