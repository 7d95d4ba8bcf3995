"""Tests for the physical plan properties that jobs rely on for performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from reelgrade.plans.factors import profit_by_genre
from reelgrade.plans.features import company_multi_hot
from reelgrade.plans.grading import global_rank, top_profit_movies
from reelgrade.plans.parsing import parse_ratings
from reelgrade.plans.preparation import prepare_training
from tests import made_up
from tests.support import assert_same_rows, executed_plan

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def preparation_plan(spark, sample_tables, many_partitions, configure) -> str:
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return executed_plan(prepare_training(spark, sample_tables))


def test_scans_use_column_pruning_and_predicate_pushdown(preparation_plan):
    scans = re.findall(r"FileScan.*", preparation_plan)
    assert len(scans) == 3
    assert all("PushedFilters: [IsNotNull(" in scan for scan in scans)
    assert not re.search(
        "overview|production_companies|movie_imdb_link", preparation_plan
    )


def test_plan_parses_values_once_without_python_udfs_or_broadcasts(preparation_plan):
    filters = "\n".join(re.findall(r" Filter .*", preparation_plan))
    assert filters and not re.search("from_json|RLIKE", filters)
    # Expect one typed parse, plus a fallback for values that fail it.
    assert len(re.findall(r"concat\(\[, cast_json", preparation_plan)) == 2
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", preparation_plan)


def test_number_parsing_codegen_stays_below_jit_limit(spark, sample_tables, capsys):
    parse_ratings(spark, sample_tables).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 1000 < max(method_sizes) < JIT_LIMIT_BYTES


def test_global_rank_is_sorted_without_window_function(
    spark, sample_tables, many_partitions
):
    ranked_df = global_rank(spark, sample_tables)
    assert not re.search("Window|SinglePartition", executed_plan(ranked_df))
    assert ranked_df.rdd.getNumPartitions() > 1
    assert [row.profit_rank for row in ranked_df.collect()] == list(
        range(ranked_df.count())
    )


def test_top_profit_movies_avoids_global_sort(spark, sample_tables, many_partitions):
    plan = executed_plan(top_profit_movies(spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("table", ["movies", "credits", "ratings"])
def test_duplicate_source_rows_are_spread_across_partitions(
    spark, tmp_path, as_if_large, table
):
    tables = made_up.make_matching_rows(range(400))
    made_up.write_tables(tmp_path, **tables)
    for _ in range(16):
        made_up.add_file(tmp_path, table, tables[table][:1] * 100)
    prepared_df = prepare_training(spark, tmp_path)
    partition_sizes = [
        size
        for _, size in prepared_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 1000


@pytest.mark.parametrize("job", [global_rank, company_multi_hot, profit_by_genre])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, dirty_tables, as_if_large, job
):
    result_df = job(spark, dirty_tables)
    expected = result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)
