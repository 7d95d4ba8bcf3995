"""Test that streams and upserts give the same result regardless of batching, order and replay."""

import os
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from reelgrade.models.classifiers import ForestModel
from reelgrade.models.encoder import Encoder
from reelgrade.plans import updates_sql
from reelgrade.plans.scoring import MovieScorer, score_new_rows
from reelgrade.plans.updates import regrade_after_updates, upsert_movies
from reelgrade.sources.versions import VersionStore
from reelgrade.streaming import feeds, feeds_sql, history
from tests import made_up
from tests.made_up import add_file, update, write_tables
from tests.support import assert_matches_sql, executed_plan


def prepare_micro_batches(folder: Path, table: str) -> list[list[dict]]:
    """Write the dirty tables with `table` left empty; return its shuffled rows in three batches."""
    tables = made_up.make_dirty_rows()
    rows = tables.pop(table)
    random.Random(2).shuffle(rows)
    write_tables(folder, **tables)
    return [rows[start::3] for start in range(3)]


def delete_last_commit(store: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = store / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (feeds.stream_training_rows, "ratings", feeds_sql.STREAM_TRAINING_ROWS),
        (
            feeds.stream_unseen_categories,
            "submissions",
            feeds_sql.STREAM_UNSEEN_CATEGORIES,
        ),
        (feeds.stream_revenue_bands, "movie_updates", feeds_sql.STREAM_REVENUE_BANDS),
    ],
    ids=["training_rows", "unseen_categories", "revenue_bands"],
)
def test_streams_resume_after_a_crash(spark, tmp_path, job, table, sql):
    data = tmp_path / "data"
    store = tmp_path / "store"
    first_batch, *later_batches = prepare_micro_batches(data, table)
    add_file(data, table, first_batch)
    assert_matches_sql(job(spark, data, str(store)), sql, data)

    delete_last_commit(store)
    for batch in [*later_batches, first_batch]:
        add_file(data, table, batch)
    assert_matches_sql(job(spark, data, str(store), files_per_batch=2), sql, data)
    assert_matches_sql(job(spark, data, str(store)), sql, data)


def test_scoring_resumes_with_saved_models(spark, tmp_path, as_if_large, monkeypatch):
    data = tmp_path / "data"
    store = tmp_path / "store"
    first_batch, *later_batches = prepare_micro_batches(data, "submissions")
    add_file(data, "submissions", first_batch)
    scored_df = feeds.stream_score_new_rows(spark, data, str(store))
    assert scored_df.count() == len({row["submission_id"] for row in first_batch})

    delete_last_commit(store)
    for batch in [*later_batches, first_batch]:
        add_file(data, "submissions", batch)
    expected = sorted(score_new_rows(spark, data).collect())
    monkeypatch.delattr(MovieScorer, "train")
    resumed_df = feeds.stream_score_new_rows(spark, data, str(store), files_per_batch=2)
    assert sorted(resumed_df.collect()) == expected


def test_batch_scoring_uses_at_most_one_task_per_core(spark, tmp_path, configure):
    cores = spark.sparkContext.defaultParallelism
    store = f"{tmp_path}/store"
    write_tables(
        tmp_path, submissions=[made_up.make_submission(i) for i in range(40 * cores)]
    )
    untrained = {
        "grade_forest": ForestModel(None, 5),
        "profit_forest": ForestModel(None, 2),
    }
    MovieScorer(Encoder({"budget": 1}, [], normalized=False), untrained).save(
        spark, f"{store}/models"
    )
    configure({"spark.sql.shuffle.partitions": str(3 * cores)})
    scored_df = feeds.stream_score_new_rows(spark, tmp_path, store)
    assert sorted(row.submission_id for row in scored_df.collect()) == list(
        range(40 * cores)
    )
    assert len(scored_df.inputFiles()) <= cores


def test_duplicate_submissions_are_counted_once(spark, tmp_path, as_if_large):
    rows = [made_up.make_submission(i, genres="Drama|New|New") for i in range(200)]
    write_tables(tmp_path, submissions=rows, **made_up.make_matching_rows([1]))
    assert (
        feeds.stream_unseen_categories(spark, tmp_path, f"{tmp_path}/store").first()[-1]
        == 200
    )

    add_file(
        tmp_path,
        "submissions",
        [rows[0], made_up.make_submission(200, genres="New")] * 15_000,
    )
    counts = feeds.stream_unseen_categories(
        spark, tmp_path, f"{tmp_path}/store"
    ).collect()
    assert counts == [(date(2024, 1, 1), "genres", "New", 201)]


def test_bands_apply_corrections_and_ignore_stale_updates(spark, tmp_path):
    def apply_updates(*updates):
        add_file(tmp_path, "movie_updates", updates)
        return sorted(
            feeds.stream_revenue_bands(spark, tmp_path, f"{tmp_path}/store").collect()
        )

    assert apply_updates(update(1, 7, revenue="5"), update(2, 8, revenue="6")) == [
        (1, 2, 11)
    ]
    corrected = apply_updates(
        update(3, 7, day=2, revenue="3e8"), update(4, 8, revenue="unknown")
    )
    assert corrected == [(0, 1, None), (2, 1, 300_000_000)]
    assert (
        apply_updates(update(5, 7, day=1, revenue="5"), update(6, "", day=9))
        == corrected
    )


def test_bands_handle_missing_values_duplicates_and_empty_batches(spark, tmp_path):
    def apply_updates(*updates):
        add_file(tmp_path, "movie_updates", updates)
        return sorted(
            feeds.stream_revenue_bands(spark, tmp_path, f"{tmp_path}/store").collect()
        )

    # These malformed messages are synthetic test data.
    assert apply_updates(update(1, 1, id=None), update(2, 1, id="")) == []
    duplicates = [update(3, 7, revenue=None), update(4, 7, id=" 7", revenue="5")] * 2
    assert apply_updates(*duplicates) == [(0, 1, None), (1, 1, 5)]
    assert apply_updates() == [(0, 1, None), (1, 1, 5)]
    equal_versions = update(3, 7, revenue="9"), update(4, 7, id=" 7", revenue="9")
    assert apply_updates(*equal_versions) == [(0, 1, None), (1, 1, 5)]
    newer_versions = update(5, 7, revenue="-2"), update(6, 7, id=" 7", revenue="")
    assert apply_updates(*newer_versions) == [(0, 1, None), (1, 1, -2)]


def test_incremental_updates_process_only_affected_movies_without_pandas_udfs(
    spark, tmp_path, as_if_large, monkeypatch
):
    add_file(tmp_path, "movie_updates", [update(n, n, revenue="1") for n in range(50)])
    feeds.stream_revenue_bands(spark, tmp_path, f"{tmp_path}/store")
    processed_ids = []
    plans = []
    original_value_changes = feeds.value_changes

    def spy_value_changes(rows, *args, **kwargs):
        changes_df = original_value_changes(rows, *args, **kwargs)
        assert "Pandas" not in changes_df._jdf.queryExecution().analyzed().toString()
        processed_ids.append(sorted(row.update_id for row in rows.collect()))
        plans.append(executed_plan(changes_df))
        return changes_df

    monkeypatch.setattr(feeds, "value_changes", spy_value_changes)
    add_file(
        tmp_path, "movie_updates", [update(n, 7, revenue="3") for n in range(50, 5_000)]
    )
    bands_df = feeds.stream_revenue_bands(spark, tmp_path, f"{tmp_path}/store")
    assert bands_df.collect() == [(1, 50, 52)]
    assert processed_ids[-1] == [7, 4_999]
    assert "Exchange" not in plans[-1] and plans[-1].count("Sort [") == 1


@pytest.mark.parametrize(
    "lookup_bytes", [0, 2**20], ids=["large_batches", "small_batches"]
)
def test_bands_are_correct_after_compaction_and_failed_totals_publish(
    spark, tmp_path, configure, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(history, "BATCHES_PER_VERSION", 2)
    monkeypatch.setattr(history, "LOOKUP_BYTES_PER_BUCKET", lookup_bytes)
    data = tmp_path / "data"
    store = os.path.relpath(tmp_path / "store")
    original_publish = VersionStore.publish

    def fail_on_totals_publish(version_store, *args):
        if version_store.folder.endswith("totals"):
            raise RuntimeError("stopped on purpose")
        original_publish(version_store, *args)

    for i, batch in enumerate(prepare_micro_batches(data, "movie_updates")):
        add_file(data, "movie_updates", batch)
        configure({"spark.sql.shuffle.partitions": str(2 + i)})
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(VersionStore, "publish", fail_on_totals_publish)
            feeds.stream_revenue_bands(spark, data, store)
        bands_df = feeds.stream_revenue_bands(spark, data, store)
        assert_matches_sql(bands_df, feeds_sql.STREAM_REVENUE_BANDS, data)

    compacted_df = spark.read.parquet(
        f"{VersionStore(spark, f'{store}/seen').latest()}/rows/folded"
    )
    assert compacted_df.count() == compacted_df.select("id").distinct().count()
    assert len(compacted_df.inputFiles()) == 4


def test_history_raises_when_earlier_batches_are_missing(spark, tmp_path):
    empty_history = history.HistoryTable(f"{tmp_path}/seen", ["id"], lambda df: df)
    with pytest.raises(RuntimeError, match="start a new store"), empty_history.add(
        spark.range(1), 3
    ):
        pass


def test_upsert_result_is_independent_of_batching(spark, tmp_path, dirty_tables):
    batches = prepare_micro_batches(tmp_path, "movie_updates")
    for i, batch in enumerate([*batches, batches[0]]):
        add_file(tmp_path / str(i), "movie_updates", batch)
        locations = {
            "movies": tmp_path / "movies.parquet",
            "movie_updates": tmp_path / str(i) / "movie_updates.parquet",
        }
        merged_df = upsert_movies(spark, locations, f"{tmp_path}/store", compact=i == 1)
    assert_matches_sql(merged_df, updates_sql.UPSERT_MOVIES, dirty_tables)


def test_upsert_writes_only_latest_update_per_movie(spark, tmp_path):
    write_tables(tmp_path, **made_up.make_matching_rows(range(50)))
    store = tmp_path / "store"
    upsert_movies(spark, tmp_path, str(store))
    existing_files = set(store.rglob("*.parquet"))
    add_file(tmp_path, "movie_updates", [update(1, 7), update(2, 7), update(3, 99)])
    assert upsert_movies(spark, tmp_path, str(store)).count() == 51
    written_df = spark.read.parquet(
        *map(str, set(store.rglob("*.parquet")) - existing_files)
    )
    assert sorted(row.update_id for row in written_df.collect()) == [2, 3]


def test_incremental_ratings_shuffle_only_the_new_batch(
    spark, tmp_path, as_if_large, monkeypatch
):
    write_tables(tmp_path, **made_up.make_dirty_rows())
    n_rows = feeds.stream_training_rows(spark, tmp_path, f"{tmp_path}/store").count()
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda w: queries.append(original_start(w)) or queries[0],
    )
    add_file(tmp_path, "ratings", [made_up.make_rating(1)])
    only_ratings = {"ratings": tmp_path / "ratings.parquet"}
    assert (
        feeds.stream_training_rows(spark, only_ratings, f"{tmp_path}/store").count()
        > n_rows
    )
    plan = queries[0]._jsq.explainInternal(False).partition("Initial Plan")[0]
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_grades_are_unchanged_without_updates(spark, tmp_path):
    write_tables(tmp_path, **made_up.make_matching_rows([5, 5, 5, 4, 3, 3, 1]))
    expected = [
        ("A", "A", 2),
        ("B", "B", 2),
        ("C", "C", 1),
        ("D", "D", 1),
        ("E", "E", 1),
    ]
    assert sorted(regrade_after_updates(spark, tmp_path).collect()) == expected
