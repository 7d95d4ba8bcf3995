"""Tests for table readers and shared storage. The edge-case cell values are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reelgrade.operators.concurrency import run_concurrently
from reelgrade.operators.rows import create_local_dataframe
from reelgrade.plans.preparation import prepare_catalog, prepare_training
from reelgrade.plans.steps import drop_rating_columns, rename_credit_columns
from reelgrade.plans.updates import upsert_movies
from reelgrade.sources.csv_files import LINE_BREAKS_SETTING, read_csv, write_csv
from reelgrade.sources.schemas import COLUMN_ALIASES, SCHEMAS
from reelgrade.sources.storage import (
    make_scratch_path,
    materialize,
    releases_checkpoints,
    ensure_checkpoint_dir,
)
from reelgrade.sources.tables import SourceError, read_table, stream_table
from reelgrade.sources.versions import VersionStore
from reelgrade.streaming.feeds import stream_training_rows
from tests.support import assert_same_rows

TASK_FAILURE = (PySparkException, Py4JJavaError)
EDGE_CASE_CELLS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    '","',
    "two\nlines",
    "windows\r\nlines",
    "old\rlines",
    "\n",
    "ends with \\",
    '\\"',
    "  padded  ",
    " ",
    "\ttab",
    "#comment",
    "id",
    "null",
    "nul\0byte",
    "\N{ZERO WIDTH NO-BREAK SPACE}Ciné 映画 \U0001f3ac",
    "long " * 100_000,
]


@pytest.mark.parametrize("n_files", [1, 4])
def test_csv_round_trip_preserves_all_characters(spark, tmp_path, n_files):
    records = [(cell, cell) for cell in EDGE_CASE_CELLS] + [(None, None)]
    df = create_local_dataframe(spark, records, "id string, t string")
    write_csv(df.repartition(n_files), f"{tmp_path}/t")
    assert_same_rows(read_csv(spark, f"{tmp_path}/t").collect(), records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_externally_written_csv(spark, tmp_path, line_end):
    lines = ["id,title,budget", '007,"a ""b""\nc",', '2,"",1e3', "3", r'4, back\,"\"']
    (tmp_path / "t.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert df.dtypes == [("id", "string"), ("title", "string"), ("budget", "string")]
    assert df.collect() == [
        ("007", 'a "b"\nc', None),
        ("2", None, "1e3"),
        ("3", None, None),
        ("4", " back\\", "\\"),
    ]


def test_mismatched_csv_headers_raise(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(TASK_FAILURE):
        read_csv(spark, str(tmp_path)).collect()


def test_csv_is_read_in_parallel_when_multiline_is_disabled(spark, tmp_path, configure):
    (tmp_path / "t.csv").write_text("a\n" + "some text\n" * 1000)
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    df = read_csv(spark, f"{tmp_path}/t.csv", line_breaks=False)
    assert (df.rdd.getNumPartitions() > 1, df.count()) == (True, 1000)


@pytest.fixture(scope="module")
def csv_tables(spark, dirty_tables, tmp_path_factory):
    """Write the dirty tables as CSV exports with aliased, reordered columns and one extra column."""
    csv_dir = tmp_path_factory.mktemp("csv")
    export_names = {canonical: alias for alias, canonical in COLUMN_ALIASES.items()}
    for name, schema in SCHEMAS.items():
        df = read_table(spark, dirty_tables, name).selectExpr(
            "1 AS color", *schema.names[::-1]
        )
        write_csv(
            df.withColumnsRenamed(export_names).repartition(2), f"{csv_dir}/{name}"
        )
    return csv_dir


@pytest.mark.parametrize(
    "job", [prepare_catalog, prepare_training, stream_training_rows]
)
def test_csv_and_parquet_sources_give_same_result(spark, dirty_tables, csv_tables, job):
    assert_same_rows(
        job(spark, csv_tables).collect(), job(spark, dirty_tables).collect()
    )


def test_supports_per_table_paths_with_mixed_formats(spark, dirty_tables, csv_tables):
    mixed_locations = {
        "movies": f"{dirty_tables}/movies.parquet",
        "movie_updates": csv_tables / "movie_updates",
    }
    update_id_dfs = (
        upsert_movies(spark, source).select("update_id")
        for source in (mixed_locations, dirty_tables)
    )
    assert_same_rows(*(df.collect() for df in update_id_dfs))


def test_source_error_names_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="no movies table"):
        read_table(spark, tmp_path, "movies")
    spark.sql("SELECT 'Up' AS title").write.parquet(f"{tmp_path}/top_grossing.parquet")
    for reader in (read_table, stream_table):
        with pytest.raises(SourceError, match="distributor, world_revenue"):
            reader(spark, tmp_path, "top_grossing")


def test_parquet_accepts_column_aliases_but_rejects_missing_columns(
    spark, dirty_tables, tmp_path
):
    locations = {name: f"{dirty_tables}/{name}.parquet" for name in SCHEMAS}
    credits_df = read_table(spark, locations, "credits")
    credits_df.toDF("movie_id", "title", "cast", "crew").write.parquet(
        f"{tmp_path}/renamed"
    )
    credits_df.drop("crew_json").write.parquet(f"{tmp_path}/lacking")
    prepared_df = prepare_training(
        spark, {**locations, "credits": tmp_path / "renamed"}
    )
    assert_same_rows(
        prepared_df.collect(), prepare_training(spark, locations).collect()
    )
    with pytest.raises(SourceError, match="lacks the columns crew_json"):
        prepare_training(spark, {**locations, "credits": tmp_path / "lacking"})


def test_drop_and_rename_preserve_other_columns(spark, sample_tables):
    source_columns = spark.read.parquet(f"{sample_tables}/ratings.parquet").columns
    expected_columns = [name for name in source_columns if name != "movie_imdb_link"]
    assert (
        drop_rating_columns(spark, sample_tables).columns == expected_columns
        and "director_name" in expected_columns
    )
    renamed_df = rename_credit_columns(spark, sample_tables)
    assert renamed_df.columns == ["id", "credits_title", "cast_json", "crew_json"]


def test_splittable_csv_can_be_enabled_via_config(spark, tmp_path, configure):
    content = "title,distributor,world_revenue\n" + "a,b,1\n" * 999
    (tmp_path / "top_grossing.csv").write_text(content)
    configure(
        {"spark.sql.files.maxPartitionBytes": "2000", LINE_BREAKS_SETTING: "false"}
    )
    df = read_table(spark, tmp_path, "top_grossing")
    assert (df.rdd.getNumPartitions() > 1, df.count()) == (True, 999)


def test_empty_feed_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "submissions").mkdir()
    assert read_table(spark, tmp_path, "submissions").collect() == []


def test_job_releases_only_its_own_unreferenced_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(5))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))

    @releases_checkpoints
    def run_job():
        intermediate_df, _ = run_concurrently(
            spark, [lambda: materialize(existing_df.where("id > 0"))] * 2
        )
        return materialize(intermediate_df.where("id > 1")).where("id > 2")

    result_df = run_job()
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert (result_df.count(), existing_df.count()) == (2, 5)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert make_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert make_scratch_path(spark, "x") != make_scratch_path(spark, "x")


def test_checkpoint_dir_is_updated_when_config_changes():
    set_dir_calls = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: "hdfs:/a/1", setCheckpointDir=set_dir_calls.append
    )
    for checkpoint_dir in ("hdfs:///a", "hdfs:///b"):
        session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )
        assert ensure_checkpoint_dir(session) == checkpoint_dir
    assert set_dir_calls == ["hdfs:///b"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    schema = spark.range(0).schema
    assert store.read(schema) is None
    store.publish(spark.range(1))
    with pytest.raises(TASK_FAILURE):
        store.publish(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert store.read(schema).count() == 1
    store.publish(spark.range(2))
    assert store.read(schema).count() == 2
