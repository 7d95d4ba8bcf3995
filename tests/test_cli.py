"""Tests for the command-line interface."""

import inspect

import pytest
from pyspark.errors import AnalysisException

from reelgrade.cli import main
from reelgrade.jobs import JOBS
from reelgrade.sources.csv_files import read_csv
from tests import made_up


@pytest.fixture
def data(spark, tmp_path, configure):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure({provider_key: spark.conf.get(provider_key)})
    return made_up.write_tables(
        tmp_path / "data", **made_up.make_matching_rows([5, 0, -5])
    )


def test_reports_schema_and_counts(data, capsys):
    main(["profitable_flag", "--data", data, "--show", "1"])
    stdout = capsys.readouterr().out
    assert "|-- budget: long" in stdout
    assert stdout.endswith("rows: 3\nprofitable rows: 1\n")


def test_reports_an_empty_result(data, empty_tables, capsys):
    main(
        [
            "prepare_catalog",
            "--data",
            data,
            "--credits",
            f"{empty_tables}/credits.parquet",
        ]
    )
    assert capsys.readouterr().out.endswith("rows: 0\n")


def test_writes_output_and_refuses_to_overwrite(spark, data, tmp_path, capsys):
    arguments = [
        "multi_hot",
        "--data",
        data,
        "--output",
        f"{tmp_path}/out",
        "--format",
        "csv",
    ]
    main(arguments)
    assert capsys.readouterr().out.endswith("rows: 3\n")
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    written_rows = read_csv(spark, f"{tmp_path}/out").collect()
    assert sorted(written_rows) == [(movie_id, "Drama", "[1]") for movie_id in "012"]


def test_stream_resumes_from_persisted_state(data, tmp_path, capsys):
    arguments = ["stream_training_rows", "--data", data, "--store", f"{tmp_path}/store"]
    main(arguments)
    made_up.add_file(data, "ratings", [made_up.make_rating(0)])
    main(arguments)
    assert capsys.readouterr().out.endswith("rows: 4\n")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["prepare_catalog"], "no movies table"),
        (
            ["parse_movies", "--movies", "/nowhere.csv"],
            "no movies table at /nowhere.csv",
        ),
        (["parse_movies", "--seed", "1"], "takes no --seed"),
    ],
)
def test_invalid_arguments_exit_with_error_message(data, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(inspect.getdoc(job).splitlines()[0] in stdout for job in JOBS.values())
