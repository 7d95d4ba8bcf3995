"""Run a job from the command line: ``python -m reelgrade JOB --data FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelgrade.jobs import JOBS, JOBS_BY_TOPIC
from reelgrade.models.examples import ROWS_PER_TASK_SETTING
from reelgrade.reporting import show_result, write_result
from reelgrade.sources.csv_files import LINE_BREAKS_SETTING
from reelgrade.sources.schemas import SCHEMAS
from reelgrade.sources.tables import MODELS, PREPARED, SourceError, discover_tables

_JOB_OPTIONS = ("store", "files_per_batch", "seed", "compact")
_SESSION_OPTIONS = {
    "line_breaks": LINE_BREAKS_SETTING,
    "rows_per_task": ROWS_PER_TASK_SETTING,
}
_LOCATIONS = (*SCHEMAS, PREPARED, MODELS)
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, write or show its result, and report the result's size and schema."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job = JOBS[args["job"]]
    options = {name: args[name] for name in _JOB_OPTIONS if args[name] is not None}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{job.__name__} takes no {_to_cli_flag(name)}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelgrade").setLevel(logging.INFO)
    spark = _get_spark_session()
    for name, conf_key in _SESSION_OPTIONS.items():
        if args[name] is not None:
            spark.conf.set(conf_key, args[name])
    locations = discover_tables(spark, args["data"]) if args["data"] else {}
    locations.update({name: args[name] for name in _LOCATIONS if args[name]})
    try:
        result = job(spark, locations, **options)
    except SourceError as error:
        parser.error(str(error))
    if args["output"]:
        print(write_result(result, args["output"], args["format"]))
    else:
        print(show_result(result, args["show"]))


def _get_spark_session() -> SparkSession:
    """Get or create the session, defaulting to RocksDB to keep streaming state off the heap."""
    builder = SparkSession.builder.appName("reelgrade").config(
        "spark.ui.enabled", False
    )
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    if spark.conf.get(_STATE_STORE_SETTING, None) is None:
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER)
    return spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelgrade",
        description="Find out what makes a movie profitable.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )

    inputs = parser.add_argument_group("input")
    inputs.add_argument(
        "--data", metavar="FOLDER", help="holds <table>.parquet or <table>.csv"
    )
    for table in SCHEMAS:
        inputs.add_argument(
            _to_cli_flag(table), metavar="PATH", help=f"file or folder of {table}"
        )
    inputs.add_argument(
        "--prepared", metavar="PATH", help="output of prepare_training to reuse"
    )
    inputs.add_argument(
        "--models", metavar="FOLDER", help="store of train_models to reuse"
    )
    inputs.add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether CSV fields may span lines; if not, many tasks can read one file",
    )

    output = parser.add_argument_group("output")
    output.add_argument(
        "--output", metavar="PATH", help="new folder to write the result to"
    )
    output.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print otherwise"
    )

    options = parser.add_argument_group("options of some jobs")
    options.add_argument(
        "--store", metavar="FOLDER", help="where a job keeps state or models"
    )
    options.add_argument(
        "--files-per-batch", type=int, metavar="N", help="size of stream batches"
    )
    options.add_argument("--seed", type=int, help="seed of the shuffle or split")
    options.add_argument(
        "--rows-per-task", type=int, metavar="N", help="spread of model training"
    )
    options.add_argument(
        "--compact", action="store_const", const=True, help="fold in past merges"
    )
    return parser


def _format_job_list() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines.append(f"\n{topic}:")
        lines.extend(
            f"  {job.__name__:<26}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        )
    return "\n".join(lines)


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
