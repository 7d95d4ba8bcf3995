"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 10
) -> list[Result]:
    """Run the jobs in a thread pool and return their results in input order.

    One job's tasks use the cores that another leaves idle between stages. The threads inherit
    the caller's context, job group and tags, so cancelling the caller's jobs cancels theirs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]
