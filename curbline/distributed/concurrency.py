"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_jobs: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` on each item concurrently and return the results in input order.

    The jobs inherit the caller's job group and scheduler pool. If one fails, those already running
    are allowed to finish before its error is raised.
    """
    with ThreadPoolExecutor(max_jobs) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
