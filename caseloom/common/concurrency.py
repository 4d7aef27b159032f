"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_THREADS = 8


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run the steps in a thread pool so one job's stragglers do not leave the cluster idle.

    All steps finish before the first exception is raised, so no writes are still in progress when
    the caller handles the failure.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
