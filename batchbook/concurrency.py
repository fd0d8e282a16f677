"""Submit independent Spark actions concurrently, so small ones don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results. Errors are raised after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each thread needs its own copy of the local properties: they propagate the session config
        # to the tasks, and an action clears them when it finishes.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
