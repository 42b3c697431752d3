"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list:
    """Run ``funcs`` concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply ``func`` to each item concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
