"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")
R = TypeVar("R")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Apply ``job`` to each item in a thread pool and return the results in input order.

    This lets jobs on small tables use cores that larger jobs leave idle. Threads inherit the
    caller's job group and scheduler pool. If a job fails, pending jobs are cancelled, running jobs
    finish, and the exception is re-raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inherit_properties(job), item) for item in items]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
