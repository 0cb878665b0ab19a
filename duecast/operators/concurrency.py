"""Run independent Spark actions concurrently to keep executors from sitting idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENCY_SETTING = "spark.duecast.concurrentJobs"
DEFAULT_CONCURRENCY = 12

_job_semaphores: dict[int, threading.Semaphore] = {}


def get_max_concurrency(spark: SparkSession) -> int:
    """Return the limit on concurrent actions per thread pool. Lower it if concurrent fits run out of memory."""
    return int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))


def get_heavy_job_semaphore(spark: SparkSession) -> threading.Semaphore:
    """Return the semaphore held by jobs that cache data. It applies the concurrency limit across nested pools."""
    return _job_semaphores.setdefault(
        get_max_concurrency(spark), threading.Semaphore(get_max_concurrency(spark))
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``action`` to items concurrently, preserving order. Jobs inherit the caller's job group, pool and tags."""
    pool = ThreadPoolExecutor(
        min(get_max_concurrency(spark), max_workers or get_max_concurrency(spark))
    )
    try:
        # Wrapping once per item gives each thread its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
