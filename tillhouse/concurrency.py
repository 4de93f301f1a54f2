"""Run independent Spark jobs concurrently so that small jobs don't leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run every job in the caller's job group, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls `compute` lazily and caches its result."""
    lock, cache = Lock(), []

    def get_result() -> Result:
        with lock:
            if not cache:
                cache.append(compute())
        return cache[0]

    return get_result
