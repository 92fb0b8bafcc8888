"""Helpers to create and configure a Spark session and run independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One load generates more classes than the 100 that Spark caches by default, so every later load
    # or micro-batch would recompile them all and lose their JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a UTC session. The deployment sets master, memory and partition counts."""
    builder = SparkSession.builder.appName("courtledger")
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
