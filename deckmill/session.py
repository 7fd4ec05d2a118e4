"""Recommended Spark session settings and helpers for running independent actions concurrently."""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, wraps
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# The CLI applies these to its own session. The library never modifies a caller's session.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows compress well but are expensive to process, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def with_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any that are already set."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that use them.

    This avoids having to install the package on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write is left running.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def once_per_name(compute: Callable[[str], Any]) -> Callable[[str], Any]:
    """Memoize `compute` with a per-name lock, so concurrent callers wait for the first result."""
    cached_compute = cache(compute)
    locks: dict[str, threading.Lock] = {}

    @wraps(compute)
    def wrapper(name: str) -> Any:
        with locks.setdefault(name, threading.Lock()):
            return cached_compute(name)

    return wrapper
