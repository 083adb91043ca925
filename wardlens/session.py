"""Spark session setup for the CLI, and a helper for running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

LARGE_INPUT_SETTING = "spark.wardlens.largeInputBytes"

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Record accurate sizes for skewed blocks in shuffles with many partitions; AQE needs them to detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates more classes than the default cache size of 100, so the next would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Published tables change location on every rebuild. Disable the cache so sessions see the new one immediately.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. Master, memory and shuffle partitions are left to the caller.

    Results do not depend on these settings, so any other session also works.
    """
    return (
        SparkSession.builder.appName("wardlens")
        .config(map={**_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def add_import_root_to_workers(spark: SparkSession) -> None:
    """Add the package's import root to the workers' PYTHONPATH, so a source checkout runs without installation."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def large_input_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which an input is safe for a single task and is not worth repartitioning."""
    return int(spark.conf.get(LARGE_INPUT_SETTING, str(32 << 20)))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on a few items concurrently, one thread each, so a small table does not leave the cluster idle.

    Waits for all actions to finish before raising the first failure. Threads inherit job groups and tags.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
