"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads and streams repeat the same few hundred stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing every column expression's Python call site takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHUFFLE_PARTITIONS_PER_CORE = 4
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which do not affect query results.

    Unless set explicitly, the shuffle partition count scales with the cluster size, because
    adaptive query execution coalesces small partitions but never splits large aggregation ones.
    """
    builder = SparkSession.builder.appName("forgemart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        scaled_partitions = (
            SHUFFLE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        default_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
        spark.conf.set(SHUFFLE_PARTITIONS, max(default_partitions, scaled_partitions))
    return spark


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_jobs: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs use cores large ones leave idle.

    Results preserve the order of ``items``. The jobs inherit the caller's job group, tags and
    context variables.
    """
    with ThreadPoolExecutor(max_jobs) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument actions concurrently. See ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
