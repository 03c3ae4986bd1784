"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forgemart.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset and gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgemart-"))
    return sc.getCheckpointDir()


def share_scratch_root(spark: SparkSession) -> None:
    """Share the scratch root via the SparkContext; the setting can't be copied to new sessions."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage. Downstream steps benefit from column pruning, and Spark chooses
    between broadcast and shuffle joins using the table's actual size instead of an estimate. The
    table is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    return _materialize_in(_scope.get(), rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block when it exits."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block. See ``materialize``."""
    spark = rows.sparkSession
    with SharedPath(spark, scratch_root(spark)).temporary_child() as folder:
        yield _write_and_read(rows, str(folder))


def materialize_step(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize ``build()`` and clean up its intermediate tables and shuffle files."""
    outer_scope = _scope.get()
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            return _materialize_in(outer_scope, build())
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def _materialize_in(scope: ExitStack | None, rows: DataFrame) -> DataFrame:
    if scope is not None:
        return scope.enter_context(staged(rows))
    spark = rows.sparkSession
    return _write_and_read(
        rows, f"{SharedPath(spark, scratch_root(spark)).session_child()}/rows"
    )


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
