"""File stream readers and exactly-once micro-batch writes to the warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from forgemart.functions.documents import allow_duplicate_keys
from forgemart.jobs.upkeep import vacuum
from forgemart.schemas import Table
from forgemart.sources.paths import SharedPath
from forgemart.sources.scratch import scratch_scope
from forgemart.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[DataFrame, int], object]

# Spark would otherwise ignore a new file whose timestamp is a week older than the newest one.
_ANY_FILE_AGE = "36500d"

BATCHES_PER_CLEANUP = 24


class CheckpointReset(RuntimeError):
    """Raised when a lost or replaced checkpoint would cause a stream to double-count its input."""


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", _ANY_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` and its subdirectories."""
    reader = file_stream(spark, files_per_batch).option("recursiveFileLookup", "true")
    return reader.schema(table.columns).parquet(str(source_dir))


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that resumes from a checkpoint stored in the warehouse.

    ``every`` is the trigger interval, such as ``"1 hour"``. Without one, the query processes all
    available input and stops. Scratch tables are removed after each micro-batch, and long-running
    queries periodically vacuum the segments they replaced once the retention period has expired.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_CLEANUP == 0:
            vacuum(warehouse)

    allow_duplicate_keys(df.sparkSession)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(process_and_clean_up)
        .option("checkpointLocation", str(_checkpoint_path(warehouse, name)))
        .trigger(**trigger)
        .start()
    )


def exactly_once(
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> BatchHandler:
    """Return a handler that commits each batch id with its writes and skips replayed batches.

    Batch ids are scoped to a checkpoint, so the checkpoint id is committed too. A batch from a
    different checkpoint raises ``CheckpointReset``.
    """
    batch_key = f"stream:{name}"
    checkpoint_key = f"checkpoint:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_id = json.loads(
            (_checkpoint_path(warehouse, name) / "metadata").read_text()
        )["id"]

        def apply_if_new(txn: Transaction) -> None:
            if txn.marks.setdefault(checkpoint_key, checkpoint_id) != checkpoint_id:
                raise CheckpointReset(
                    f"{name} was kept from another checkpoint; restore that one"
                )
            if batch_id > txn.marks.get(batch_key, -1):
                apply_batch(txn, batch_df)
                txn.marks[batch_key] = batch_id

        warehouse.update(apply_if_new)

    return process_batch


def _checkpoint_path(warehouse: Warehouse, name: str) -> SharedPath:
    return SharedPath(warehouse.spark, f"{warehouse.root}/_streams/{name}")
