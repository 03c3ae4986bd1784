"""Write operations for the raw table and the manifest."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, octet_length

from forgemart.functions.clock import month_label
from forgemart.operators import parsing
from forgemart.operators.events import select_new_events
from forgemart.operators.joins import KeySet
from forgemart.operators.manifest import apply_marks
from forgemart.schemas import MANIFEST, RAW_EVENTS, RAW_EVENTS_BY_MONTH, REJECTED_LINES
from forgemart.session import run_concurrently
from forgemart.sources.scratch import scratch_scope, staged
from forgemart.sources.tables import inline_table
from forgemart.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


class EventInserter:
    """Transaction callback that inserts the first event for each new id and returns those rows.

    If a concurrent writer commits first, the retry reuses the rows already written. They are
    checked only against that writer's inserts, and are rewritten only if ids conflict.
    """

    def __init__(self, batch: DataFrame, arrival: str):
        self._batch, self._arrival = batch, arrival
        self._checked_version: int | None = None
        self._folders: list[str] = []

    def __call__(self, txn: Transaction) -> DataFrame:
        if self._checked_version is None:
            with scratch_scope():
                new_events = select_new_events(
                    self._batch, txn.read(RAW_EVENTS), self._arrival
                )
                self._folders = txn.write(RAW_EVENTS, new_events)
        else:
            pending = txn.scan(RAW_EVENTS, self._folders)
            committed_ids = txn.read(
                RAW_EVENTS, added_after=self._checked_version
            ).select("id")
            conflicts = pending.select("id").join(committed_ids, "id")
            if not conflicts.isEmpty():
                self._folders = txn.write(
                    RAW_EVENTS, pending.join(conflicts, "id", "left_anti")
                )
        self._checked_version = txn.version
        return txn.attach(RAW_EVENTS, self._folders)


def append_events(
    warehouse: Warehouse, batch: DataFrame, arrival: str = "stage_seq"
) -> DataFrame:
    """Insert parsed events into the raw table, skipping existing ids. Return the inserted rows."""
    return warehouse.update(EventInserter(batch, arrival))


def append_rejected_lines(txn: Transaction, classified: DataFrame) -> DataFrame:
    """Append rejected lines not stored by a previous attempt. Return the inserted rows.

    The anti-join only considers stored lines from the same source files.
    """
    rejected = parsing.rejected_lines(classified)
    if txn.folders(REJECTED_LINES):
        source_files = KeySet(classified.select("source_file").distinct())
        existing = source_files.narrow(txn.read(REJECTED_LINES))
        rejected = rejected.join(existing, rejected.columns, "left_anti")
    return txn.append(REJECTED_LINES, rejected)


def quarantine_lines(warehouse: Warehouse, classified: DataFrame) -> DataFrame:
    """Commit rejected lines with their source file and reason. Return the inserted rows."""
    return warehouse.update(lambda txn: append_rejected_lines(txn, classified))


def store_classified(
    warehouse: Warehouse, classified: DataFrame, arrival: str
) -> list[DataFrame]:
    """Commit new events and rejected lines atomically. Return the inserted rows for each table."""
    inserter = EventInserter(classified.filter(parsing.is_accepted()), arrival)
    return warehouse.update(
        lambda txn: run_concurrently(
            warehouse.spark,
            lambda: inserter(txn),
            lambda: append_rejected_lines(txn, classified),
        )
    )


def append_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse JSON lines once, quarantine invalid lines, and insert and return the new events."""
    with staged(
        parsing.compact_for_storage(parsing.classify_lines(lines))
    ) as classified:
        added, rejected = store_classified(warehouse, classified, "line_id")
    log.info("%d bad lines were set aside", rejected.count())
    return added


def apply_manifest_updates(txn: Transaction, updates: DataFrame) -> DataFrame:
    """Apply status updates by overwriting the manifest, which grows by only 24 rows a day."""
    return txn.replace(MANIFEST, apply_marks(txn.read(MANIFEST), updates))


def upsert_manifest(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Commit a batch of status updates. Return the updated manifest, one row per file."""
    return warehouse.update(lambda txn: apply_manifest_updates(txn, updates))


def remove_from_manifest(warehouse: Warehouse, filenames: Sequence[str]) -> None:
    """Remove files from the manifest so the next load reprocesses them. Their events are kept."""
    to_remove = inline_table(
        warehouse.spark, [(name,) for name in filenames], "filename string"
    )

    def delete_rows(txn: Transaction) -> None:
        txn.replace(
            MANIFEST, txn.read(MANIFEST).join(to_remove, "filename", "left_anti")
        )

    warehouse.update(delete_rows)


def write_monthly_partitions(warehouse: Warehouse) -> DataFrame:
    """Write the raw events partitioned by ``event_month`` (``unknown`` for null timestamps).

    There is no shuffle: each task writes its own rows for every month, so the write stays
    parallel even when the data is skewed toward one month.
    """
    month = coalesce(month_label("created_at"), lit("unknown"))
    return warehouse.update(
        lambda txn: txn.replace(
            RAW_EVENTS_BY_MONTH, txn.read(RAW_EVENTS).withColumn("event_month", month)
        )
    )


def describe_monthly_partitions(events_by_month: DataFrame) -> DataFrame:
    """Return the row count, time range, source file count and payload bytes for each month."""
    return events_by_month.groupBy("event_month").agg(
        count("*").alias("row_count"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        count_distinct("source_file").alias("file_count"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
    )
