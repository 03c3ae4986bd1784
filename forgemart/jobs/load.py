"""Ingest hourly files into the raw table, storing each event exactly once.

A load commits three times: it marks its files ``in_progress``, writes their events, and marks
them ``completed`` or ``failed``. After an interruption, the next run retries every file that isn't
completed and skips ids that are already stored. Large backfills run in batches, which bounds both
scratch space and the work lost to an interruption.

Only file names, split offsets of large files and per-file counts are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if

from forgemart.jobs.raw import (
    remove_from_manifest,
    apply_manifest_updates,
    store_classified,
    upsert_manifest,
)
from forgemart.operators import manifest, parsing
from forgemart.operators.relational import union_all
from forgemart.schemas import MANIFEST, MANIFEST_UPDATES, RAW_EVENTS, REJECTED_LINES
from forgemart.sources import landing
from forgemart.sources.scratch import staged
from forgemart.sources.tables import inline_table
from forgemart.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Defaults for the load window and the files that seed a new warehouse.
DEFAULT_START = date(2024, 1, 8)
DEFAULT_END = date(2024, 1, 10)
SEED_FILES = ("2024-01-08-0.json.gz", "2024-01-08-1.json.gz", "2024-01-08-2.json.gz")

MAX_COMPRESSED_BYTES_PER_BATCH = 512 << 30

LOADED = "loaded"
FAILED = "failed"
MISSING = "missing"
SKIPPED = "skipped"


class FileResult(NamedTuple):
    """Load result for one file. ``row_count`` counts accepted lines, including duplicate ids."""

    filename: str
    outcome: str
    row_count: int | None = None
    skipped_count: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class LoadReport:
    """Per-file results in request order, and the events inserted by the load."""

    files: list[FileResult]
    added: DataFrame

    def count(self, outcome: str) -> int:
        return sum(file.outcome == outcome for file in self.files)

    def summary(self) -> str:
        return ", ".join(
            f"{self.count(o)} {o}" for o in (LOADED, FAILED, MISSING, SKIPPED)
        )

    def outcomes(self) -> DataFrame:
        """Return the ``filename``, ``outcome`` and ``added_count`` of each requested file."""
        rows = [(file.filename, file.outcome) for file in self.files]
        outcomes = inline_table(
            self.added.sparkSession, rows, "filename string, outcome string"
        )
        return manifest.with_stored_count(outcomes, self.added, "added_count")

    def by_file(self, after: Snapshot) -> DataFrame:
        """Join each file's outcome to its status and row count in the post-load manifest."""
        return (
            self.outcomes()
            .join(after.read(MANIFEST), "filename", "left")
            .select("filename", "outcome", "status", "row_count", "added_count")
        )

    def retries_of(self, previous: LoadReport, after: Snapshot) -> DataFrame:
        """Return this load's results for files that failed or were missing in a previous load."""
        to_retry = [
            file[:2] for file in previous.files if file.outcome in (FAILED, MISSING)
        ]
        return (
            inline_table(
                after.warehouse.spark, to_retry, "filename string, first_outcome string"
            )
            .join(self.outcomes(), "filename")
            .join(after.read(MANIFEST), "filename", "left")
            .select(
                "filename",
                "first_outcome",
                col("outcome").alias("second_outcome"),
                "status",
                "row_count",
                col("error_message").isNotNull().alias("has_error"),
                "added_count",
            )
        )


def inspect_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Scan every file in a folder, regardless of name, and report whether it is corrupt."""
    splits = landing.split_files(
        spark, landing_dir, landing.list_landed_files(spark, landing_dir)
    )
    return parsing.file_summaries(landing.scan_gzip_lines(spark, landing_dir, splits))


def list_window_files(spark: SparkSession, start: date, end: date) -> list[str]:
    """List the hourly file names from ``start`` to ``end`` inclusive, in chronological order."""
    return [
        row.filename
        for row in manifest.hourly_file_calendar(spark, start, end).collect()
    ]


def load_window(
    warehouse: Warehouse,
    landing_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> LoadReport:
    """Load the pending files in a date window, as an incremental run or a backfill."""
    return load_files(
        warehouse, landing_dir, list_window_files(warehouse.spark, start, end)
    )


def reload_window(
    warehouse: Warehouse, landing_dir: str, start: date, end: date
) -> LoadReport:
    """Reprocess a window's files, including completed ones, and insert any missing events."""
    filenames = list_window_files(warehouse.spark, start, end)
    remove_from_manifest(warehouse, filenames)
    return load_files(warehouse, landing_dir, filenames)


def load_files(
    warehouse: Warehouse, landing_dir: str, filenames: Sequence[str] = SEED_FILES
) -> LoadReport:
    """Load the given files from a landing folder, creating the tables if needed.

    Events are deduplicated by id, preferring the stored row, then the earliest file in the list,
    then the earliest line. Invalid lines go to the ``rejected_lines`` table. A corrupt file adds no
    rows, and corrupt or missing files don't block the others.
    """
    reports = []
    for batch in _batch_files(warehouse.spark, landing_dir, filenames):
        reports.append(ingest_files(warehouse, landing_dir, batch))
        record_outcomes(warehouse, reports[-1])
    files = [file for report in reports for file in report.files]
    return LoadReport(files, union_all(report.added for report in reports))


def ingest_files(
    warehouse: Warehouse, landing_dir: str, names: Sequence[str]
) -> LoadReport:
    """Start a load: claim the files, then write their events and rejected lines."""
    spark = warehouse.spark
    landed = {file.name: file for file in landing.list_landed_files(spark, landing_dir)}

    def claim_files(txn: Transaction) -> tuple[set[str], list[landing.LandedFile]]:
        txn.create(RAW_EVENTS, MANIFEST, REJECTED_LINES)
        completed = _get_completed_files(txn, names)
        claimed = [
            landed[name] for name in names if name in landed and name not in completed
        ]
        if claimed:
            updates = [
                (file.name, manifest.IN_PROGRESS, None, None) for file in claimed
            ]
            apply_manifest_updates(txn, _build_manifest_updates(spark, updates))
        return completed, claimed

    completed, claimed = warehouse.update(claim_files)
    results = {
        name: FileResult(name, SKIPPED if name in completed else MISSING)
        for name in names
    }
    if not claimed:
        return LoadReport(
            list(results.values()), inline_table(spark, [], RAW_EVENTS.columns)
        )
    report = _read_and_store(warehouse, landing_dir, claimed)
    results |= {file.filename: file for file in report.files}
    return LoadReport(list(results.values()), report.added)


def record_outcomes(warehouse: Warehouse, report: LoadReport) -> None:
    """Finish a load: update the manifest status of each processed file and log the results."""
    statuses = {LOADED: manifest.COMPLETED, FAILED: manifest.FAILED}
    updates = [
        (file.filename, statuses[file.outcome], file.row_count, file.error)
        for file in report.files
        if file.outcome in statuses
    ]
    if updates:
        upsert_manifest(warehouse, _build_manifest_updates(warehouse.spark, updates))
    for file in report.files:
        if file.error:
            log.warning("%s is unreadable: %s", file.filename, file.error)
        elif file.skipped_count:
            log.info(
                "%s: %d bad lines were set aside", file.filename, file.skipped_count
            )
    log.info("Load finished: %s", report.summary())


def fail_missing_files(
    warehouse: Warehouse, report: LoadReport, landed: Collection[str]
) -> None:
    """Mark files that had ``landed`` but are now missing as ``failed``, so they are retried."""
    missing = [
        name
        for name, outcome, *_ in report.files
        if outcome == MISSING and name in landed
    ]
    if missing:
        log.warning("Files that had landed are gone: %s", ", ".join(missing))
        updates = [
            (name, manifest.FAILED, None, "The file had landed but is gone")
            for name in missing
        ]
        upsert_manifest(warehouse, _build_manifest_updates(warehouse.spark, updates))


def _batch_files(
    spark: SparkSession, landing_dir: str, names: Sequence[str]
) -> Iterator[list[str]]:
    """Deduplicate file names, preserving order, and batch them by compressed size."""
    sizes = dict(landing.list_landed_files(spark, landing_dir))
    batch, batch_bytes = [], 0
    for name in dict.fromkeys(names):
        if batch_bytes >= MAX_COMPRESSED_BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(name)
        batch_bytes += sizes.get(name, 0)
    yield batch


def _get_completed_files(txn: Transaction, names: Sequence[str]) -> set[str]:
    requested = inline_table(
        txn.warehouse.spark, [(name,) for name in names], "filename string"
    )
    flagged = manifest.with_loaded_flag(requested, txn.read(MANIFEST))
    return {row.filename for row in flagged.filter("loaded").collect()}


def _build_manifest_updates(spark: SparkSession, marks: list[tuple]) -> DataFrame:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return inline_table(
        spark, [(0, *update, now) for update in marks], MANIFEST_UPDATES.columns
    )


def _read_and_store(
    warehouse: Warehouse, landing_dir: str, files: list[landing.LandedFile]
) -> LoadReport:
    """Load files through a staging table, since corruption may only show at the end of a file."""
    splits = landing.split_files(warehouse.spark, landing_dir, files)
    raw_lines = landing.scan_gzip_lines(warehouse.spark, landing_dir, splits)
    with staged(
        parsing.compact_for_storage(parsing.classify_lines(raw_lines))
    ) as lines:
        results = _collect_file_results(lines)
        failed_files = [file.filename for file in results if file.outcome == FAILED]
        readable_lines = lines.filter(~col("source_file").isin(failed_files))
        if len(splits) > len(files):
            readable_lines = landing.renumber_lines_per_file(readable_lines)
        added, _ = store_classified(warehouse, readable_lines, "arrival")
    return LoadReport(results, added)


def _collect_file_results(lines: DataFrame) -> list[FileResult]:
    """Collect per-file counts and errors. Each split has at most one error, in its trailer row."""
    file_stats = lines.groupBy("source_file").agg(
        count_if(parsing.is_accepted()),
        count_if(parsing.is_rejected()),
        collect_set("error"),
    )
    return [
        (
            FileResult(name, FAILED, error=min(errors))
            if errors
            else FileResult(name, LOADED, *counts)
        )
        for name, *counts, errors in file_stats.collect()
    ]
