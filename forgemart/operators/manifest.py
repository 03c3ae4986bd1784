"""Manifest operations for tracking expected, loaded and pending hourly files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, row_number, when

from forgemart.functions.clock import (
    day_of,
    from_epoch_hour,
    to_epoch_hour,
    timestamp_literal,
)
from forgemart.functions.names import hourly_filename
from forgemart.operators.relational import first_per_group, union_all
from forgemart.schemas import MANIFEST

IN_PROGRESS = "in_progress"
COMPLETED = "completed"
FAILED = "failed"


def hourly_file_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return ``filename`` and ``file_hour`` for every hour in an inclusive date range."""
    num_hours = max(0, 24 * ((end - start).days + 1))
    hour = from_epoch_hour(to_epoch_hour(timestamp_literal(start)) + col("id"))
    return spark.range(num_hours).select(
        hourly_filename(hour).alias("filename"), hour.alias("file_hour")
    )


def completed_files(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows of fully loaded files."""
    return manifest.filter(col("status") == COMPLETED)


def with_loaded_flag(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add a ``loaded`` flag by ``filename``. It is false for failed, unfinished or unknown files."""
    completed = completed_files(manifest).select("filename", lit(True).alias("loaded"))
    return files.join(completed, "filename", "left").fillna({"loaded": False})


def pending_files(manifest: DataFrame, start: date, end: date) -> DataFrame:
    """Return uncompleted files in a date range, with ``status`` and chronological rank ``place``.

    The unpartitioned window is safe: there are at most 24 rows per day, regardless of file size.
    """
    return (
        hourly_file_calendar(manifest.sparkSession, start, end)
        .join(manifest.select("filename", "status"), "filename", "left")
        .filter(~col("status").eqNullSafe(COMPLETED))
        .withColumn("place", row_number().over(Window.orderBy("file_hour")))
    )


def apply_marks(manifest: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch of status updates into the manifest and return the result.

    For each file, the update with the highest ``update_id`` replaces the entire row, including
    nulls. ``loaded_at`` is that update's timestamp if its status is ``completed``, otherwise null.
    """
    loaded_at = when(col("status") == COMPLETED, col("marked_at"))
    history = union_all([manifest, updates.withColumn("loaded_at", loaded_at)])
    latest = first_per_group(history, ["filename"], [desc_nulls_last("update_id")])
    return latest.select(*MANIFEST.column_names)


def with_stored_count(files: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the number of ``events`` from each ``filename``, or 0 if none."""
    counts = events.groupBy(col("source_file").alias("filename")).agg(
        count("*").alias(name)
    )
    return files.join(counts, "filename", "left").fillna({name: 0})


def reconcile(manifest: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each file's manifest row count with its stored event count.

    The manifest count includes duplicate ids, so a file with duplicates is reported as a mismatch.
    ``matches_count`` is null if the manifest has no count.
    """
    return with_stored_count(manifest, events, "actual_count").select(
        "filename",
        "status",
        col("row_count").alias("manifest_row_count"),
        "actual_count",
        (col("row_count") == col("actual_count")).alias("matches_count"),
    )


def days_changed_since(
    manifest: DataFrame, events: DataFrame, since: date | str
) -> DataFrame:
    """Return the event dates affected by files completed after ``since``, including late events."""
    recent_files = completed_files(manifest).filter(
        col("loaded_at") > timestamp_literal(since)
    )
    counts_by_file_and_day = (
        events.filter(col("created_at").isNotNull())
        .groupBy(
            col("source_file").alias("filename"), day_of("created_at").alias("day")
        )
        .count()
    )
    return (
        counts_by_file_and_day.join(recent_files, "filename")
        .groupBy("day")
        .agg(
            F.sum("count").alias("event_count"),
            count("*").alias("file_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
