"""Ingestion queries: parsing lines, merging batches and maintaining the manifest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgemart.functions.clock import day_of
from forgemart.jobs import raw, replay
from forgemart.operators import manifest, parsing
from forgemart.plans.common_sql import CLASSIFIED_LINES, NEW_EVENTS
from forgemart.schemas import (
    EVENT_LINES,
    MANIFEST,
    MANIFEST_UPDATES,
    RAW_EVENTS,
    REPAIRED_LINES,
    STAGED_EVENTS,
)
from forgemart.sources.tables import read_table, read_tables
from forgemart.sources.warehouse import Warehouse


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed raw event rows."""
    return parsing.accepted_events(_read_classified_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their rejection reasons and return them."""
    return raw.quarantine_lines(
        Warehouse.trial(spark), _read_classified_lines(spark, data_dir)
    )


QUARANTINE_BAD_LINES_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT line_id, source_file, line_text, reason FROM classified WHERE reason <> 'blank'
"""


def scrub_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted line's sanitised payload and a summary of the changes."""
    return parsing.scrub_report(_read_classified_lines(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, skipped and blank lines per file."""
    return parsing.line_counts_by_file(_read_classified_lines(spark, data_dir))


INGEST_COUNTS_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT source_file, count(*) FILTER (reason IS NULL) AS row_count,
       count(*) FILTER (reason <> 'blank') AS skipped_count,
       count(*) FILTER (reason = 'blank') AS blank_count,
       count(DISTINCT id) FILTER (reason IS NULL) AS distinct_ids
FROM classified GROUP BY ALL
"""


def append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batch into the raw table and return the updated table."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS)
    raw.append_events(warehouse, read_table(spark, data_dir, STAGED_EVENTS))
    return warehouse.read(RAW_EVENTS)


APPEND_NEW_EVENTS_SQL = f"WITH {NEW_EVENTS} SELECT * FROM all_events"


def partition_raw_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table partitioned by month and return per-partition statistics."""
    return raw.describe_monthly_partitions(
        raw.write_monthly_partitions(Warehouse.trial(spark, data_dir, RAW_EVENTS))
    )


PARTITION_RAW_BY_MONTH_SQL = """
SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS event_month, count(*) AS row_count,
       min(created_at) AS first_at, max(created_at) AS last_at,
       count(DISTINCT source_file) AS file_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM raw_events GROUP BY ALL
"""


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending status updates into the manifest and return the updated manifest."""
    updates = read_table(spark, data_dir, MANIFEST_UPDATES)
    return raw.upsert_manifest(Warehouse.trial(spark, data_dir, MANIFEST), updates)


MANIFEST_UPSERT_SQL = """
SELECT * FROM ingestion_manifest ANTI JOIN manifest_updates USING (filename)
UNION ALL
SELECT filename, status, row_count, CASE WHEN status = 'completed' THEN marked_at END, error_message
FROM manifest_updates QUALIFY row_number() OVER (PARTITION BY filename ORDER BY update_id DESC) = 1
"""


def hourly_file_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected hourly files for the date range of the stored events."""
    day = day_of("created_at")
    start, end = (
        read_table(spark, data_dir, RAW_EVENTS).agg(F.min(day), F.max(day)).first()
    )
    return manifest.hourly_file_calendar(spark, start or date.max, end or date.min)


HOURLY_FILE_CALENDAR_SQL = """
SELECT strftime(file_hour, '%Y-%m-%d-%-H.json.gz') AS filename, file_hour
FROM (
    SELECT unnest(range(min(created_at)::DATE, max(created_at)::DATE + 1, INTERVAL 1 HOUR))
           AS file_hour
    FROM raw_events
)
"""


def pending_files(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 12, 1),
    end: date = date(2024, 1, 10),
) -> DataFrame:
    """List the hourly files in a date range that still need backfilling, in time order."""
    return manifest.pending_files(read_table(spark, data_dir, MANIFEST), start, end)


PENDING_FILES_SQL = """
WITH expected AS (
    SELECT strftime(file_hour, '%Y-%m-%d-%-H.json.gz') AS filename, file_hour
    FROM range(TIMESTAMP '2023-12-01', TIMESTAMP '2024-01-11', INTERVAL 1 HOUR) hours(file_hour)
)
SELECT filename, file_hour, status, (row_number() OVER (ORDER BY file_hour))::INT AS place
FROM expected LEFT JOIN ingestion_manifest USING (filename)
WHERE status IS DISTINCT FROM 'completed'
"""


def completed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest rows for fully loaded files."""
    return manifest.completed_files(read_table(spark, data_dir, MANIFEST))


COMPLETED_FILES_SQL = "SELECT * FROM ingestion_manifest WHERE status = 'completed'"


def is_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each file with stored events is fully loaded or will be reloaded."""
    events = read_table(spark, data_dir, RAW_EVENTS)
    files = events.select(col("source_file").alias("filename")).dropna().distinct()
    return manifest.with_loaded_flag(files, read_table(spark, data_dir, MANIFEST))


IS_ALREADY_LOADED_SQL = """
SELECT DISTINCT source_file AS filename,
       source_file IN (SELECT filename FROM ingestion_manifest WHERE status = 'completed') AS loaded
FROM raw_events WHERE source_file IS NOT NULL
"""


def changes_since_load(
    spark: SparkSession, data_dir: str, since: str = "2024-01-08"
) -> DataFrame:
    """Return the event dates that need refreshing because of files loaded after ``since``."""
    return manifest.days_changed_since(
        read_table(spark, data_dir, MANIFEST),
        read_table(spark, data_dir, RAW_EVENTS),
        since,
    )


CHANGES_SINCE_LOAD_SQL = """
SELECT created_at::DATE AS day, count(*) AS event_count, count(DISTINCT filename) AS file_count,
       max(loaded_at) AS last_loaded_at
FROM raw_events JOIN ingestion_manifest ON filename = source_file
WHERE status = 'completed' AND loaded_at > TIMESTAMP '2024-01-08' AND created_at IS NOT NULL
GROUP BY ALL
"""


def _read_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.classify_lines(read_table(spark, data_dir, EVENT_LINES))


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending lines, replay repaired lines and report the outcome of each rejection."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS)
    lines, repaired_lines = read_tables(spark, data_dir, EVENT_LINES, REPAIRED_LINES)
    raw.append_lines(warehouse, lines)
    replay.replay_repairs(warehouse, repaired_lines)
    return replay.build_rejection_report(warehouse.snapshot(), repaired_lines)
