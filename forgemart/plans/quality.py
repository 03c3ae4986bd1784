"""Data quality queries for the raw data, the staged batch and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemart.jobs.refresh import rebuild_star
from forgemart.operators import constraints, manifest, profiles, quality
from forgemart.operators.events import select_new_events, count_duplicate_versions
from forgemart.operators.facts import StarFacts
from forgemart.plans.common_sql import NEW_EVENTS, RAW_FACTS
from forgemart.schemas import MANIFEST, RAW_EVENTS, STAGED_EVENTS
from forgemart.sources.tables import read_table, read_tables
from forgemart.sources.views import warehouse_tables
from forgemart.sources.warehouse import Warehouse


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's manifest row count with the number of events loaded from it."""
    return manifest.reconcile(*read_tables(spark, data_dir, MANIFEST, RAW_EVENTS))


MANIFEST_RECONCILE_SQL = """
SELECT filename, status, row_count AS manifest_row_count,
       (SELECT count(*) FROM raw_events WHERE source_file = filename) AS actual_count,
       row_count = (SELECT count(*) FROM raw_events WHERE source_file = filename) AS matches_count
FROM ingestion_manifest
"""


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the post-load checks as a single row."""
    return quality.verify_load(*read_tables(spark, data_dir, RAW_EVENTS, MANIFEST))


VERIFY_LOAD_SQL = f"""
SELECT (SELECT count(*) FROM raw_events) AS event_count,
       count(*) FILTER (status = 'completed') AS completed_files,
       (SELECT count(*) FROM (SELECT count(*) AS n FROM raw_events GROUP BY id) WHERE n > 1)
           AS duplicate_ids,
       (SELECT count(DISTINCT event_type) FROM raw_events) AS type_count,
       count(*) FILTER (matches_count) AS matching_files,
       count(*) FILTER (NOT matches_count) AS mismatching_files,
       count(*) FILTER (matches_count IS NULL) AS unchecked_files
FROM ({MANIFEST_RECONCILE_SQL})
"""


def distinct_event_types_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct event types and total events per day."""
    return quality.event_totals_by_day(read_table(spark, data_dir, RAW_EVENTS))


DISTINCT_EVENT_TYPES_BY_DAY_SQL = """
SELECT created_at::DATE AS day, count(DISTINCT event_type) AS type_count, count(*) AS event_count
FROM raw_events WHERE created_at IS NOT NULL GROUP BY ALL
"""


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs across raw and staged events and count their distinct versions."""
    return count_duplicate_versions(
        *read_tables(spark, data_dir, RAW_EVENTS, STAGED_EVENTS)
    )


DUPLICATE_EVENT_IDS_SQL = """
SELECT id, count(*) AS copies,
       count(DISTINCT (event_type, actor_login, repo_name, created_at, payload)) AS versions,
       bool_or(stage_seq IS NULL) AS is_stored
FROM (SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM staged_events)
WHERE id IS NOT NULL GROUP BY id HAVING copies > 1
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each warehouse constraint."""
    return constraints.count_batch_violations(
        *read_tables(spark, data_dir, STAGED_EVENTS, RAW_EVENTS)
    )


CONSTRAINT_VIOLATIONS_SQL = """
WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(id) AS id_not_null,
           count(*) - count(event_type) AS event_type_not_null,
           count(id) - count(DISTINCT id) AS id_unique,
           count(*) FILTER (id IN (SELECT id FROM raw_events)) AS id_not_stored,
           count(event_type) - count(*) FILTER (event_type IN (SELECT event_type FROM raw_events))
               AS event_type_known,
           count(actor_login)
               - count(*) FILTER (actor_login IN (SELECT actor_login FROM raw_events))
               AS user_known,
           count(repo_name) - count(*) FILTER (repo_name IN (SELECT repo_name FROM raw_events))
               AS repo_known,
           count(created_at) - count(*) FILTER (date_trunc('hour', created_at)
               IN (SELECT date_trunc('hour', created_at) FROM raw_events)) AS hour_known
    FROM staged_events
)
SELECT constraint_name, violations, checked_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME constraint_name VALUE violations)
"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-arrival metrics for the new events in each staged file."""
    staged_df, raw_df = read_tables(spark, data_dir, STAGED_EVENTS, RAW_EVENTS)
    return quality.lateness_by_file(
        select_new_events(staged_df, raw_df, "stage_seq"), raw_df
    )


LATE_EVENT_AUDIT_SQL = rf"""
WITH {NEW_EVENTS}, timed AS (
    SELECT *, CASE WHEN regexp_full_match(source_file, '\d{{4}}-\d\d-\d\d-(1?\d|2[0-3])\.json\.gz')
        THEN try_strptime(source_file, '%Y-%m-%d-%H.json.gz') END AS file_start
    FROM new_events WHERE created_at IS NOT NULL AND source_file IS NOT NULL
)
SELECT source_file, count(*) AS event_count,
       count(*) FILTER (created_at <= (SELECT max(created_at) FROM raw_events)) AS missed_count,
       CASE WHEN file_start IS NOT NULL THEN count(*) FILTER (created_at < file_start) END
           AS late_count,
       CASE WHEN file_start IS NOT NULL
           THEN greatest(0, max(date_diff('hour', created_at, file_start))) END AS max_late_hours
FROM timed GROUP BY source_file, file_start
"""


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and compute quality metrics against the raw table."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS)
    rebuild_star(warehouse, strict=False)
    snapshot = warehouse.snapshot()
    return quality.star_quality(
        snapshot.read(RAW_EVENTS), StarFacts.published(snapshot)
    )


MART_QUALITY_REPORT_SQL = f"""
WITH {RAW_FACTS}
SELECT count(*) AS raw_count, (SELECT count(*) FROM facts) AS fact_count,
       count(*) - (SELECT count(*) FROM facts) AS dropped_count,
       avg((actor_login IS NULL)::INT) AS null_login_ratio,
       avg((repo_name IS NULL)::INT) AS null_repo_ratio,
       avg((created_at IS NULL)::INT) AS null_time_ratio,
       0::BIGINT AS broken_keys, 0::BIGINT AS time_id_inversions
FROM raw_events
"""


def warehouse_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and count violations per constraint across all seven tables."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS, MANIFEST)
    rebuild_star(warehouse, strict=False)
    return constraints.count_table_violations(warehouse_tables(warehouse))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour in the loaded range by event volume: empty, low, high or normal."""
    return profiles.hourly_volume(read_table(spark, data_dir, RAW_EVENTS))


HOURLY_VOLUME_ANOMALIES_SQL = """
WITH events AS (SELECT id, date_trunc('hour', created_at) AS hour_bucket FROM raw_events),
hours AS (
    SELECT unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR))
           AS hour_bucket
    FROM events
), counts AS (
    SELECT hour_bucket, count(id) AS event_count FROM hours LEFT JOIN events USING (hour_bucket)
    GROUP BY ALL
)
SELECT *, median(event_count) OVER (PARTITION BY isodow(hour_bucket), hour(hour_bucket))
           AS typical_count,
       CASE WHEN event_count = 0 THEN 'empty' WHEN 2 * event_count < typical_count THEN 'low'
            WHEN event_count > 2 * typical_count THEN 'high' ELSE 'normal' END AS verdict
FROM counts
"""


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON type and frequency of each payload field per event type."""
    return profiles.payload_shapes(read_table(spark, data_dir, RAW_EVENTS))


_PAYLOAD_SHAPES = """
WITH payloads AS (
    SELECT event_type, try_cast(payload AS JSON) AS doc,
           count(*) OVER (PARTITION BY event_type) AS total
    FROM {events}
), fields AS (
    SELECT event_type, total, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS kind
    FROM payloads WHERE json_type(doc) = 'OBJECT'
)
SELECT event_type, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
           AS json_kind,
       count(*) AS event_count, count(*) / max(total) AS share
FROM fields GROUP BY ALL
"""
PAYLOAD_SHAPE_PROFILE_SQL = _PAYLOAD_SHAPES.format(events="raw_events")


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in staged payloads: new fields, missing fields and frequency shifts."""
    staged_df, raw_df = read_tables(spark, data_dir, STAGED_EVENTS, RAW_EVENTS)
    return profiles.payload_drift(staged_df, profiles.payload_shapes(raw_df))


PAYLOAD_DRIFT_SQL = f"""
SELECT event_type, field_name, json_kind,
       coalesce(usual.share, 0) AS usual_share, coalesce(batch.share, 0) AS batch_share,
       CASE WHEN usual.share IS NULL THEN 'new' WHEN batch.share IS NULL THEN 'gone'
            WHEN abs(batch.share - usual.share) > 0.1 THEN 'shifted' ELSE 'steady' END AS verdict
FROM ({PAYLOAD_SHAPE_PROFILE_SQL}) usual
FULL JOIN ({_PAYLOAD_SHAPES.format(events="staged_events")}) batch
    USING (event_type, field_name, json_kind)
WHERE event_type IN (SELECT event_type FROM staged_events)
"""


def missing_pushes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the earlier pushes referenced by each day's pushes but missing from the raw table."""
    return profiles.missing_pushes(read_table(spark, data_dir, RAW_EVENTS))


MISSING_PUSHES_BY_DAY_SQL = """
WITH pushes AS (
    SELECT repo_name, created_at, try_cast(payload AS JSON) AS doc,
           json_extract(doc, '$.head') AS head, json_extract(doc, '$.before') AS base
    FROM raw_events WHERE event_type = 'PushEvent'
), placed AS (
    SELECT *, created_at::DATE AS day, min(created_at) OVER (PARTITION BY repo_name) AS start
    FROM pushes WHERE repo_name IS NOT NULL AND created_at IS NOT NULL
), lost AS (
    SELECT min(day) AS day FROM placed ANTI JOIN pushes ON pushes.head = placed.base
    WHERE json_type(base) = 'VARCHAR' AND base <> to_json(repeat('0', 40))
    GROUP BY repo_name, base HAVING min(created_at) > min(start)
)
SELECT day, count(*) AS push_count,
       (SELECT count(*) FROM lost WHERE lost.day = placed.day) AS missing_count
FROM placed GROUP BY day
"""
