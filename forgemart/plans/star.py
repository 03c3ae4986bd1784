"""Queries that build, refresh and read the star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgemart.jobs import refresh
from forgemart.jobs.raw import append_events, append_lines
from forgemart.operators import audit, star
from forgemart.operators.facts import StarFacts
from forgemart.plans.common_sql import (
    FACTS,
    NEW_EVENTS,
    RAW_FACTS,
    PARSED_MERGED,
    STAR_COLUMNS,
)
from forgemart.schemas import (
    DIM_EVENT_TYPES,
    DIM_REPOS,
    DIM_TIME,
    DIM_USERS,
    EVENT_LINES,
    FACT_EVENTS,
    RAW_EVENTS,
    STAGED_EVENTS,
    STAR_TABLES,
)
from forgemart.sources.tables import read_table
from forgemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per hour with events, keyed by hours since the epoch."""
    return star.build_dimension(DIM_TIME, read_table(spark, data_dir, RAW_EVENTS))


DIM_TIME_SQL = """
SELECT DISTINCT date_diff('hour', TIMESTAMP '1970-01-01', created_at) AS time_id,
       date_trunc('hour', created_at) AS hour_bucket, created_at::DATE AS day,
       month(created_at)::INT AS month, year(created_at)::INT AS year
FROM raw_events WHERE created_at IS NOT NULL
"""


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension: each login with its surrogate key."""
    return star.build_dimension(DIM_USERS, read_table(spark, data_dir, RAW_EVENTS))


def dim_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository dimension: each repository with its surrogate key and organisation."""
    return star.build_dimension(DIM_REPOS, read_table(spark, data_dir, RAW_EVENTS))


def dim_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event type dimension: each observed event type with its surrogate key."""
    return star.build_dimension(
        DIM_EVENT_TYPES, read_table(spark, data_dir, RAW_EVENTS)
    )


def extract_pr_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fact table's ``pr_action`` and ``pr_merged`` from each raw event's payload."""
    events_df = star.with_pull_request_fields(read_table(spark, data_dir, RAW_EVENTS))
    return events_df.select("id", "pr_action", "pr_merged")


EXTRACT_PR_FIELDS_SQL = f"""
SELECT id, json_extract_string(doc, '$.action') AS pr_action, {PARSED_MERGED} AS pr_merged
FROM (SELECT id, try_cast(payload AS JSON) AS doc FROM raw_events)
"""


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, with foreign keys matching the four dimension queries."""
    tables = star.derive_star(read_table(spark, data_dir, RAW_EVENTS))
    return tables[FACT_EVENTS].drop(FACT_EVENTS.partition_by)


def rebuild_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the facts joined to the stored dimensions."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS)
    refresh.rebuild_star(warehouse)
    return StarFacts.published(warehouse.snapshot()).labelled()


LABELLED_FACTS_SQL = f"WITH {RAW_FACTS} SELECT {STAR_COLUMNS} FROM facts"


def rebuild_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, load the pending lines and attempt an atomic rebuild.

    Return the row counts visible to readers afterwards and whether the rebuild succeeded.
    """
    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS)
    refresh.rebuild_star(warehouse)
    append_lines(warehouse, read_table(spark, data_dir, EVENT_LINES))
    invalid_count = 0
    try:
        refresh.rebuild_star(warehouse)
    except refresh.InvalidMergedValuesError as exc:
        log.warning("The star schema was not replaced: %s", exc)
        invalid_count = exc.count
    snapshot = warehouse.snapshot()
    row_counts_df = audit.count_table_rows(
        {table: snapshot.read(table) for table in STAR_TABLES}
    )
    return row_counts_df.withColumns(
        {
            "replaced": lit(invalid_count == 0),
            "bad_values": lit(invalid_count).cast("bigint"),
        }
    )


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, load the staged batch incrementally and count facts per day."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS)
    refresh.rebuild_star(warehouse)
    previous_snapshot = warehouse.snapshot()
    append_events(warehouse, read_table(spark, data_dir, STAGED_EVENTS))
    refresh.refresh_star(warehouse)
    return audit.fact_changes_by_day(previous_snapshot, warehouse.snapshot())


INCREMENTAL_FACT_REFRESH_SQL = f"""
WITH {NEW_EVENTS}, {FACTS.format(events="all_events")}
SELECT day, count(*) AS fact_count,
       count(*) FILTER (event_id IN (SELECT id FROM new_events)) AS added_count,
       count(DISTINCT login) AS user_count, count(DISTINCT repo_name) AS repo_count
FROM facts GROUP BY day
"""


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions, upsert the staged batch and return the keys before and after."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS)
    warehouse.update(lambda txn: refresh.write_dimensions(txn, txn.read(RAW_EVENTS)))
    previous_snapshot = warehouse.snapshot()
    new_events_df = append_events(warehouse, read_table(spark, data_dir, STAGED_EVENTS))
    warehouse.update(lambda txn: refresh.extend_dimensions(txn, new_events_df))
    return audit.member_changes(previous_snapshot, warehouse.snapshot())
