"""Audit summaries of warehouse contents and of changes between two snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from forgemart.functions.clock import day_of
from forgemart.operators.facts import StarFacts
from forgemart.operators.manifest import with_stored_count
from forgemart.operators.relational import union_all
from forgemart.operators.star import NAMED_DIMENSIONS, REPOS, USERS, Dimension
from forgemart.schemas import MANIFEST, RAW_EVENTS, Table
from forgemart.sources.warehouse import Snapshot


def count_table_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        df.agg(lit(table.name).alias("table_name"), count("*").alias("row_count"))
        for table, df in tables.items()
    )


def summarize_load_state(snapshot: Snapshot) -> DataFrame:
    """Return each file in the manifest with its stored event count and the raw table's totals."""
    events = snapshot.read(RAW_EVENTS)
    files = snapshot.read(MANIFEST).select("filename", "status", "row_count")
    return with_stored_count(files, events, "stored_count").withColumns(
        {
            "raw_total": events.agg(count("*")).scalar(),
            "distinct_ids": events.agg(count_distinct("id")).scalar(),
        }
    )


def file_changes(files: DataFrame, before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the status and stored event count of each file in ``files`` for both snapshots."""
    old = before.read(MANIFEST).select("filename", col("status").alias("old_status"))
    new = after.read(MANIFEST).select("filename", "status", "row_count")
    statuses = (
        files.select("filename")
        .join(old, "filename", "left")
        .join(new, "filename", "left")
    )
    file_counts = with_stored_count(statuses, before.read(RAW_EVENTS), "stored_before")
    return with_stored_count(file_counts, after.read(RAW_EVENTS), "stored_after")


def member_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the old and new surrogate key of each user, repository and event type in ``after``."""

    def read_dimension_keys(snapshot: Snapshot, key_alias: str) -> DataFrame:
        return union_all(
            snapshot.read(dimension.table).select(
                lit(dimension.label).alias("dimension_name"),
                col(dimension.name).alias("member"),
                col(dimension.key).alias(key_alias),
            )
            for dimension in NAMED_DIMENSIONS
        )

    join_keys = ["dimension_name", "member"]
    return (
        read_dimension_keys(after, "new_key")
        .join(read_dimension_keys(before, "old_key"), join_keys, "left")
        .select(
            *join_keys, col("old_key").isNull().alias("is_new"), "old_key", "new_key"
        )
    )


def fact_changes_by_day(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count facts, facts added since ``before``, users and repositories per day in ``after``."""
    facts = StarFacts.published(after)

    def with_day(source: StarFacts) -> DataFrame:
        return source.with_hours(source.rows()).withColumn("day", day_of("hour_bucket"))

    def get_daily_members(dimension: Dimension) -> DataFrame:
        return facts.with_names(
            with_day(facts).select("day", dimension.key).distinct(), dimension
        )

    metric_dfs = {
        "fact_count": with_day(facts),
        "added_count": with_day(StarFacts.published(after, added_after=before.version)),
        "user_count": get_daily_members(USERS),
        "repo_count": get_daily_members(REPOS),
    }
    combined = union_all(
        df.select("day", lit(1).alias(name)) for name, df in metric_dfs.items()
    )
    return combined.groupBy("day").agg(
        *(count(name).alias(name) for name in metric_dfs)
    )
