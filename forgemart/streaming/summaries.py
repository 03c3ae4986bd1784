"""Streaming jobs that incrementally update the standard report tables, including late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    pmod,
    stack,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from forgemart.functions.clock import day_of, hour_bucket, week_start
from forgemart.functions.measures import INACTIVE, contribution_tier
from forgemart.jobs.raw import append_events
from forgemart.operators import reports
from forgemart.operators.events import complete_events
from forgemart.operators.facts import RawFacts
from forgemart.operators.joins import KeySet
from forgemart.operators.relational import union_all
from forgemart.schemas import RAW_EVENTS, Table
from forgemart.session import run_concurrently
from forgemart.sources.scratch import staged
from forgemart.sources.warehouse import Transaction, Warehouse
from forgemart.streaming.runner import exactly_once, start_stream

REPO_HOURLY_COUNTS = Table(
    "repo_hourly_counts",
    "repo_name string, hour_bucket timestamp_ntz, event_count bigint, "
    "last_event_at timestamp_ntz, part string",
    partition_by="part",
)
# Repository hash buckets per day, one partition each. Existing tables depend on this value.
REPO_GROUPS = 4
DAILY_TIERS = Table("daily_tiers", "day date, tier string, user_count bigint")
DAILY_USER_TYPES = Table(
    "daily_user_types",
    "day date, login string, event_type string, week date",
    partition_by="week",
)
ORG_CLOSES = Table(
    "org_closes", "org_name string, total_closed bigint, total_merged bigint"
)
ORG_MERGE_RATES = Table(
    "org_merge_rates", "org_name string, merge_rate_pct double, total_closed bigint"
)


def keep_hourly_counts(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts per repository and hour from an already deduplicated stream.

    Each micro-batch reads and rewrites only the partitions it has events for.
    """

    def upsert(txn: Transaction, batch_df: DataFrame) -> None:
        partitions = [row.part for row in batch_df.select("part").distinct().collect()]
        existing_df = txn.read_partitions(REPO_HOURLY_COUNTS, partitions)
        merged_df = (
            existing_df.unionByName(batch_df)
            .groupBy("part", "repo_name", "hour_bucket")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.max("last_event_at").alias("last_event_at"),
            )
        )
        txn.replace_partitions(REPO_HOURLY_COUNTS, merged_df.hint("rebalance", "part"))

    repo_bucket = pmod(xxhash64("repo_name"), REPO_GROUPS)
    stream_df = complete_events(events).select(
        "repo_name",
        hour_bucket("created_at").alias("hour_bucket"),
        lit(1).alias("event_count"),
        col("created_at").alias("last_event_at"),
        concat_ws("_", day_of("created_at"), repo_bucket).alias("part"),
    )
    name = REPO_HOURLY_COUNTS.name
    return start_stream(
        warehouse, name, stream_df, exactly_once(warehouse, name, upsert), every
    )


def keep_daily_tiers(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily user counts per tier. A new event type can change a user's tier.

    Each micro-batch looks up only its own users and applies their tier deltas to the stored counts.
    """

    def upsert(txn: Transaction, batch_df: DataFrame) -> None:
        existing_df = KeySet(batch_df.select("week", "day", "login")).narrow(
            txn.read(DAILY_USER_TYPES)
        )
        combined_df = (
            union_all([existing_df.withColumn("was_known", lit(True)), batch_df])
            .groupBy(*DAILY_USER_TYPES.column_names)
            .agg((count("was_known") > 0).alias("was_known"))
        )
        with staged(combined_df) as user_types_df:
            counts_df = (
                union_all([txn.read(DAILY_TIERS), _compute_tier_deltas(user_types_df)])
                .groupBy("day", "tier")
                .agg(F.sum("user_count").alias("user_count"))
                .filter((col("user_count") > 0) & (col("tier") != INACTIVE))
            )
            run_concurrently(
                warehouse.spark,
                lambda: txn.append(
                    DAILY_USER_TYPES, user_types_df.filter(~col("was_known"))
                ),
                lambda: txn.replace(DAILY_TIERS, counts_df),
            )

    stream_df = complete_events(events).select(
        day_of("created_at").alias("day"),
        col("actor_login").alias("login"),
        "event_type",
        week_start("created_at").alias("week"),
    )
    name = DAILY_TIERS.name
    return start_stream(
        warehouse, name, stream_df, exactly_once(warehouse, name, upsert), every
    )


def keep_merge_rates(
    warehouse: Warehouse, staged_events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain merge rates over the raw table from a stream that may contain duplicate events."""

    def append_and_refresh(batch_df: DataFrame, _: int) -> None:
        append_events(warehouse, batch_df)
        refresh_merge_rates(warehouse)

    refresh_merge_rates(warehouse)
    return start_stream(
        warehouse, ORG_MERGE_RATES.name, staged_events, append_and_refresh, every
    )


def refresh_merge_rates(warehouse: Warehouse) -> None:
    """Update organisation totals and merge rates with close events added since the last refresh.

    ``org_closes`` is append-only: each call adds one row per organisation with new close events.
    Only those organisations are re-aggregated, and only the small merge rate table is rewritten.
    """

    def apply_new_closes(txn: Transaction) -> None:
        events_df = txn.take_unread(RAW_EVENTS, ORG_CLOSES.name)
        if events_df is None:
            return
        closes_df = reports.close_counts(RawFacts(events_df)).filter(
            col("total_closed") > 0
        )
        affected_orgs_df = txn.append(ORG_CLOSES, closes_df).select("org_name")
        totals_df = (
            KeySet(affected_orgs_df)
            .narrow(txn.read(ORG_CLOSES))
            .groupBy("org_name")
            .agg(
                *(F.sum(name).alias(name) for name in ("total_closed", "total_merged"))
            )
            .filter(col("total_closed") > reports.DEFAULT_MIN_CLOSED)
            .join(affected_orgs_df, "org_name", "left_semi")
        )
        unchanged_df = txn.read(ORG_MERGE_RATES).join(
            affected_orgs_df, "org_name", "left_anti"
        )
        txn.replace(
            ORG_MERGE_RATES, unchanged_df.unionByName(reports.merge_rates(totals_df))
        )

    warehouse.update(apply_new_closes)


def _compute_tier_deltas(user_types_df: DataFrame) -> DataFrame:
    """For each user and day, emit -1 for the previous tier and +1 for the current tier."""
    tiers_df = user_types_df.groupBy("day", "login").agg(
        contribution_tier(count_if("was_known")).alias("before"),
        contribution_tier(count("*")).alias("after"),
    )
    deltas = stack(lit(2), "before", lit(-1), "after", lit(1))
    return tiers_df.select("day", deltas.alias("tier", "user_count"))
