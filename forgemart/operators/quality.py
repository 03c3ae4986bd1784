"""Data quality checks for loads and rebuilds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    when,
)

from forgemart.functions.clock import day_of, to_epoch_hour
from forgemart.functions.names import parse_file_hour
from forgemart.operators.events import find_duplicate_ids
from forgemart.operators.facts import StarFacts
from forgemart.operators.manifest import COMPLETED, reconcile
from forgemart.operators.relational import combine_summaries, union_all
from forgemart.schemas import DIM_TIME
from forgemart.sources.scratch import materialize_and_measure


def event_totals(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return exact counts of event types and events, optionally grouped by ``group_cols``."""
    return events.groupBy(*group_cols).agg(
        count_distinct("event_type").alias("type_count"),
        count("*").alias("event_count"),
    )


def event_totals_by_day(events: DataFrame) -> DataFrame:
    """Return ``event_totals`` per day of event time, omitting days with no events."""
    dated_events = events.filter(col("created_at").isNotNull())
    return event_totals(dated_events, day_of("created_at").alias("day"))


def verify_load(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return one row of post-load checks: counts, duplicate ids and manifest reconciliation."""
    counts_match = col("matches_count")
    return combine_summaries(
        event_totals(events),
        find_duplicate_ids(events).agg(count("*").alias("duplicate_ids")),
        reconcile(manifest, events).agg(
            count_if(col("status") == COMPLETED).alias("completed_files"),
            count_if(counts_match).alias("matching_files"),
            count_if(~counts_match).alias("mismatching_files"),
            count_if(counts_match.isNull()).alias("unchecked_files"),
        ),
    ).select(
        "event_count",
        "completed_files",
        "duplicate_ids",
        "type_count",
        "matching_files",
        "mismatching_files",
        "unchecked_files",
    )


def star_quality(events: DataFrame, star: StarFacts) -> DataFrame:
    """Return one row of metrics comparing a star schema to its raw table and explaining drops."""

    def null_ratio(column: str) -> Column:
        return avg(col(column).isNull().cast("int"))

    # An unpartitioned window is safe because the time dimension has at most 24 rows per day.
    is_out_of_order = col("time_id") < lag("time_id").over(
        Window.orderBy("hour_bucket")
    )
    order_flags = star.dimensions[DIM_TIME].select(is_out_of_order.alias("inverted"))
    return combine_summaries(
        events.agg(
            count("*").alias("raw_count"),
            null_ratio("actor_login").alias("null_login_ratio"),
            null_ratio("repo_name").alias("null_repo_ratio"),
            null_ratio("created_at").alias("null_time_ratio"),
        ),
        _count_orphan_facts(star),
        order_flags.agg(count_if("inverted").alias("time_id_inversions")),
    ).select(
        "raw_count",
        "fact_count",
        (col("raw_count") - col("fact_count")).alias("dropped_count"),
        "null_login_ratio",
        "null_repo_ratio",
        "null_time_ratio",
        "broken_keys",
        "time_id_inversions",
    )


def lateness_by_file(new_events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Report each file's event lateness and how many events a high-water mark would miss.

    An event is *late* if it occurred before the start of its file's hour, and *missed* if it is no
    newer than the latest stored event. Lateness is null if the filename has no parseable hour.
    """
    high_water_mark = stored_events.agg(F.max("created_at")).scalar()
    file_hour = to_epoch_hour(parse_file_hour(col("source_file")))
    hours_late = file_hour - col("hour")
    return (
        new_events.filter(
            col("created_at").isNotNull() & col("source_file").isNotNull()
        )
        .withColumn("is_missed", col("created_at") <= high_water_mark)
        .groupBy("source_file", to_epoch_hour("created_at").alias("hour"))
        .agg(count("*").alias("events"), count_if("is_missed").alias("missed"))
        .withColumn("hours_late", when(hours_late < 0, 0).otherwise(hours_late))
        .groupBy("source_file")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("missed").alias("missed_count"),
            F.sum(col("events") * (col("hours_late") > 0).cast("int")).alias(
                "late_count"
            ),
            F.max("hours_late").alias("max_late_hours"),
        )
    )


def _count_orphan_facts(star: StarFacts) -> DataFrame:
    """Count all facts and those with a null or orphaned foreign key.

    Only distinct key values are checked, and only the orphans are joined back to the facts.
    """
    facts, is_orphan = star.rows(), lit(False)
    dims_by_key = {
        table.column_names[0]: dim_df for table, dim_df in star.dimensions.items()
    }
    orphans, orphan_counts = materialize_and_measure(
        union_all(
            facts.select(key).distinct().join(dim_df, key, "left_anti")
            for key, dim_df in dims_by_key.items()
        ),
        **{key: count(key) for key in dims_by_key},
    )
    for key in dims_by_key:
        is_orphan |= col(key).isNull()
        if orphan_counts[key]:
            flagged = orphans.select(key, lit(True).alias(f"lacks_{key}"))
            facts, is_orphan = facts.join(flagged, key, "left"), is_orphan | col(
                f"lacks_{key}"
            )
    return facts.agg(
        count("*").alias("fact_count"), count_if(is_orphan).alias("broken_keys")
    )
