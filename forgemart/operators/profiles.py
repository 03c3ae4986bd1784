"""Data profiling for the event feed: hourly volume, payload schemas and missing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    least,
    lit,
    median,
    pmod,
    sequence,
    when,
)

from forgemart.functions.clock import (
    HOURS_PER_WEEK,
    day_of,
    from_epoch_hour,
    to_epoch_hour,
)
from forgemart.functions.documents import JsonDocument, parse_json_documents
from forgemart.operators.events import PUSH
from forgemart.operators.relational import union_all
from forgemart.sources.scratch import materialize

# An hour is normal if the ratio of its volume to the baseline is within these bounds.
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 2.0

# Maximum change in a payload field's share of events before it is reported as drift.
DRIFT_THRESHOLD = 0.1

# The "before" SHA of a push that creates a branch.
NULL_COMMIT_SHA = "0" * 40


def hourly_volume(events: DataFrame) -> DataFrame:
    """Classify each hour's event volume against its baseline, including hours with no events.

    The baseline is the median across all weeks for the same weekday and hour of day.
    """
    counts = (
        events.filter(col("created_at").isNotNull())
        .groupBy(to_epoch_hour("created_at").alias("hour"))
        .agg(F.count("*").alias("event_count"))
    )
    calendar = (
        counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn("first", explode(sequence("first", "last", lit(HOURS_PER_WEEK))))
        .withColumn("last", least(col("first") + HOURS_PER_WEEK - 1, "last"))
        .select(explode(sequence("first", "last")).alias("hour"))
    )

    hour_of_week_window = Window.partitionBy(pmod("hour", HOURS_PER_WEEK))
    count = col("event_count")
    baseline = col("typical_count")
    return (
        calendar.join(counts, "hour", "left")
        .fillna({"event_count": 0})
        .withColumn("typical_count", median(count).over(hour_of_week_window))
        .select(
            from_epoch_hour(col("hour")).alias("hour_bucket"),
            count,
            baseline,
            when(count == 0, "empty")
            .when(count < baseline * LOW_VOLUME_RATIO, "low")
            .when(count > baseline * HIGH_VOLUME_RATIO, "high")
            .otherwise("normal")
            .alias("verdict"),
        )
    )


def payload_shapes(events: DataFrame) -> DataFrame:
    """Return each event type's top-level payload fields, with their JSON type and frequency."""
    parsed, payload = parse_json_documents(events, "payload")
    entries = explode(payload.get("", "map<string,variant>"))
    fields = parsed.select("event_type", entries.alias("field_name", "value"))
    kind = JsonDocument(col("value")).kind().alias("json_kind")
    counts = fields.groupBy("event_type", "field_name", kind).agg(
        F.count("*").alias("event_count")
    )
    totals = events.groupBy("event_type").agg(F.count("*").alias("total"))
    return counts.join(totals, "event_type").select(
        *counts.columns, (col("event_count") / col("total")).alias("share")
    )


def payload_drift(batch: DataFrame, usual_shapes: DataFrame) -> DataFrame:
    """Detect schema drift from the historical ``payload_shapes`` for the event types in a batch.

    The ``verdict`` for each field and JSON type is ``new``, ``gone``, ``shifted`` (its share of
    events changed by more than ``DRIFT_THRESHOLD``) or ``steady``.
    """
    join_keys = ["event_type", "field_name", "json_kind"]
    baseline = usual_shapes.join(batch.select("event_type").distinct(), "event_type")
    baseline_share = col("usual_share")
    batch_share = col("batch_share")
    drift_status = (
        when(baseline_share == 0, "new")
        .when(batch_share == 0, "gone")
        .when(F.abs(batch_share - baseline_share) > DRIFT_THRESHOLD, "shifted")
        .otherwise("steady")
    )
    return (
        baseline.select(*join_keys, col("share").alias("usual_share"))
        .join(
            payload_shapes(batch).withColumnRenamed("share", "batch_share"),
            join_keys,
            "full",
        )
        .fillna(0.0)
        .select(*join_keys, baseline_share, batch_share, drift_status.alias("verdict"))
    )


def missing_pushes(events: DataFrame) -> DataFrame:
    """Count each day's pushes and the earlier pushes they reference that are missing.

    A push is missing if a ``before`` commit is not the ``head`` of any stored push, including
    incomplete ones. It is counted once per repository, on the first day it is referenced there.
    The ``before`` commit of a repository's first stored push predates the data and is ignored.

    This detects gaps in the upstream feed, which manifest reconciliation cannot. Pushes with a
    null timestamp or repository are excluded from the daily counts.
    """
    parsed, payload = parse_json_documents(
        events.filter(col("event_type") == PUSH), "payload"
    )
    sha_cols = (payload.string(field).alias(field) for field in ("before", "head"))
    pushes = materialize(parsed.select("repo_name", "created_at", *sha_cols))
    valid_df = pushes.dropna(subset=["repo_name", "created_at"])
    min_time = F.min("created_at").alias("created_at")
    missing_df = (
        valid_df.filter(col("before") != NULL_COMMIT_SHA)
        .groupBy("repo_name", col("before").alias("head"))
        .agg(min_time)
        .join(pushes.select("head").distinct(), "head", "left_anti")
        .join(
            valid_df.groupBy("repo_name").agg(min_time),
            ["repo_name", "created_at"],
            "left_anti",
        )
    )
    return (
        union_all([valid_df.select("created_at"), missing_df])
        .groupBy(day_of("created_at").alias("day"))
        .agg(
            count_if(isnull("head")).alias("push_count"),
            F.count("head").alias("missing_count"),
        )
    )
