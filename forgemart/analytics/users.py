"""User analytics: sessions, retention, active users, tier transitions and login history.

A single bot account can generate a third of all events. To handle this skew, every analysis
pre-aggregates such an account to one row per time bucket before windowing over its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    minute,
    sequence,
    size,
    stack,
    when,
)

from forgemart.functions.clock import day_of, to_epoch_hour, week_start
from forgemart.functions.measures import INACTIVE, contribution_tier
from forgemart.operators.events import complete_events
from forgemart.operators.joins import find_hot_keys
from forgemart.operators.parsing import is_accepted
from forgemart.operators.relational import first_per_group
from forgemart.sources.scratch import materialize

SESSION_GAP_MINUTES = 30
ACTIVE_USER_WINDOWS = (1, 7, 28)


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Return one row per user session, splitting on inactivity gaps longer than ``gap_minutes``.

    Regular accounts are shuffled once, then sorted and aggregated within each partition. Only hot
    keys, which are too large for one task, use the more expensive time-bucketed path.
    """
    activity = complete_events(events).select(
        col("actor_login").alias("login"),
        col("created_at").alias("first"),
        col("created_at").alias("last"),
        "repo_name",
        "event_type",
    )
    hot_keys = broadcast(materialize(find_hot_keys(activity, ["login"])))
    regular_sessions = (
        _with_session_start(activity.join(hot_keys, "login", "left_anti"), gap_minutes)
        .groupBy("login", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.count("*").alias("event_count"),
            size(collect_set("repo_name")).cast("bigint").alias("repo_count"),
            size(collect_set("event_type")).cast("bigint").alias("type_count"),
        )
    )
    return regular_sessions.unionByName(
        _sessionize_by_time_bucket(
            activity.join(hot_keys, "login", "left_semi"), gap_minutes
        )
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping users by the week they were first seen."""
    user_weeks = (
        complete_events(events)
        .select("actor_login", week_start("created_at").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("actor_login"))
        )
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        user_weeks.groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def rolling_active_users(
    events: DataFrame, windows: tuple[int, ...] = ACTIVE_USER_WINDOWS
) -> DataFrame:
    """Compute exact trailing *n*-day active user counts for every day in the events' date range.

    Each active day starts an interval that lasts until the user's next one. Users are counted by
    interval start and length, which avoids exploding each user across every day of every window.
    """
    max_window = max(windows)
    next_day = lead("day").over(Window.partitionBy("actor_login").orderBy("day"))
    intervals = (
        complete_events(events)
        .select("actor_login", day_of("created_at").alias("day"))
        .distinct()
        .withColumn("reach", least(datediff(next_day, "day"), lit(max_window)))
        .groupBy("day", "reach")
        .count()
    )
    exploded = intervals.withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
    exploded = exploded.withColumn("day", date_add("day", "age"))
    dates = sequence(day_of(F.min("created_at")), day_of(F.max("created_at")))
    calendar = (
        complete_events(events)
        .agg(dates.alias("day"))
        .withColumn("day", explode("day"))
    )
    counts = {
        n: F.sum(when(col("age") < n, col("count")).otherwise(0)) for n in windows
    }
    return (
        calendar.join(exploded, "day", "left")
        .groupBy("day")
        .agg(*(count.alias(f"users_{n}d") for n, count in counts.items()))
    )


def weekly_tier_transitions(events: DataFrame) -> DataFrame:
    """Count users for each week-over-week transition between contribution tiers.

    Each active week emits its incoming transition and, if the next week has no activity, one to
    ``inactive``. Inactive-to-inactive transitions are never emitted.
    """
    facts = complete_events(events).withColumn("week", week_start("created_at"))
    tiers = facts.groupBy("actor_login", "week").agg(
        contribution_tier(count_distinct("event_type")).alias("tier")
    )
    user_window = Window.partitionBy("actor_login").orderBy("week")
    has_prev_week = datediff("week", lag("week").over(user_window)) == 7
    has_next_week = datediff(lead("week").over(user_window), "week").eqNullSafe(7)
    tier_history = tiers.select(
        "week",
        "tier",
        when(has_prev_week, lag("tier").over(user_window))
        .otherwise(INACTIVE)
        .alias("before"),
        when(~has_next_week, date_add("week", 7)).alias("idle_week"),
    )
    transitions = stack(
        lit(2), "week", "before", "tier", "idle_week", "tier", lit(INACTIVE)
    )
    first_week, last_week = (
        facts.agg(agg_fn("week")).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        tier_history.select(transitions.alias("week_start", "from_tier", "to_tier"))
        .filter((col("week_start") > first_week) & (col("week_start") <= last_week))
        .groupBy("week_start", "from_tier", "to_tier")
        .agg(F.count("*").alias("user_count"))
    )


def build_login_history(classified_lines: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 login history, with version numbers and validity intervals.

    Consecutive runs of the same login are detected per hour, then offset by the number of runs in
    earlier hours. This avoids sorting all of an account's events or runs in a single partition.
    """
    columns = [
        "id",
        "line_id",
        "actor_id",
        col("actor_login").alias("login"),
        "created_at",
    ]
    accepted = classified_lines.filter(is_accepted()).select(*columns)
    deduplicated = first_per_group(accepted, ["id"], ["line_id"]).dropna()

    hour_keys = ["actor_id", "hour"]
    hour_window = Window.partitionBy(*hour_keys).orderBy("created_at", "line_id")
    login_changed = ~col("login").eqNullSafe(lag("login").over(hour_window))
    runs = materialize(
        deduplicated.withColumn("hour", to_epoch_hour("created_at"))
        .withColumn("run", F.sum(login_changed.cast("int")).over(hour_window))
        .groupBy(*hour_keys, "run", "login")
        .agg(F.min("created_at").alias("start"), F.count("*").alias("events"))
        .withColumn(
            "end", lead("start").over(Window.partitionBy(*hour_keys).orderBy("run"))
        )
    )

    actor_window = Window.partitionBy("actor_id").orderBy("hour")
    continues_run = col("first_login").eqNullSafe(lag("last_login").over(actor_window))
    cumulative_runs = F.sum(col("runs") - continues_run.cast("int")).over(actor_window)
    hourly_offsets = (
        runs.groupBy(*hour_keys)
        .agg(
            F.max("run").alias("runs"),
            F.min("start").alias("start"),
            min_by("login", "run").alias("first_login"),
            max_by("login", "run").alias("last_login"),
        )
        .select(
            *hour_keys,
            (cumulative_runs - col("runs")).alias("earlier_runs"),
            lead("start").over(actor_window).alias("next_start"),
        )
    )
    version = (col("earlier_runs") + col("run")).cast("int").alias("version")
    return (
        runs.join(hourly_offsets, hour_keys)
        .groupBy("actor_id", version, "login")
        .agg(
            F.min("start").alias("valid_from"),
            max_by(coalesce("end", "next_start"), "hour").alias("valid_to"),
            F.sum("events").alias("event_count"),
        )
    )


def _with_session_start(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Add the session's ``started_at`` to non-overlapping ``first`` to ``last`` intervals."""
    user_window = Window.partitionBy("login").orderBy("first")
    gap = col("first") - lag("last").over(user_window)
    is_new_session = gap.isNull() | (gap > make_dt_interval(mins=lit(gap_minutes)))
    with_starts = intervals.withColumn("started_at", when(is_new_session, col("first")))
    return with_starts.withColumn("started_at", F.max("started_at").over(user_window))


def _sessionize_by_time_bucket(activity: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize events after pre-aggregating them into time buckets of ``gap_minutes``.

    A user's events in one bucket always share a session, so only the buckets need sorting.
    """
    epoch_minute = to_epoch_hour("first") * 60 + minute("first")
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    preaggregated = activity.groupBy(
        "login",
        floor(epoch_minute / gap_minutes).alias("slot"),
        "repo_name",
        "event_type",
    ).agg(*bounds, F.count("*").alias("events"))
    buckets = _with_session_start(
        preaggregated.groupBy("login", "slot").agg(*bounds), gap_minutes
    )
    return (
        preaggregated.join(
            buckets.select("login", "slot", "started_at"), ["login", "slot"]
        )
        .groupBy("login", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("events").alias("event_count"),
            count_distinct("repo_name").alias("repo_count"),
            count_distinct("event_type").alias("type_count"),
        )
    )
