"""Bot detection based on account behaviour rather than login name."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    hour,
    log,
    minute,
    second,
    sin,
    weekday,
)

from forgemart.functions.clock import TimestampLike, timestamp_literal
from forgemart.functions.names import is_marked_bot
from forgemart.models.classifier import with_predicted_probability
from forgemart.operators.events import (
    FORK,
    ISSUE,
    PULL_REQUEST,
    PUSH,
    STAR,
    complete_events,
)
from forgemart.sources.scratch import materialize

# The event types whose share of an account's activity is a feature.
FEATURE_EVENT_TYPES = (
    PUSH,
    PULL_REQUEST,
    ISSUE,
    STAR,
    FORK,
    "CreateEvent",
    "DeleteEvent",
    "IssueCommentEvent",
    "PullRequestReviewEvent",
)

# Pseudo-count added to each account's event count, to shrink the ratios of low-activity accounts.
PRIOR_EVENTS = 3


def score_accounts(events: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Score each account's probability of being a bot, using its events from ``cutoff`` onwards.

    The model is trained on events before ``cutoff``, with self-declared bots as the positive
    class. Features cover only event types, event timing and distribution across repositories.
    """
    signals = _behavior_features()
    is_past = (col("created_at") < timestamp_literal(cutoff)).alias("is_past")
    accounts = materialize(
        complete_events(events)
        .groupBy(col("actor_login").alias("login"), is_past, "repo_name")
        .agg(
            count("*").alias("events"),
            *(F.sum(signals[name]).alias(name) for name in signals),
        )
        .groupBy("login", "is_past")
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("repos"),
            F.max("events").alias("in_main_repo"),
            *(F.sum(name).alias(name) for name in signals),
        )
        .withColumn("marked_bot", is_marked_bot("login"))
    )
    denominator = col("event_count") + PRIOR_EVENTS
    features = [
        log("event_count"),
        log("repos"),
        *(
            col(name) / denominator
            for name in ("event_count", "repos", "in_main_repo", *signals)
        ),
    ]
    train_df = accounts.filter("is_past")
    scoring_df = accounts.filter(~col("is_past"))
    return with_predicted_probability(
        train_df, scoring_df, features, "marked_bot"
    ).select("login", "marked_bot", "event_count", col("probability").alias("score"))


def _behavior_features() -> dict[str, Column]:
    """Return per-event feature expressions for event type and timing.

    Humans tend to be active in the daytime and on weekdays, while scheduled jobs run on the hour.
    """
    created_at = col("created_at")
    hour_angle = hour(created_at) * (2 * math.pi / 24)
    features = {
        **{
            event_type: col("event_type") == event_type
            for event_type in FEATURE_EVENT_TYPES
        },
        "at_weekend": weekday(created_at) >= 5,
        "on_the_hour": minute(created_at) < 5,
        "on_the_minute": second(created_at) < 5,
        "towards_midnight": cos(hour_angle),
        "towards_dawn": sin(hour_angle),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
