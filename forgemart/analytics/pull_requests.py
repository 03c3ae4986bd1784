"""Lifecycle metrics for pull requests and issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    max_by,
    sqrt,
    struct,
    when,
)

from forgemart.functions.clock import day_of, seconds_between
from forgemart.functions.documents import (
    with_columns_evaluated_once,
    parse_json_documents,
)
from forgemart.functions.measures import percentage
from forgemart.functions.names import extract_org
from forgemart.operators.events import ISSUE, PULL_REQUEST, REVIEW, complete_events
from forgemart.operators.relational import with_running_sum

STATE_CHANGES = ("opened", "reopened", "closed")


def filter_pull_request_events(events: DataFrame, *actions: str) -> DataFrame:
    """Return complete pull request events with one of ``actions`` and an integer ``pr_number``.

    ``merged`` is false unless the payload sets it to true. Supports streaming DataFrames.
    """
    parsed, payload = parse_json_documents(
        complete_events(events, PULL_REQUEST), "payload"
    )
    return (
        with_columns_evaluated_once(
            parsed,
            action=payload.text("action"),
            pr_number=payload.integer("number"),
            merged=payload.text("pull_request.merged").eqNullSafe("true"),
        )
        .filter(col("pr_number").isNotNull() & col("action").isin(*actions))
        .select(
            "id",
            "actor_login",
            "repo_name",
            "pr_number",
            "action",
            "created_at",
            "merged",
        )
    )


def lifecycles(events: DataFrame) -> DataFrame:
    """Return one row per pull request with its author, open time, current state and duration.

    First and last events are found by aggregation to avoid sorting high-volume pull requests.
    """
    action = col("action")
    open_event = when(action == "opened", struct("created_at", "id", "actor_login"))
    pr_summary = (
        filter_pull_request_events(events, *STATE_CHANGES)
        .groupBy("repo_name", "pr_number")
        .agg(
            F.min(open_event).alias("first"),
            F.max(struct("created_at", "id", "action", "merged")).alias("last"),
            count_if(action == "closed").alias("close_count"),
        )
    )
    is_closed = col("last.action") == "closed"
    closed_at = when(is_closed, col("last.created_at"))
    state = (
        when(~is_closed, "open").when(col("last.merged"), "merged").otherwise("closed")
    )
    return pr_summary.select(
        "repo_name",
        "pr_number",
        col("first.created_at").alias("opened_at"),
        col("first.actor_login").alias("opened_by"),
        state.alias("state"),
        closed_at.alias("closed_at"),
        "close_count",
        seconds_between("first.created_at", closed_at).alias("seconds_open"),
    )


def time_to_merge_by_org(events: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of time from open to merge per organisation.

    Percentiles come from a histogram of durations with a bucketed running sum, so a large
    organisation's durations are never shuffled to a single task.
    """
    action = col("action")
    created_at = col("created_at")
    histogram = (
        filter_pull_request_events(events, "opened", "closed")
        .groupBy("repo_name", "pr_number")
        .agg(
            F.min(when(action == "opened", created_at)).alias("opened_at"),
            F.min(when((action == "closed") & col("merged"), created_at)).alias(
                "merged_at"
            ),
        )
        .select(
            extract_org("repo_name").alias("org_name"),
            seconds_between("opened_at", "merged_at").alias("wait"),
        )
        .filter(col("wait") >= 0)
        .groupBy("org_name", "wait")
        .count()
    )
    bucket = floor(sqrt("wait"))
    cumulative = with_running_sum(
        histogram, ["org_name"], bucket, ["wait"], col("count")
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("running_sum") * 100 >= col("total") * percent, col("wait"))
        )

    return cumulative.groupBy("org_name").agg(
        F.max("total").alias("merged_count"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )


def review_coverage_by_org(events: DataFrame) -> DataFrame:
    """Count merged pull requests per organisation, and those reviewed or approved before merge."""
    parsed, payload = parse_json_documents(
        complete_events(events, PULL_REQUEST, REVIEW), "payload"
    )
    is_review = col("event_type") == REVIEW
    created_at = col("created_at")
    pr_number = when(is_review, payload.integer("pull_request.number"))
    is_merge = (payload.text("action") == "closed") & payload.boolean(
        "pull_request.merged"
    )
    conditions = {
        "merged_at": ~is_review & is_merge,
        "reviewed_at": is_review,
        "approved_at": is_review & (payload.text("review.state") == "approved"),
    }
    merged_at = col("merged_at")
    return (
        with_columns_evaluated_once(
            parsed, pr_number=pr_number.otherwise(payload.integer("number"))
        )
        .groupBy("repo_name", "pr_number")
        .agg(
            *(
                F.min(when(cond, created_at)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .filter(col("pr_number").isNotNull() & merged_at.isNotNull())
        .groupBy(extract_org("repo_name").alias("org_name"))
        .agg(
            count("*").alias("merged_count"),
            count_if(col("reviewed_at") <= merged_at).alias("reviewed_count"),
            count_if(col("approved_at") <= merged_at).alias("approved_count"),
        )
        .withColumn(
            "approved_pct", percentage(col("approved_count"), col("merged_count"))
        )
    )


def open_issue_backlog(events: DataFrame) -> DataFrame:
    """Count opens, closes and remaining open issues per repository and day with issue activity.

    An issue's last event of the day determines its state, and the backlog is the running sum of
    state changes. Both windows have at most one row per day in each partition.
    """
    parsed, payload = parse_json_documents(complete_events(events, ISSUE), "payload")
    is_open_event = col("action") != "closed"
    daily_issue_states = (
        with_columns_evaluated_once(
            parsed, action=payload.text("action"), issue=payload.integer("issue.number")
        )
        .filter(col("issue").isNotNull() & col("action").isin(*STATE_CHANGES))
        .groupBy("repo_name", "issue", day_of("created_at").alias("day"))
        .agg(
            count_if(is_open_event).alias("opened_count"),
            count_if(~is_open_event).alias("closed_count"),
            max_by(is_open_event.cast("int"), struct("created_at", "id")).alias(
                "is_open"
            ),
        )
    )
    was_open = lag("is_open", 1, 0).over(
        Window.partitionBy("repo_name", "issue").orderBy("day")
    )
    backlog = F.sum("change").over(Window.partitionBy("repo_name").orderBy("day"))
    return (
        daily_issue_states.withColumn("change", col("is_open") - was_open)
        .groupBy("repo_name", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("opened_count", "closed_count", "change")
            )
        )
        .select(
            "repo_name",
            "day",
            "opened_count",
            "closed_count",
            backlog.alias("open_issues"),
        )
    )
