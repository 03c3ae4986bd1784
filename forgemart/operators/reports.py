"""Standard warehouse reports. Ties are always broken by name in ascending order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
)

from forgemart.functions.clock import TimestampLike, day_of, from_epoch_hour
from forgemart.functions.measures import contribution_tier, percentage
from forgemart.operators.events import PULL_REQUEST
from forgemart.operators.facts import Facts
from forgemart.operators.relational import top_overall
from forgemart.operators.star import EVENT_TYPES, REPOS, USERS

# Maximum rows returned per request, and default request arguments.
MAX_ROWS = 500
DEFAULT_TOP_N = 10
DEFAULT_MIN_CLOSED = 10
LEADERBOARD_SIZE = 20


def repo_activity_order() -> list[Column]:
    """Return the sort order for ranking repositories by activity."""
    return [desc("event_count"), asc("repo_name")]


def merge_rate_order() -> list[Column]:
    """Return the sort order for ranking organisations by merge rate."""
    return [desc_nulls_first("merge_rate_pct"), asc("org_name")]


def top_repos(facts: Facts, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` repositories by event count, clamping ``n`` to ``[1, MAX_ROWS]``."""
    return _rank_top_repos(facts, n).select("place", "repo_name", "event_count")


def top_repos_by_event_count(
    facts: Facts, start: TimestampLike, end: TimestampLike, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` repositories for the hours that begin between ``start`` and ``end``."""
    return top_repos(facts.between(start, end), n)


def events_of_top_repos(facts: Facts, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return all facts for the top ``n`` repositories, with dimension keys resolved to names."""
    df = facts.with_hours(_filter_to_top_repos(facts, n))
    df = facts.with_names(facts.with_names(df, EVENT_TYPES), USERS)
    return df.select("event_id", "event_type_name", "login", "repo_name", "hour_bucket")


def repo_hourly_running_total(facts: Facts, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return hourly running event totals for the top ``n`` repositories, omitting empty hours.

    Events are pre-aggregated, so the window processes only one row per repository and hour.
    """
    hourly_counts = (
        _filter_to_top_repos(facts, n)
        .groupBy("repo_name", "time_id")
        .agg(count("*").alias("events_this_hour"))
    )
    running_window = Window.partitionBy("repo_name").orderBy("time_id")
    return hourly_counts.select(
        "repo_name",
        from_epoch_hour(col("time_id")).alias("hour_bucket"),
        "events_this_hour",
        F.sum("events_this_hour").over(running_window).alias("running_total"),
    ).orderBy("repo_name", "hour_bucket")


def tier_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Count users per contribution tier from fact rows, optionally grouped by ``keys``."""
    per_user = df.groupBy(*keys, USERS.key).agg(
        count_distinct(EVENT_TYPES.key).alias("types")
    )
    tier = contribution_tier(col("types")).alias("tier")
    return per_user.groupBy(*keys, tier).agg(count("*").alias("user_count"))


def user_tiers(facts: Facts) -> DataFrame:
    """Count specialists, generalists and power users across all facts, largest tier first."""
    return tier_counts(facts.rows()).orderBy(desc("user_count"), "tier")


def user_contribution_tiers(facts: Facts, day: TimestampLike) -> DataFrame:
    """Count users per contribution tier based on their activity on ``day``."""
    return user_tiers(facts.on_day(day))


def close_counts(facts: Facts) -> DataFrame:
    """Count pull request close events per organisation, and how many of them were merges."""
    is_closed = col("pr_action") == "closed"
    return (
        facts.of_type(PULL_REQUEST)
        .rows()
        .groupBy("org_name")
        .agg(
            count_if(is_closed).alias("total_closed"),
            count_if(is_closed & col("pr_merged")).alias("total_merged"),
        )
    )


def merge_rates(pr_counts: DataFrame) -> DataFrame:
    """Compute merge rates from ``close_counts``. The rate is null if no PRs were closed."""
    rate = percentage(col("total_merged"), col("total_closed"))
    return pr_counts.select("org_name", rate.alias("merge_rate_pct"), "total_closed")


def pr_merge_rate_by_org(
    facts: Facts, min_closed_prs: int = DEFAULT_MIN_CLOSED, limit: int = MAX_ROWS
) -> DataFrame:
    """Return the top merge rates of organisations with more than ``min_closed_prs`` closed PRs."""
    rates = merge_rates(close_counts(facts)).filter(
        col("total_closed") > min_closed_prs
    )
    return rates.orderBy(*merge_rate_order()).limit(limit)


def fact_slice(
    facts: Facts,
    event_type: str,
    *,
    hours: tuple[TimestampLike, TimestampLike] | None = None,
    day: TimestampLike | None = None,
) -> DataFrame:
    """Return denormalized facts of one event type for either a range of ``hours`` or a ``day``."""
    if (hours is None) == (day is None):
        raise ValueError("Give either a range of hours or one day.")
    period_facts = facts.between(*hours) if hours else facts.on_day(day)
    return (
        period_facts.of_type(event_type)
        .labelled()
        .select(
            "event_id",
            "login",
            "repo_name",
            "org_name",
            "hour_bucket",
            day_of("hour_bucket").alias("day"),
            "pr_action",
            "pr_merged",
        )
    )


def _rank_top_repos(facts: Facts, n: int) -> DataFrame:
    counts = facts.rows().groupBy(REPOS.key).agg(count("*").alias("event_count"))
    return top_overall(
        facts.with_names(counts, REPOS), repo_activity_order(), max(1, min(n, MAX_ROWS))
    )


def _filter_to_top_repos(facts: Facts, n: int) -> DataFrame:
    """Filter facts to the top ``n`` repositories.

    The ranking has at most ``MAX_ROWS`` rows, so it is always safe to broadcast.
    """
    top_repos_df = _rank_top_repos(facts, n).select(REPOS.key, REPOS.name)
    return facts.rows().join(broadcast(top_repos_df), REPOS.key)
