"""Repository analytics: commits, rankings, trends, contributor concentration and funnels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    when,
)

from forgemart.functions.clock import day_of, week_start
from forgemart.functions.documents import JsonDocument, parse_json_documents
from forgemart.functions.measures import integer_division
from forgemart.operators.events import (
    FORK,
    PULL_REQUEST,
    PUSH,
    STAR,
    complete_events,
    contributions,
)
from forgemart.operators.relational import top_per_group
from forgemart.operators.reports import repo_activity_order


def push_commits(events: DataFrame) -> DataFrame:
    """Explode push payloads into one typed row per commit, numbered from 1 within each push."""
    parsed, payload = parse_json_documents(
        events.filter(col("event_type") == PUSH), "payload"
    )
    pushes = parsed.select(
        "id",
        "repo_name",
        "created_at",
        payload.text("ref").alias("git_ref"),
        payload.get("commits", "variant").alias("commits"),
    )
    commit_array = JsonDocument(col("commits")).get("", "array<variant>")
    commit = JsonDocument(col("commit"))
    return pushes.select(
        "*", posexplode(commit_array).alias("position", "commit")
    ).select(
        col("id").alias("event_id"),
        (col("position") + 1).alias("commit_no"),
        "repo_name",
        "created_at",
        "git_ref",
        commit.text("sha").alias("sha"),
        commit.text("author.name").alias("author_name"),
        commit.text("message").alias("message"),
        commit.boolean("distinct").alias("is_distinct"),
    )


def daily_top_repos(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` repositories by event count, with share and previous-day rank."""
    facts = complete_events(events).withColumn("day", day_of("created_at"))
    counts = facts.groupBy("day", "repo_name").agg(count("*").alias("event_count"))
    totals = counts.groupBy("day").agg(F.sum("event_count").alias("total"))
    repo_window = Window.partitionBy("repo_name").orderBy("day")
    return (
        top_per_group(counts, ["day"], repo_activity_order(), n)
        .join(totals, "day")
        .select(
            "day",
            "place",
            "repo_name",
            "event_count",
            (col("event_count") / col("total")).alias("share"),
            _lag_by_days("place", "day", 1, repo_window).alias("previous_place"),
        )
    )


def trending_repos(events: DataFrame, n: int = 20) -> DataFrame:
    """Return each week's top ``n`` repositories by week-over-week increase in new stargazers."""
    repo_window = Window.partitionBy("repo_name").orderBy("week_start")
    previous_stars = coalesce(
        _lag_by_days("stars", "week_start", 7, repo_window), lit(0)
    )
    weekly_gains = (
        complete_events(events, STAR)
        .groupBy("repo_name", week_start("created_at").alias("week_start"))
        .agg(count_distinct("actor_login").alias("stars"))
        .withColumn("previous_stars", previous_stars)
        .withColumn("gain", col("stars") - col("previous_stars"))
        .filter(col("gain") > 0)
    )
    return top_per_group(
        weekly_gains, ["week_start"], [desc("gain"), "repo_name"], n
    ).select("week_start", "place", "repo_name", "stars", "previous_stars", "gain")


def contributor_concentration(events: DataFrame) -> DataFrame:
    """Compute each repository's top contributor share and fewest contributors covering over 50%.

    Contributors are grouped by contribution count. *n* contributions yield fewer than sqrt(2n)
    distinct counts, which bounds the window partition regardless of the number of contributors.
    """
    histogram = (
        contributions(events)
        .groupBy("repo_name", "actor_login")
        .agg(count("*").alias("each"))
        .groupBy("repo_name", "each")
        .agg(count("*").alias("people"), F.min("actor_login").alias("first_login"))
    )
    per_user = col("each")
    subtotal = col("each") * col("people")
    repo_window = Window.partitionBy("repo_name")
    majority_threshold = integer_division(F.sum(subtotal).over(repo_window), 2) + 1
    preceding_total = (
        F.sum(subtotal).over(repo_window.orderBy(per_user.desc())) - subtotal
    )
    remaining = greatest(majority_threshold - preceding_total, lit(0))
    contributors_needed = least(
        integer_division(remaining + per_user - 1, per_user), "people"
    )
    return (
        histogram.withColumn("people_needed", contributors_needed)
        .groupBy("repo_name")
        .agg(
            F.sum(subtotal).alias("contribution_count"),
            F.sum("people").alias("contributor_count"),
            max_by("first_login", per_user).alias("top_login"),
            (F.max(per_user) / F.sum(subtotal)).alias("top_share"),
            F.sum("people_needed").alias("majority_size"),
        )
    )


def star_fork_pr_funnel(events: DataFrame) -> DataFrame:
    """Count the users per repository who starred it, then forked it, then opened a pull request.

    Events are pre-aggregated per repository, user and day. The first fork after the star is either
    a day's first fork or falls on the day of the star; only that day is joined back to fork events.
    """
    keys = ["repo_name", "actor_login"]
    event_type = col("event_type")
    ts = col("created_at")
    funnel_events, payload = parse_json_documents(
        complete_events(events, STAR, FORK, PULL_REQUEST).withColumn("day", day_of(ts)),
        when(event_type == PULL_REQUEST, col("payload")),
    )
    window = Window.partitionBy(*keys)
    daily_activity = (
        funnel_events.groupBy(*keys, "day")
        .agg(
            F.min(when(event_type == STAR, ts)).alias("star"),
            F.min(when(event_type == FORK, ts)).alias("first_fork"),
            F.max(when(payload.text("action") == "opened", ts)).alias("proposal"),
        )
        .withColumns(
            {
                "star": F.min("star").over(window),
                "proposal": F.max("proposal").over(window),
            }
        )
        .filter(col("day") >= day_of("star"))
    )
    starred_at = col("star")
    first_fork_at = col("first_fork")
    forks = complete_events(events, FORK).select(
        *keys, day_of(ts).alias("unclear_day"), ts
    )
    forked_at = when(first_fork_at >= starred_at, first_fork_at).when(
        ts >= starred_at, ts
    )
    return (
        daily_activity.withColumn(
            "unclear_day", when(first_fork_at < starred_at, col("day"))
        )
        .join(forks, [*keys, "unclear_day"], "left")
        .groupBy(*keys)
        .agg(F.min(forked_at).alias("fork"), F.max("proposal").alias("proposal"))
        .groupBy("repo_name")
        .agg(
            count("*").alias("starred"),
            count("fork").alias("forked"),
            count_if(col("proposal") >= col("fork")).alias("proposed"),
        )
    )


def _lag_by_days(
    value_col: str, date_col: str, days: int, window: WindowSpec
) -> Column:
    """Return the previous row's value if that row is exactly ``days`` days earlier, else null."""
    is_adjacent = datediff(date_col, lag(date_col).over(window)) == days
    return when(is_adjacent, lag(value_col).over(window))
