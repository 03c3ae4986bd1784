"""Queries about users, repositories, organisations, pull requests and issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemart.analytics import pull_requests, repos, rollups, users
from forgemart.operators.parsing import classify_lines
from forgemart.plans.common_sql import (
    CLASSIFIED_LINES,
    CONTRIBUTIONS,
    PULL_REQUEST_EVENTS,
    RAW_FACTS,
    TIER,
)
from forgemart.schemas import EVENT_LINES, RAW_EVENTS
from forgemart.sources.tables import read_table


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events, splitting on inactivity gaps of more than 30 minutes."""
    return users.sessions(read_table(spark, data_dir, RAW_EVENTS))


USER_SESSIONS_SQL = f"""
WITH {RAW_FACTS}, pauses AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY login ORDER BY created_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM facts
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY login ORDER BY created_at) AS number
    FROM pauses
)
SELECT login, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS event_count,
       count(DISTINCT repo_name) AS repo_count, count(DISTINCT event_type_name) AS type_count
FROM numbered GROUP BY login, number
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return users.weekly_retention(read_table(spark, data_dir, RAW_EVENTS))


WEEKLY_RETENTION_SQL = f"""
WITH {RAW_FACTS}, cohorts AS (
    SELECT login, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM facts GROUP BY login
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT login) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM facts JOIN cohorts USING (login) GROUP BY cohort_week, weeks_later, cohort_size
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users over rolling 1-, 7- and 28-day windows for each day."""
    return users.rolling_active_users(read_table(spark, data_dir, RAW_EVENTS))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {RAW_FACTS}, days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM facts
)
SELECT days.day, count(DISTINCT login) FILTER (facts.day = days.day) AS users_1d,
       count(DISTINCT login) FILTER (facts.day > days.day - 7) AS users_7d,
       count(DISTINCT login) AS users_28d
FROM days LEFT JOIN facts ON facts.day BETWEEN days.day - 27 AND days.day GROUP BY days.day
"""


def weekly_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week user transitions between contribution tiers."""
    return users.weekly_tier_transitions(read_table(spark, data_dir, RAW_EVENTS))


WEEKLY_TIER_TRANSITIONS_SQL = f"""
WITH {RAW_FACTS},
this_week AS (SELECT login, week_start, {TIER} AS tier FROM facts GROUP BY ALL),
last_week AS (SELECT login, week_start + 7 AS week_start, tier FROM this_week)
SELECT week_start, coalesce(last_week.tier, 'inactive') AS from_tier,
       coalesce(this_week.tier, 'inactive') AS to_tier, count(*) AS user_count
FROM last_week FULL JOIN this_week USING (login, week_start)
WHERE week_start > (SELECT min(week_start) FROM facts)
  AND week_start <= (SELECT max(week_start) FROM facts)
GROUP BY ALL
"""


def login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's login history (SCD Type 2), which a dimension keyed on login lacks."""
    return users.build_login_history(
        classify_lines(read_table(spark, data_dir, EVENT_LINES))
    )


LOGIN_HISTORY_SQL = f"""
WITH {CLASSIFIED_LINES}, firsts AS (
    SELECT * FROM classified WHERE reason IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY id)
), changes AS (
    SELECT *, login IS DISTINCT FROM lag(login)
        OVER (PARTITION BY actor_id ORDER BY created_at, line_id) AS renamed
    FROM firsts WHERE actor_id IS NOT NULL AND login IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, (sum(renamed::INT) OVER (PARTITION BY actor_id ORDER BY created_at, line_id))::INT
        AS version
    FROM changes
)
SELECT actor_id, version, login, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY actor_id ORDER BY version) AS valid_to,
       count(*) AS event_count
FROM numbered GROUP BY actor_id, version, login
"""


def push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode push events into one row per listed commit."""
    return repos.push_commits(read_table(spark, data_dir, RAW_EVENTS))


PUSH_COMMITS_SQL = """
WITH pushes AS (
    SELECT *, try_cast(payload AS JSON) AS doc, json_extract(doc, '$.commits[*]') AS commits
    FROM raw_events WHERE event_type = 'PushEvent'
), listed AS (SELECT *, unnest(commits) AS item, generate_subscripts(commits, 1) AS n FROM pushes)
SELECT id AS event_id, n::INT AS commit_no, repo_name, created_at,
       json_extract_string(doc, '$.ref') AS git_ref, json_extract_string(item, '$.sha') AS sha,
       json_extract_string(item, '$.author.name') AS author_name,
       json_extract_string(item, '$.message') AS message,
       try_cast(json_extract_string(item, '$.distinct') AS BOOLEAN) AS is_distinct
FROM listed
"""


def daily_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten repositories by event count."""
    return repos.daily_top_repos(read_table(spark, data_dir, RAW_EVENTS))


DAILY_TOP_REPOS_SQL = f"""
WITH {RAW_FACTS}, best AS (
    SELECT day,
           (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, repo_name))::INT AS place,
           repo_name, count(*) AS event_count,
           count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM facts GROUP BY day, repo_name QUALIFY place <= 10
)
SELECT today.*, yesterday.place AS previous_place
FROM best today LEFT JOIN best yesterday
    ON yesterday.repo_name = today.repo_name AND yesterday.day = today.day - 1
"""


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 repositories by week-over-week increase in new stars."""
    return repos.trending_repos(read_table(spark, data_dir, RAW_EVENTS))


TRENDING_REPOS_SQL = f"""
WITH {RAW_FACTS}, weekly AS (
    SELECT week_start, repo_name, count(DISTINCT login) AS stars FROM facts
    WHERE event_type_name = 'WatchEvent' GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(earlier.stars, 0) AS previous_stars, this.stars - previous_stars AS gain
    FROM weekly this LEFT JOIN weekly earlier
        ON earlier.repo_name = this.repo_name AND earlier.week_start = this.week_start - 7
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, repo_name))::INT AS place,
       repo_name, stars, previous_stars, gain
FROM gains WHERE gain > 0 QUALIFY place <= 20
"""


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's contributions are among its top contributors."""
    return repos.contributor_concentration(read_table(spark, data_dir, RAW_EVENTS))


CONTRIBUTOR_CONCENTRATION_SQL = f"""
WITH {RAW_FACTS}, {CONTRIBUTIONS}, ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(events) OVER busiest AS so_far,
           sum(events) OVER (PARTITION BY repo_name) AS total
    FROM contributions WINDOW busiest AS (PARTITION BY repo_name ORDER BY events DESC, login)
)
SELECT repo_name, sum(events)::BIGINT AS contribution_count, count(*) AS contributor_count,
       arg_min(login, place) AS top_login, max(events) / sum(events) AS top_share,
       min(place) FILTER (2 * so_far > total) AS majority_size
FROM ranked GROUP BY repo_name
"""


def star_fork_pr_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's users at each funnel stage: star, fork and open a pull request."""
    return repos.star_fork_pr_funnel(read_table(spark, data_dir, RAW_EVENTS))


STAR_FORK_PR_FUNNEL_SQL = f"""
WITH {RAW_FACTS}, stars AS (
    SELECT repo_name, login, min(created_at) AS starred_at FROM facts
    WHERE event_type_name = 'WatchEvent' GROUP BY ALL
), forks AS (
    SELECT repo_name, login, min(created_at) AS forked_at
    FROM facts JOIN stars USING (repo_name, login)
    WHERE event_type_name = 'ForkEvent' AND created_at >= starred_at GROUP BY ALL
), proposals AS (
    SELECT repo_name, login, min(created_at) AS proposed_at
    FROM facts JOIN forks USING (repo_name, login)
    WHERE event_type_name = 'PullRequestEvent' AND pr_action = 'opened' AND created_at >= forked_at
    GROUP BY ALL
)
SELECT repo_name, count(*) AS starred, count(forked_at) AS forked, count(proposed_at) AS proposed
FROM stars LEFT JOIN forks USING (repo_name, login) LEFT JOIN proposals USING (repo_name, login)
GROUP BY ALL
"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users, repositories and organisations by day, month, year and overall."""
    return rollups.activity_rollup(read_table(spark, data_dir, RAW_EVENTS))


ACTIVITY_ROLLUP_SQL = f"""
WITH {RAW_FACTS}, periods AS (
    SELECT login, repo_name, org_name, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([day::VARCHAR, strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
    FROM facts
)
SELECT grain, period, count(*) AS event_count, count(DISTINCT login) AS user_count,
       count(DISTINCT repo_name) AS repo_count, count(DISTINCT org_name) AS org_count
FROM periods GROUP BY ALL
"""


def org_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each organisation's weekly activity, reach and merge rate."""
    return rollups.org_weekly_scorecard(read_table(spark, data_dir, RAW_EVENTS))


ORG_WEEKLY_SCORECARD_SQL = f"""
WITH {RAW_FACTS}, actions AS (
    SELECT *, CASE WHEN event_type_name = 'PullRequestEvent' THEN pr_action END AS step FROM facts
)
SELECT org_name, week_start, count(*) AS event_count, count(DISTINCT login) AS user_count,
       count(DISTINCT repo_name) AS repo_count,
       count(*) FILTER (event_type_name = 'PushEvent') AS push_count,
       count(*) FILTER (step = 'opened') AS prs_opened,
       count(*) FILTER (step = 'closed') AS prs_closed,
       ((20000 * count(*) FILTER (step = 'closed' AND pr_merged) + prs_closed)
           // nullif(2 * prs_closed, 0)) / 100 AS merge_rate_pct
FROM actions GROUP BY org_name, week_start
"""


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pull request, with its current state and duration."""
    return pull_requests.lifecycles(read_table(spark, data_dir, RAW_EVENTS))


PULL_REQUEST_LIFECYCLE_SQL = f"""
WITH {RAW_FACTS}, {PULL_REQUEST_EVENTS}, folded AS (
    SELECT repo_name, pr_number, min(created_at) FILTER (pr_action = 'opened') AS opened_at,
           first(login ORDER BY created_at, event_id) FILTER (pr_action = 'opened') AS opened_by,
           last(CASE WHEN pr_action <> 'closed' THEN 'open' WHEN pr_merged THEN 'merged'
                     ELSE 'closed' END ORDER BY created_at, event_id) AS state,
           CASE WHEN state <> 'open' THEN max(created_at) END AS closed_at,
           count(*) FILTER (pr_action = 'closed') AS close_count
    FROM pull_request_events WHERE pr_action IN ('opened', 'reopened', 'closed')
    GROUP BY repo_name, pr_number
)
SELECT *, date_sub('second', opened_at, closed_at) AS seconds_open FROM folded
"""


def time_to_merge_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p90 time to merge a pull request for each organisation."""
    return pull_requests.time_to_merge_by_org(read_table(spark, data_dir, RAW_EVENTS))


TIME_TO_MERGE_BY_ORG_SQL = f"""
WITH {RAW_FACTS}, {PULL_REQUEST_EVENTS}, waits AS (
    SELECT org_name, date_sub('second', min(created_at) FILTER (pr_action = 'opened'),
        min(created_at) FILTER (pr_action = 'closed' AND pr_merged)) AS wait
    FROM pull_request_events GROUP BY org_name, repo_name, pr_number HAVING wait >= 0
)
SELECT org_name, count(*) AS merged_count,
       list_sort(list(wait))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(wait))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM waits GROUP BY org_name
"""


def review_coverage_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each organisation's merges that had a prior review and approval."""
    return pull_requests.review_coverage_by_org(read_table(spark, data_dir, RAW_EVENTS))


REVIEW_COVERAGE_BY_ORG_SQL = f"""
WITH {RAW_FACTS}, {PULL_REQUEST_EVENTS}, merges AS (
    SELECT org_name, repo_name, pr_number, min(created_at) AS merged_at FROM pull_request_events
    WHERE pr_action = 'closed' AND pr_merged GROUP BY ALL
), reviews AS (
    SELECT repo_name, created_at, json_extract_string(doc, '$.review.state') AS state,
           try_cast(json_extract_string(doc, '$.pull_request.number') AS BIGINT) AS pr_number
    FROM facts WHERE event_type_name = 'PullRequestReviewEvent'
      AND json_type(doc, '$.pull_request.number') IN ('BIGINT', 'UBIGINT')
), judged AS (
    SELECT org_name, bool_or(created_at <= merged_at) AS reviewed,
           bool_or(created_at <= merged_at AND state = 'approved') AS approved
    FROM merges LEFT JOIN reviews USING (repo_name, pr_number)
    GROUP BY org_name, repo_name, pr_number
)
SELECT org_name, count(*) AS merged_count, count(*) FILTER (reviewed) AS reviewed_count,
       count(*) FILTER (approved) AS approved_count,
       ((20000 * approved_count + merged_count) // (2 * merged_count)) / 100 AS approved_pct
FROM judged GROUP BY org_name
"""


def open_issue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open issues per repository and day."""
    return pull_requests.open_issue_backlog(read_table(spark, data_dir, RAW_EVENTS))


OPEN_ISSUE_BACKLOG_SQL = f"""
WITH {RAW_FACTS}, changes AS (
    SELECT *, json_extract_string(doc, '$.issue.number') AS issue FROM facts
    WHERE event_type_name = 'IssuesEvent' AND pr_action IN ('opened', 'reopened', 'closed')
      AND json_type(doc, '$.issue.number') IN ('BIGINT', 'UBIGINT')
), days AS (
    SELECT repo_name, day, count(*) FILTER (pr_action <> 'closed') AS opened_count,
           count(*) FILTER (pr_action = 'closed') AS closed_count
    FROM changes GROUP BY ALL
), states AS (
    SELECT days.*, issue, last(pr_action ORDER BY created_at, event_id) AS last_action
    FROM days JOIN changes ON changes.repo_name = days.repo_name AND changes.day <= days.day
    GROUP BY ALL
)
SELECT repo_name, day, opened_count, closed_count,
       count(*) FILTER (last_action <> 'closed') AS open_issues
FROM states GROUP BY ALL
"""
