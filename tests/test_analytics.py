"""Test analytics and profiling on small, hand-computed cases. 2024-01-08 is a Monday."""

from datetime import date, datetime

import pytest

from forgemart.analytics import pull_requests, repos, users
from forgemart.operators import parsing, profiles
from forgemart.schemas import EVENT_LINES
from forgemart.sources.tables import inline_table
from tests.helpers import event, event_line, pull_request, raw_events, rows_of


def day(day_of_month):
    return date(2024, 1, day_of_month)


def make_timestamp(day_of_month, hour=0, minute=0, second=0):
    return datetime(2024, 1, day_of_month, hour, minute, second)


def make_watch_event(login, repo, created_at):
    return event(type="WatchEvent", login=login, repo=repo, at=created_at)


def make_push_event(before_sha, head_sha, **fields):
    return event(payload={"before": before_sha, "head": head_sha}, **fields)


@pytest.fixture
def result(spark):
    return lambda analysis, rows, *args: rows_of(
        analysis(raw_events(spark, rows), *args)
    )


def test_session_continues_when_gap_equals_timeout(result):
    rows = [
        event(at=make_timestamp(8, 23, 45)),
        make_watch_event("ada", "b/b", make_timestamp(9, 0, 15)),
        event(at=make_timestamp(9, 0, 45, 1)),
    ]
    assert result(users.sessions, rows) == [
        ("ada", make_timestamp(8, 23, 45), make_timestamp(9, 0, 15), 2, 2, 2),
        ("ada", make_timestamp(9, 0, 45, 1), make_timestamp(9, 0, 45, 1), 1, 1, 1),
    ]


def test_retention_counts_users_returning_after_inactive_week(result):
    rows = [
        event(at=make_timestamp(8)),
        event(at=make_timestamp(22)),
        event(at=make_timestamp(23)),
        event(login="bo", at=make_timestamp(14)),
    ]
    assert result(users.weekly_retention, rows) == [
        (day(8), 0, 2, 2, 1),
        (day(8), 2, 1, 2, 0.5),
    ]


def test_rolling_weekly_window_drops_user_on_eighth_day(result):
    rows = [
        event(at=make_timestamp(1)),
        event(at=make_timestamp(1)),
        event(login="bo", at=make_timestamp(8)),
    ]
    inactive_days = [(day(day_of_month), 0, 1, 1) for day_of_month in range(2, 8)]
    expected = [(day(1), 1, 1, 1), *inactive_days, (day(8), 1, 1, 2)]
    assert result(users.rolling_active_users, rows) == expected


def test_tier_transitions_include_new_and_churned_users(result):
    rows = [
        event(at=make_timestamp(8)),
        event(at=make_timestamp(15)),
        make_watch_event("ada", "a/a", make_timestamp(16)),
    ]
    rows += [
        event(login="bo", at=make_timestamp(8)),
        event(login="cy", at=make_timestamp(15)),
    ]
    assert result(users.weekly_tier_transitions, rows) == [
        (day(15), "inactive", "single-type", 1),
        (day(15), "single-type", "inactive", 1),
        (day(15), "single-type", "multi-type", 1),
    ]


def test_reverting_to_previous_login_creates_new_version(spark):
    json_lines = [
        event_line(
            id=event_id,
            actor={"id": 7, "login": login},
            created_at=f"2024-01-0{event_id}",
        )
        for event_id, login in zip(
            "12334", ["ada", "ada", "Ada", "a repeated id", "ada"]
        )
    ]
    rows = [(line_id, "f", line) for line_id, line in enumerate(json_lines)]
    lines_df = inline_table(spark, rows, EVENT_LINES.columns)
    assert rows_of(users.build_login_history(parsing.classify_lines(lines_df))) == [
        (7, 1, "ada", make_timestamp(1), make_timestamp(3), 2),
        (7, 2, "Ada", make_timestamp(3), make_timestamp(4), 1),
        (7, 3, "ada", make_timestamp(4), None, 1),
    ]


def test_push_commits_includes_events_with_missing_fields(result):
    commits = [
        {"sha": "a", "author": {"name": "N"}, "message": "x\ny", "distinct": True},
        {},
    ]
    rows = [
        event("1", login=None, at=None, payload={"ref": "main", "commits": commits}),
        event(),
    ]
    assert result(repos.push_commits, rows) == [
        ("1", 1, "acme/app", None, "main", "a", "N", "x\ny", True),
        ("1", 2, "acme/app", None, "main", None, None, None, None),
    ]


def test_previous_rank_uses_previous_calendar_day(result):
    rows = [
        event(repo=repo, at=make_timestamp(n))
        for repo, n in zip("abbbaca", [8, 8, 9, 9, 9, 9, 11])
    ]
    assert result(repos.daily_top_repos, rows, 2) == [
        (day(8), 1, "a", 1, 0.5, None),
        (day(8), 2, "b", 1, 0.5, None),
        (day(9), 1, "b", 2, 0.5, 2),
        (day(9), 2, "a", 1, 0.25, 1),
        (day(11), 1, "a", 1, 1, None),
    ]


def test_trending_requires_increase_in_distinct_stargazers(result):
    rows = [
        make_watch_event("ada", "a", make_timestamp(8)),
        make_watch_event("ada", "a", make_timestamp(15)),
        make_watch_event("ada", "a", make_timestamp(16)),
    ]
    rows += [
        make_watch_event("ada", "b", make_timestamp(9)),
        *(
            make_watch_event(login, "b", make_timestamp(15))
            for login in ("x", "y", "z")
        ),
    ]
    assert result(repos.trending_repos, rows) == [
        (day(8), 1, "a", 1, 0, 1),
        (day(8), 2, "b", 1, 0, 1),
        (day(15), 1, "b", 3, 1, 2),
    ]


def test_contributor_concentration_requires_strict_majority(result):
    rows = [event(login=login) for login in ("bo", "bo", "ada", "ada", "ci[bot]")]
    rows += [make_watch_event("cy", "acme/app", make_timestamp(8))]
    assert result(repos.contributor_concentration, rows) == [
        ("acme/app", 4, 2, "ada", 0.5, 2)
    ]


def test_funnel_counts_only_steps_completed_in_order(result):
    rows = []
    step_days = {"tie": (8, 8, 8), "forks first": (9, 8, 10), "asks first": (8, 10, 9)}
    for login, days in step_days.items():
        rows.append(make_watch_event(login, "acme/app", make_timestamp(days[0])))
        rows.append(event(type="ForkEvent", login=login, at=make_timestamp(days[1])))
        rows.append(pull_request("opened", login=login, at=make_timestamp(days[2])))
    assert result(repos.star_fork_pr_funnel, rows) == [("acme/app", 3, 2, 1)]


def test_latest_event_determines_pull_request_state(result):
    actions = [
        ("opened", None),
        ("closed", False),
        ("reopened", None),
        ("closed", True),
    ]
    rows = [
        pull_request(action, 1, merged, at=make_timestamp(8, hour))
        for hour, (action, merged) in enumerate(actions)
    ]
    rows += [pull_request("closed", 2, id="10"), pull_request("reopened", 2, id="9")]
    rows += [pull_request("opened", "3")]
    assert result(pull_requests.lifecycles, rows) == [
        (
            "acme/app",
            1,
            make_timestamp(8),
            "ada",
            "merged",
            make_timestamp(8, 3),
            2,
            3 * 3600,
        ),
        ("acme/app", 2, None, None, "open", None, 1, None),
    ]


def test_time_to_merge_percentiles_are_not_interpolated(result):
    rows = []
    for pr_number, second in enumerate([0, 11, 12, 13, 50]):
        rows.append(pull_request("opened", pr_number, at=make_timestamp(8, 0, 0, 10)))
        rows.append(
            pull_request("closed", pr_number, True, at=make_timestamp(8, 0, 0, second))
        )
    assert result(pull_requests.time_to_merge_by_org, rows) == [("acme", 4, 2, 40)]


def test_review_coverage_excludes_post_merge_reviews(result):
    rows = [
        pull_request("closed", pr_number, pr_number < 4, at=make_timestamp(9))
        for pr_number in range(5)
    ]
    for pr_number, state, review_day in [
        (0, "approved", 8),
        (1, "commented", 9),
        (2, "approved", 10),
    ]:
        payload = {"pull_request": {"number": pr_number}, "review": {"state": state}}
        rows.append(
            event(
                type="PullRequestReviewEvent",
                payload=payload,
                at=make_timestamp(review_day),
            )
        )
    assert result(pull_requests.review_coverage_by_org, rows) == [("acme", 4, 2, 1, 25)]


def test_backlog_counts_distinct_issues(result):
    issue_events = [
        (1, "opened", 8),
        (1, "opened", 8),
        (2, "closed", 9),
        (1, "closed", 11),
    ]
    rows = [
        event(
            type="IssuesEvent",
            payload={"action": action, "issue": {"number": n}},
            at=make_timestamp(event_day),
        )
        for n, action, event_day in issue_events
    ]
    assert result(pull_requests.open_issue_backlog, rows) == [
        ("acme/app", day(8), 2, 0, 1),
        ("acme/app", day(9), 0, 1, 1),
        ("acme/app", day(11), 0, 1, 0),
    ]


def test_hourly_volume_baseline_uses_same_hour_of_week(result):
    counts_by_day = {1: 1, 8: 4, 15: 4, 22: 9}
    rows = [
        event(at=make_timestamp(event_day))
        for event_day, count in counts_by_day.items()
        for _ in range(count)
    ]
    hourly_rows = result(profiles.hourly_volume, rows)
    assert len(hourly_rows) == 21 * 24 + 1
    assert [row for row in hourly_rows if row[3] != "empty"] == [
        (make_timestamp(1), 1, 4, "low"),
        (make_timestamp(8), 4, 4, "normal"),
        (make_timestamp(15), 4, 4, "normal"),
        (make_timestamp(22), 9, 4, "high"),
    ]


def test_profiles_payloads_and_detects_schema_drift(spark, result):
    history = [
        event(payload=payload)
        for payload in ('{"a":"1","b":2}', '{"a":1,"a":"x"}', "[]", None)
    ]
    assert result(profiles.payload_shapes, history) == [
        ("PushEvent", "a", "string", 2, 0.5),
        ("PushEvent", "b", "number", 1, 0.25),
    ]
    baseline_df = profiles.payload_shapes(raw_events(spark, history))
    assert result(
        profiles.payload_drift, [event(payload='{"a":"1","b":null}')], baseline_df
    ) == [
        ("PushEvent", "a", "string", 0.5, 1, "shifted"),
        ("PushEvent", "b", "null", 0, 1, "new"),
        ("PushEvent", "b", "number", 0.25, 0, "gone"),
    ]


def test_missing_pushes_counts_only_gaps_in_commit_chain(result):
    contiguous_pushes = [
        make_push_event("older than the history", "a", at=make_timestamp(8, 1)),
        make_push_event("a", "b", at=make_timestamp(8, 2), login=None),
        make_push_event("b", "c", at=None),
        make_push_event("c", "d", at=make_timestamp(8, 4), repo=None),
        make_push_event("d", "e", at=make_timestamp(8, 5)),
        make_push_event(
            profiles.NULL_COMMIT_SHA, "on a new branch", at=make_timestamp(8, 6)
        ),
    ]
    assert result(profiles.missing_pushes, contiguous_pushes) == [(day(8), 4, 0)]
    pushes_after_gap = [
        make_push_event("lost", "f", at=make_timestamp(9)),
        make_push_event("lost", "g", at=make_timestamp(10)),
    ]
    assert result(profiles.missing_pushes, contiguous_pushes + pushes_after_gap) == [
        (day(8), 4, 0),
        (day(9), 1, 1),
        (day(10), 1, 0),
    ]
