"""Tests for standard report edge cases and parity between the star schema and the raw table."""

from datetime import date, datetime

import pytest
from forgemart.jobs.refresh import rebuild_star
from forgemart.operators import reports, requests
from forgemart.operators.facts import RawFacts, StarFacts
from forgemart.schemas import RAW_EVENTS, TOOL_CALLS
from forgemart.sources.tables import read_table
from forgemart.sources.warehouse import Warehouse
from tests.helpers import (
    event,
    physical_plan,
    pull_request,
    raw_events,
    rows_of,
    settings,
)

REPORTS = {
    "running total": reports.repo_hourly_running_total,
    "top repos": lambda facts: reports.top_repos(facts, 4),
    "their events": lambda facts: reports.events_of_top_repos(facts, 4),
    "in a range": lambda facts: reports.top_repos_by_event_count(
        facts, "2023-12-31 02:30", "2024-01-08"
    ),
    "tiers": reports.user_tiers,
    "tiers of a day": lambda facts: reports.user_contribution_tiers(
        facts, date(2024, 3, 10)
    ),
    "merge rates": lambda facts: reports.pr_merge_rate_by_org(facts, 2),
    "slice": lambda facts: reports.fact_slice(facts, "IssuesEvent", day="2024-01-01"),
}


def make_raw_facts(spark, rows):
    return RawFacts(raw_events(spark, rows))


@pytest.fixture(scope="module")
def both_sources(spark, odd_dir):
    warehouse = Warehouse.trial(spark, odd_dir, RAW_EVENTS)
    rebuild_star(warehouse)
    return RawFacts(warehouse.read(RAW_EVENTS)), StarFacts.published(
        warehouse.snapshot()
    )


@pytest.mark.parametrize("name", REPORTS)
def test_star_schema_report_matches_raw_table_report(both_sources, name):
    raw_rows, star_rows = (rows_of(REPORTS[name](facts)) for facts in both_sources)
    assert star_rows == raw_rows != []


def test_batched_requests_match_individual_reports(spark, odd_dir, both_sources):
    _, facts = both_sources
    calls_df = read_table(spark, odd_dir, TOOL_CALLS).drop("sql_text").dropna()
    calls_df = calls_df.filter("range_start < range_end").orderBy("call_id").limit(3)
    reports_by_batch_fn = {
        requests.answer_top_repos: (
            reports.top_repos_by_event_count,
            ["range_start", "range_end", "top_n"],
        ),
        requests.answer_merge_rates: (reports.pr_merge_rate_by_org, ["min_closed_prs"]),
        requests.answer_contribution_tiers: (
            reports.user_contribution_tiers,
            ["on_day"],
        ),
    }
    for batch_fn, (report_fn, columns) in reports_by_batch_fn.items():
        expected = [
            (call_id, *row)
            for call_id, *args in rows_of(calls_df, "call_id", *columns)
            for row in rows_of(report_fn(facts, *args))
        ]
        assert rows_of(batch_fn(facts, calls_df)) == expected


def test_star_schema_filters_use_partition_pruning_and_pushdown(spark, both_sources):
    _, facts = both_sources
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(facts.on_day("2024-01-08").of_type("PushEvent").rows())
    assert (
        ">= 2024-01-01" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    )
    assert (
        "EqualTo(event_type_id," in plan
        and "GreaterThanOrEqual(time_id,473520)" in plan
    )


def test_range_filter_compares_hour_buckets_not_event_times(spark):
    times = [
        "2024-01-08 04:45",
        "2024-01-08 05:00",
        "2024-01-10 00:59",
        "2024-01-10 01:00",
    ]
    facts = make_raw_facts(spark, [event(repo=time, at=time) for time in times])
    start = datetime(2024, 1, 8, 4, 30)
    end = date(2024, 1, 10)
    top_repos_df = reports.top_repos_by_event_count(facts, start, end)
    assert [row.repo_name for row in top_repos_df.collect()] == times[1:3]


@pytest.mark.parametrize(("n", "returned"), [(0, 1), (20, 20), (1000, 500)])
def test_top_repos_clamps_limit_and_breaks_ties_by_name(spark, n, returned):
    names = [f"o/{i}" for i in range(600)]
    top_repos_df = reports.top_repos(
        make_raw_facts(spark, [event(repo=name) for name in names]), n
    )
    assert [row.repo_name for row in top_repos_df.collect()] == sorted(names)[:returned]


def test_user_tiers_use_distinct_event_types_and_sort_by_size_descending(spark):
    rows = [
        event(login=str(n), type=f"T{t}") for n in (1, 2, 4, 5) for t in range(n)
    ] * 2
    tiers = reports.user_tiers(make_raw_facts(spark, rows)).collect()
    assert tiers == [("multi-type", 2), ("power user", 1), ("single-type", 1)]


def test_merge_rates_count_only_closed_pull_requests(spark):
    outcomes = [True, "true"] * 2 + [True, None] + [False] * 5
    rows = [pull_request("closed", merged=merged) for merged in outcomes]
    rows += [event(type="IssuesEvent", payload={"action": "closed"})]
    rows += [pull_request("closed", merged=True, repo="ten/x")] * 10
    rows += [pull_request("opened", repo="unclosed/x")]
    facts = make_raw_facts(spark, rows)
    assert reports.pr_merge_rate_by_org(facts).collect() == [("acme", 45.45, 11)]
    assert reports.pr_merge_rate_by_org(facts, -1).collect() == [
        ("unclosed", None, 0),
        ("ten", 100.0, 10),
        ("acme", 45.45, 11),
    ]


def test_fact_slice_requires_hours_or_day(spark):
    with pytest.raises(ValueError):
        reports.fact_slice(make_raw_facts(spark, []), "PushEvent")
