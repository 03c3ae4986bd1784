"""Tests that sketch estimates stay within their error bounds, including at high cardinality."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, expr, lit, when

from forgemart.analytics import sketches
from forgemart.plans import estimates
from tests import brute_force
from tests.helpers import read_records, rows_of

parametrize_tables = pytest.mark.parametrize(
    "tables", ["data_dir", "odd_dir", "empty_dir"]
)


def approx_count(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2)


def approx_distinct_count(records, column):
    return approx_count(len({record[column] for record in records}))


def generate_events(spark, num_rows, login, repo):
    return spark.range(num_rows).select(
        lit("PushEvent").alias("event_type"),
        login.cast("string").alias("actor_login"),
        concat(lit("acme/"), repo.cast("string")).alias("repo_name"),
        expr("TIMESTAMP_NTZ '2024-01-30' + id % 4 * INTERVAL 1 DAY").alias(
            "created_at"
        ),
    )


@parametrize_tables
def test_daily_distincts(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for fact in brute_force.facts(read_records(input_dir, "raw_events")):
        groups[fact["created_at"].date(), fact["event_type"]].append(fact)
    assert rows_of(estimates.approx_daily_distincts(spark, input_dir)) == [
        (
            *key,
            len(facts),
            approx_distinct_count(facts, "actor_login"),
            approx_distinct_count(facts, "repo_name"),
        )
        for key, facts in sorted(groups.items())
    ]


@parametrize_tables
def test_org_reach(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    days = defaultdict(set)
    users = defaultdict(set)
    for fact in brute_force.facts(read_records(input_dir, "raw_events")):
        for period in (f"{fact['created_at']:%Y-%m}", "all"):
            key = fact["repo_name"].split("/")[0], period
            days[key].add(fact["created_at"].date())
            users[key].add(fact["actor_login"])
    expected = [
        (*key, len(days[key]), approx_count(len(users[key]))) for key in sorted(days)
    ]
    assert rows_of(estimates.approx_org_reach(spark, input_dir)) == expected


def test_user_active_on_multiple_days_is_counted_once(spark):
    events_df = generate_events(spark, 400_000, login=col("id") % 150_001, repo=lit(1))
    assert rows_of(
        sketches.estimate_org_reach_by_period(
            sketches.build_daily_user_sketches(events_df)
        )
    )[-1] == (("acme", "all", 4, approx_count(150_001)))


def test_empty_login_counts_as_user(spark):
    events_df = generate_events(spark, 1, login=lit(""), repo=lit(1))
    assert rows_of(
        sketches.estimate_org_reach(sketches.build_daily_user_sketches(events_df))
    ) == [("acme", 1, 1)]


def assert_heavy_hitter_repos(actual_rows, true_counts):
    total = true_counts.total()
    heavy_hitters = {
        repo for repo, count in true_counts.items() if count > 0.002 * total
    }
    assert heavy_hitters <= {repo for repo, _, _ in actual_rows}
    for repo, estimate, reported_total in actual_rows:
        assert reported_total == total and true_counts[repo] >= 0.001 * total
        assert abs(estimate - true_counts[repo]) <= 0.001 * total


@parametrize_tables
def test_heavy_hitter_repos(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    true_counts = Counter(
        f["repo_name"] for f in brute_force.facts(read_records(input_dir, "raw_events"))
    )
    assert_heavy_hitter_repos(
        rows_of(estimates.approx_heavy_repos(spark, input_dir)), true_counts
    )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    repo = when(col("id") % 490 < 50, -(col("id") % 490)).otherwise(col("id"))
    events_df = generate_events(spark, 300_000, login=lit(1), repo=repo)
    true_counts = Counter(
        events_df.select("repo_name").toArrow()["repo_name"].to_pylist()
    )
    assert_heavy_hitter_repos(rows_of(sketches.heavy_repos(events_df)), true_counts)


@parametrize_tables
def test_payload_size_quantiles(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sizes_by_type = defaultdict(list)
    for record in read_records(input_dir, "raw_events"):
        if record["payload"] is not None:
            sizes_by_type[record["event_type"]].append(len(record["payload"].encode()))
    rows = rows_of(estimates.approx_payload_size_quantiles(spark, input_dir))
    expected_stats = [
        (name, len(sizes), sum(sizes), max(sizes))
        for name, sizes in sorted(sizes_by_type.items())
    ]
    assert [row[:4] for row in rows] == expected_stats
    for event_type, count, _, _, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in sizes_by_type[event_type]
            assert (
                sum(size < estimate for size in sizes_by_type[event_type])
                <= (probability + 0.005) * count
            )
            assert (
                sum(size <= estimate for size in sizes_by_type[event_type])
                >= (probability - 0.005) * count
            )
