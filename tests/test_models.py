"""Tests for model accuracy on held-out events and for data leakage from the holdout set."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, md5, replace, when

from forgemart.models import bots, forecast, merges, recommendations, segments
from forgemart.plans import predictions
from forgemart.schemas import RAW_EVENTS
from forgemart.sources.tables import read_table
from tests import brute_force
from tests.helpers import event, pull_request, raw_events, read_records, rows_of

NEW_YEAR = datetime(2024, 1, 1)
BEFORE_NEW_YEAR = "created_at < TIMESTAMP_NTZ '2024-01-01'"
MODELS = [
    predictions.predict_pr_merge,
    predictions.detect_bot_accounts,
    predictions.user_segments,
    predictions.recommend_repos,
    predictions.forecast_hourly_events,
]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def large_facts(large_dir):
    return brute_force.facts(read_records(large_dir, "raw_events"))


@pytest.fixture
def events(spark, data_dir):
    return read_table(spark, data_dir, RAW_EVENTS)


def assert_same_scores(left_df, right_df, *columns):
    assert dict(rows_of(left_df, *columns)) == pytest.approx(
        dict(rows_of(right_df, *columns)), abs=1e-6
    )


@pytest.mark.parametrize("model", MODELS)
def test_output_is_finite_for_edge_cases_and_empty_for_empty_input(
    spark, odd_dir, empty_dir, model
):
    values = [value for row in model(spark, odd_dir).collect() for value in row]
    assert values and None not in values
    assert all(
        math.isfinite(value) and value >= 0
        for value in values
        if isinstance(value, float)
    )
    assert model(spark, empty_dir).collect() == []


@pytest.mark.parametrize(("tables", "least"), [("data_dir", 0.62), ("large_dir", 0.70)])
def test_merge_model_meets_auc_threshold(spark, request, tables, least):
    scored_df = predictions.predict_pr_merge(spark, request.getfixturevalue(tables))
    assert (
        brute_force.area_under_roc(rows_of(scored_df, "merged", "probability")) >= least
    )


def test_holdout_labels_do_not_leak_into_merge_model(events):
    all_merged = replace("payload", lit('"merged":false'), lit('"merged":true'))
    payload = when(expr(BEFORE_NEW_YEAR), col("payload")).otherwise(all_merged)
    relabeled_df = events.withColumn("payload", payload)
    scored_dfs = (merges.predict_merges(df, NEW_YEAR) for df in (events, relabeled_df))
    assert_same_scores(*scored_dfs, "event_id", "probability")


@pytest.mark.parametrize(
    ("past", "probability"), [([], 0.5), ([True], 1.0), ([False] * 2, 0.0)]
)
def test_merge_model_handles_empty_or_single_class_training_data(
    spark, past, probability
):
    rows = [pull_request("closed", merged=merged, at="2023-12-01") for merged in past]
    rows.append(pull_request("closed", merged="false", id="new", repo="unseen/repo"))
    scored_df = merges.predict_merges(raw_events(spark, rows), NEW_YEAR)
    assert rows_of(scored_df) == [("new", False, probability)]


@pytest.mark.parametrize("tables", ["data_dir", "large_dir"])
def test_bot_model_meets_auc_threshold(spark, request, tables):
    scored_df = predictions.detect_bot_accounts(spark, request.getfixturevalue(tables))
    assert brute_force.area_under_roc(rows_of(scored_df, "marked_bot", "score")) >= 0.75


def test_masking_holdout_logins_does_not_change_bot_scores(events):
    login = col("actor_login")
    masked_login = when(expr(BEFORE_NEW_YEAR), login).otherwise(md5(login))
    masked_df = bots.score_accounts(
        events.withColumn("actor_login", masked_login), NEW_YEAR
    )
    baseline_df = bots.score_accounts(events, NEW_YEAR).withColumn(
        "login", md5("login")
    )
    assert_same_scores(masked_df, baseline_df, "login", "score")


@pytest.mark.parametrize("tables", ["data_dir", "large_dir"])
def test_segments_explain_most_variance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    counts = defaultdict(Counter)
    for fact in brute_force.facts(read_records(input_dir, "raw_events")):
        counts[fact["actor_login"]][fact["event_type"]] += 1
    event_types = sorted(set().union(*counts.values()))
    logins, totals, segment_ids, distances = zip(
        *rows_of(predictions.user_segments(spark, input_dir))
    )
    assert dict(zip(logins, totals)) == {
        login: type_counts.total() for login, type_counts in counts.items()
    }

    profiles = np.array(
        [[counts[u][t] / counts[u].total() for t in event_types] for u in logins]
    )
    centroids = np.array(
        [profiles[np.equal(segment_ids, n)].mean(axis=0) for n in range(5)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[list(segment_ids)], axis=1)
    )
    assert (
        np.square(distances).sum()
        <= 0.4 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_distinct_profiles_get_separate_segments_up_to_k(spark, profiles):
    rows = [event(login=f"u{n}") for n in range(300)]
    for i in range(1, profiles):
        rows += [event(login=f"rare{i}", type="Other")] * 10 ** min(i, 2) * i
        rows += [event(login=f"rare{i}")]
    assignments = segments.user_segments(raw_events(spark, rows)).collect()
    assert len({row.segment for row in assignments}) == profiles
    assert max(row.distance for row in assignments) == pytest.approx(0)


@pytest.mark.parametrize("tables", ["data_dir", "large_dir"])
def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for fact in brute_force.facts(read_records(input_dir, "raw_events")):
        if not fact["actor_login"].endswith("[bot]"):
            split = train if fact["created_at"] < NEW_YEAR else holdout
            split[fact["actor_login"]].add(fact["repo_name"])
    for login, rank, repo in rows_of(predictions.recommend_repos(spark, input_dir)):
        recommended[login].append(repo)
        assert rank == len(recommended[login])

    user_counts = Counter(repo for repos in train.values() for repo in repos)
    popular_repos = sorted(user_counts, key=lambda repo: (-user_counts[repo], repo))
    assert recommended.keys() == train.keys()
    hits = baseline_hits = 0
    for login, seen_repos in train.items():
        assert (
            len(recommended[login])
            == len((set(recommended[login]) - seen_repos) & user_counts.keys())
            == 10
        )
        unseen_repos = [
            repo
            for repo in popular_repos[: 10 + len(seen_repos)]
            if repo not in seen_repos
        ]
        hits += not holdout[login].isdisjoint(recommended[login])
        baseline_hits += not holdout[login].isdisjoint(unseen_repos[:10])
    assert hits >= 1.2 * baseline_hits


def test_recommends_all_unseen_repos_when_candidates_are_few(spark):
    repos_by_user = {"all": "abc", "one": "a", "x[bot]": "d"}
    rows = [
        event(login=u, repo=r, at="2023-12-31")
        for u in repos_by_user
        for r in repos_by_user[u]
    ]
    rows.append(event(login="one", repo="too new", at="2024-01-01"))
    recommended_df = recommendations.recommend_repos(raw_events(spark, rows), NEW_YEAR)
    assert rows_of(recommended_df, "login", "repo_name") == [("one", "b"), ("one", "c")]


def test_forecast_beats_mean_baseline(spark, large_dir, large_facts):
    train_counts = Counter(
        f["event_type"] for f in large_facts if f["created_at"] < NEW_YEAR
    )
    actual_counts = Counter(
        (f["event_type"], f["created_at"].replace(minute=0, second=0, microsecond=0))
        for f in large_facts
    )
    rows = predictions.forecast_hourly_events(spark, large_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 168 * len(train_counts)
    assert all(row.actual_count == actual_counts[row[:2]] for row in rows)
    total_abs_error = sum(abs(row.actual_count - row.forecast) for row in rows)
    assert total_abs_error <= 0.9 * sum(
        abs(row.actual_count - train_counts[row.event_type] / 672) for row in rows
    )


def test_holdout_week_does_not_leak_into_forecast(events):
    columns = ("event_type", "hour_bucket", "forecast")
    train_only_forecast_df = forecast.forecast_week(
        events.filter(BEFORE_NEW_YEAR), NEW_YEAR
    )
    assert rows_of(train_only_forecast_df, *columns) == rows_of(
        forecast.forecast_week(events, NEW_YEAR), *columns
    )


def test_segments_handle_high_cardinality_event_types(spark):
    rows = [event(login=f"u{n}", type=f"Stray{n}") for n in range(3_000)]
    assignments = segments.user_segments(raw_events(spark, rows)).collect()
    segment_sizes = Counter(row.segment for row in assignments)
    assert len(segment_sizes) == 5
    assert all(
        row.distance**2 == pytest.approx(1 - 1 / segment_sizes[row.segment])
        for row in assignments
    )
