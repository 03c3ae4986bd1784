"""Scalability tests: column pruning, predicate pushdown and correctness when hot keys are split."""

import re

import pytest

from forgemart.operators import joins
from forgemart.plans import (
    activity,
    ingest,
    networks,
    predictions,
    quality,
    reports,
    star,
)
from tests.helpers import LARGE_TABLE_SETTINGS, physical_plan, rows_of, settings

SIZE_DEPENDENT = [
    ingest.append_new_events,
    star.dimension_upsert,
    quality.duplicate_event_ids,
    quality.constraint_violations,
    activity.user_sessions,
    networks.similar_repos,
    networks.collaboration_components,
    networks.fork_families,
    predictions.recommend_repos,
]
WITHOUT_PAYLOADS = [
    star.dim_users,
    reports.repo_hourly_running_total,
    reports.user_tiers,
    reports.top_repos_by_event_count,
    quality.verify_load,
    quality.late_event_audit,
    activity.activity_rollup,
]


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_large_input_strategies_return_same_rows(spark, odd_dir, monkeypatch, query):
    expected = rows_of(query(spark, odd_dir))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "LOOKUP_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)
    monkeypatch.setattr(joins, "ROWS_PER_GRID_SIDE", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 4)
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert rows_of(query(spark, odd_dir)) == expected


@pytest.mark.parametrize("query", WITHOUT_PAYLOADS)
def test_unused_payload_column_is_pruned(spark, data_dir, query):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = re.findall(
            r"ReadSchema: (\S+)", physical_plan(query(spark, data_dir))
        )
    assert read_schemas and not any("payload" in schema for schema in read_schemas)


def test_type_and_time_filters_are_pushed_down_to_raw_scan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = physical_plan(
            reports.filter_fact_slice(spark, data_dir)
        ).split("PushedFilters")[1]
    assert "EqualTo(event_type,PullRequestEvent)" in pushed_filters
    assert "GreaterThanOrEqual(created_at,2023-12-28T15:00)" in pushed_filters
