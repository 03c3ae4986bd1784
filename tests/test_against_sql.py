"""Compare each SQL-expressible query with DuckDB on sample, edge-case and empty tables."""

import re

import pytest

from forgemart.plans import activity, ingest, networks, quality, reports, star
from tests.helpers import assert_matches_sql, physical_plan

QUERIES = [
    (ingest.quarantine_bad_lines, ingest.QUARANTINE_BAD_LINES_SQL),
    (ingest.ingest_counts, ingest.INGEST_COUNTS_SQL),
    (ingest.append_new_events, ingest.APPEND_NEW_EVENTS_SQL),
    (ingest.partition_raw_by_month, ingest.PARTITION_RAW_BY_MONTH_SQL),
    (ingest.manifest_upsert, ingest.MANIFEST_UPSERT_SQL),
    (ingest.hourly_file_calendar, ingest.HOURLY_FILE_CALENDAR_SQL),
    (ingest.pending_files, ingest.PENDING_FILES_SQL),
    (ingest.completed_files, ingest.COMPLETED_FILES_SQL),
    (ingest.is_already_loaded, ingest.IS_ALREADY_LOADED_SQL),
    (ingest.changes_since_load, ingest.CHANGES_SINCE_LOAD_SQL),
    (star.dim_time, star.DIM_TIME_SQL),
    (star.extract_pr_fields, star.EXTRACT_PR_FIELDS_SQL),
    (star.rebuild_star_schema, star.LABELLED_FACTS_SQL),
    (star.incremental_fact_refresh, star.INCREMENTAL_FACT_REFRESH_SQL),
    (reports.repo_hourly_running_total, reports.REPO_HOURLY_RUNNING_TOTAL_SQL),
    (reports.top_repos_overall, reports.TOP_REPOS_OVERALL_SQL),
    (reports.events_of_top_repos, reports.EVENTS_OF_TOP_REPOS_SQL),
    (reports.user_tiers, reports.USER_TIERS_SQL),
    (reports.top_orgs_by_merge_rate, reports.TOP_ORGS_BY_MERGE_RATE_SQL),
    (reports.filter_fact_slice, reports.FILTER_FACT_SLICE_SQL),
    (reports.filter_day, reports.FILTER_DAY_SQL),
    (reports.top_repos_by_event_count, reports.TOP_REPOS_BY_EVENT_COUNT_SQL),
    (reports.pr_merge_rate_by_org, reports.PR_MERGE_RATE_BY_ORG_SQL),
    (reports.user_contribution_tiers, reports.USER_CONTRIBUTION_TIERS_SQL),
    (reports.run_select_query, reports.DAILY_ACTIVITY_SQL),
    (quality.manifest_reconcile, quality.MANIFEST_RECONCILE_SQL),
    (quality.verify_load, quality.VERIFY_LOAD_SQL),
    (quality.distinct_event_types_by_day, quality.DISTINCT_EVENT_TYPES_BY_DAY_SQL),
    (quality.duplicate_event_ids, quality.DUPLICATE_EVENT_IDS_SQL),
    (quality.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (quality.late_event_audit, quality.LATE_EVENT_AUDIT_SQL),
    (quality.mart_quality_report, quality.MART_QUALITY_REPORT_SQL),
    (quality.hourly_volume_anomalies, quality.HOURLY_VOLUME_ANOMALIES_SQL),
    (quality.payload_shape_profile, quality.PAYLOAD_SHAPE_PROFILE_SQL),
    (quality.payload_drift, quality.PAYLOAD_DRIFT_SQL),
    (quality.missing_pushes_by_day, quality.MISSING_PUSHES_BY_DAY_SQL),
    (activity.user_sessions, activity.USER_SESSIONS_SQL),
    (activity.weekly_retention, activity.WEEKLY_RETENTION_SQL),
    (activity.rolling_active_users, activity.ROLLING_ACTIVE_USERS_SQL),
    (activity.weekly_tier_transitions, activity.WEEKLY_TIER_TRANSITIONS_SQL),
    (activity.login_history, activity.LOGIN_HISTORY_SQL),
    (activity.push_commits, activity.PUSH_COMMITS_SQL),
    (activity.daily_top_repos, activity.DAILY_TOP_REPOS_SQL),
    (activity.trending_repos, activity.TRENDING_REPOS_SQL),
    (activity.contributor_concentration, activity.CONTRIBUTOR_CONCENTRATION_SQL),
    (activity.star_fork_pr_funnel, activity.STAR_FORK_PR_FUNNEL_SQL),
    (activity.activity_rollup, activity.ACTIVITY_ROLLUP_SQL),
    (activity.org_weekly_scorecard, activity.ORG_WEEKLY_SCORECARD_SQL),
    (activity.pull_request_lifecycle, activity.PULL_REQUEST_LIFECYCLE_SQL),
    (activity.time_to_merge_by_org, activity.TIME_TO_MERGE_BY_ORG_SQL),
    (activity.review_coverage_by_org, activity.REVIEW_COVERAGE_BY_ORG_SQL),
    (activity.open_issue_backlog, activity.OPEN_ISSUE_BACKLOG_SQL),
    (networks.similar_repos, networks.SIMILAR_REPOS_SQL),
    (networks.fork_families, networks.FORK_FAMILIES_SQL),
]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    input_dir = request.getfixturevalue(tables)
    result_df = query(spark, input_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    assert_matches_sql(result_df, sql, input_dir)
