"""Screening and running free-form SQL. The harmful statements are made up for the tests."""

import re
import time
from collections import Counter

import pytest

from forgemart.jobs.console import SqlConsole, StatementError, validate_statement
from forgemart.jobs.refresh import rebuild_star
from forgemart.plans import reports
from forgemart.schemas import MANIFEST, RAW_EVENTS, STAR_TABLES
from forgemart.session import build_session
from forgemart.sources.scratch import CHECKPOINT_SETTING
from forgemart.sources.tables import inline_table
from forgemart.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import read_records, rows_of


@pytest.fixture(scope="module")
def console(spark, odd_dir):
    warehouse = Warehouse.trial(spark, odd_dir, RAW_EVENTS, MANIFEST)
    rebuild_star(warehouse)
    return SqlConsole.over(warehouse)


@pytest.mark.parametrize(
    ("text", "outcome", "keyword"),
    [
        (None, "empty", None),
        (" ;;\n", "empty", None),
        ("(", "not_select", None),
        ("DROP TABLE x", "not_select", None),
        ("-- note\nSELECT 1", "not_select", None),
        ("SELECT*FROM dim_time", "not_select", None),
        ("WITH a AS (SELECT 1) insert INTO x SELECT 'drop'", "forbidden", "INSERT"),
        ("SELECT 'Merge/copy'", "forbidden", "MERGE"),
    ],
)
def test_rejects_invalid_statements(text, outcome, keyword):
    with pytest.raises(StatementError) as exc_info:
        validate_statement(text)
    assert (exc_info.value.outcome, exc_info.value.keyword) == (outcome, keyword)


def test_forbidden_keywords_match_whole_words_only():
    statement = "((select created_at, 'CreateEvent', drop_1))"
    assert validate_statement(f" {statement};;\n") == statement


def test_all_tables_expose_expected_columns(console):
    for table in (RAW_EVENTS, MANIFEST, *STAR_TABLES):
        expected_columns = [
            name for name in table.column_names if name != table.partition_by
        ]
        assert (
            console.run(f"SELECT * FROM {table.name}", timeout=None).columns
            == expected_columns
        )


def test_row_limit_preserves_sort_order(console):
    rows = console.run(
        "SELECT id, id FROM range(2000) ORDER BY 1 DESC", timeout=None
    ).collect()
    assert [row[0] for row in rows] == list(range(1999, 1499, -1))


def test_statement_is_cancelled_on_timeout(spark, console):
    start_time = time.monotonic()
    with pytest.raises(StatementError, match="more than 1 seconds"):
        console.run(
            "SELECT max(sha2(string(id), 512)) FROM range(1000000000000)", timeout=1
        )
    assert spark.range(100).repartition(8).count() == 100
    assert time.monotonic() - start_time < 30


def test_blocks_file_access_and_java_reflection(console, odd_dir):
    for statement in (
        f"SELECT * FROM parquet.`{odd_dir}/tool_calls.parquet`",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
    ):
        with pytest.raises(StatementError, match="failed"):
            console.run(statement, timeout=None)


def test_batch_reports_each_outcome_and_continues_on_error(spark, console):
    statements = [
        None,
        "SELECT 1; SELECT 2",
        "SELECT 1 / (id - id) FROM range(3)",
        "SELECT 'drop'",
    ]
    statements += ['SELECT "id" FROM raw_events'] * 2
    calls_df = inline_table(
        spark, enumerate(statements), "call_id bigint, sql_text string"
    )
    assert rows_of(console.run_all(calls_df)) == [
        (0, "empty", None, None),
        (1, "failed", None, None),
        (2, "failed", None, None),
        (3, "forbidden", "DROP", None),
        (4, "ok", None, 500),
        (5, "ok", None, 500),
    ]


def test_range_query_does_not_leak_config_to_later_statements(console):
    console.run("SELECT * FROM range(3), dim_event_types", timeout=None)
    session = console.run("SELECT 1", timeout=None).sparkSession
    assert session.conf.get("spark.sql.codegen.wholeStage") == "true"


def test_console_supports_session_with_core_config_set_after_startup(
    spark, odd_dir, tmp_path
):
    config_keys = CHECKPOINT_SETTING, "spark.sql.session.timeZone"
    original_config = {key: spark.conf.get(key) for key in config_keys}
    try:
        reused_session = build_session(settings={CHECKPOINT_SETTING: str(tmp_path)})
        assert not reports.run_select_query(reused_session, odd_dir).isEmpty()
    finally:
        build_session(settings=original_config)


def test_sample_statements_return_expected_outcomes(spark, data_dir):
    calls = [
        c
        for c in read_records(data_dir, "tool_calls")
        if c["tool"] == "run_select_query"
    ]
    actual_by_id = {
        row[0]: row[1:]
        for row in reports.guarded_select_calls(spark, data_dir).collect()
    }
    actual_by_sql = {
        " ".join((c["sql_text"] or "").split()): actual_by_id.pop(c["call_id"])
        for c in calls
    }
    events = read_records(data_dir, "raw_events")
    facts = brute_force.facts(events)
    logins, repos = (
        {e[name] for e in events} - {None} for name in ("actor_login", "repo_name")
    )
    merges_by_org = Counter(
        fact["repo_name"].split("/")[0]
        for fact in facts
        if re.search(r'[{,] ?"merged": ?"?true', fact["payload"] or "")
    )
    row_counts = {
        "select event_type_name": len({fact["event_type"] for fact in facts}),
        "(SELECT 1)": 1,
        "SELECT hour_bucket": 0,
        "SELECT org_name FROM dim_repos": len(
            {name.split("/")[0] for name in repos} & logins
        ),
        "SELECT created_at": sum(
            event["event_type"] == "CreateEvent" for event in events
        ),
        "SELECT * FROM fact_events": len(facts),
        "SELECT status": 3,
        "SELECT repo_name": len(repos),
        "SELECT t.day": len({fact["created_at"].date() for fact in facts}),
        "SELECT org_name FROM fact_events": sum(
            count > 3 for count in merges_by_org.values()
        ),
        "WITH a AS (SELECT 1 AS x)": 1,
        "SELECT login FROM dim_users u": len(
            logins - {fact["actor_login"] for fact in facts}
        ),
        "select 1;": 1,
        "SELECT login FROM dim_users ORDER": 7,
    }
    forbidden_keywords = {
        "SELECT id": "MERGE",
        "SELECT 'delete'": "DELETE",
        "WITH a AS (SELECT 1) INSERT": "INSERT",
        "select 1; truncate": "TRUNCATE",
    }
    prefixes_by_error = {
        "empty": [""],
        "not_select": ["DROP", "--", "SELECT*", "EXPLAIN", "SHOW"],
        "failed": [
            "SELECT no_such",
            "SELECT 1; SELECT",
            "SELECT (1 +",
            "SELECT * FROM no_such",
        ],
    }
    expected_by_prefix = {
        prefix: ("ok", None, min(count, 500)) for prefix, count in row_counts.items()
    }
    expected_by_prefix |= {
        prefix: ("forbidden", keyword, None)
        for prefix, keyword in forbidden_keywords.items()
    }
    expected_by_prefix |= {
        prefix: (error, None, None)
        for error, prefixes in prefixes_by_error.items()
        for prefix in prefixes
    }
    assert not actual_by_id
    for sql, outcome in actual_by_sql.items():
        assert (
            outcome
            == expected_by_prefix[
                max(filter(sql.startswith, expected_by_prefix), key=len)
            ]
        ), sql
