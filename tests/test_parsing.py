"""Tests for event line validation and parsed column values. Malformed lines are synthetic."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from forgemart.analytics.pull_requests import filter_pull_request_events
from forgemart.operators import parsing
from forgemart.operators.star import with_pull_request_fields
from forgemart.plans import ingest
from forgemart.schemas import EVENT_LINES
from forgemart.sources.landing import scan_gzip_lines
from forgemart.sources.scratch import staged
from forgemart.sources.tables import inline_table
from tests import brute_force
from tests.helpers import ABSENT, event_line, physical_plan, read_records, rows_of

CLASSIFICATION_CASES = {
    "sound": (event_line(extra=[1]), None),
    "padded": (f"\t {event_line()} 　", None),
    "empty": ("", "blank"),
    "only white space": (" \t\x0b ", "blank"),
    "cut off": (event_line()[:-1], "not_object"),
    "single quotes": (event_line().replace('"', "'"), "not_object"),
    "text after it": (f"{event_line()} x", "not_object"),
    "bracket after it": (f"{event_line()}] x", "not_object"),
    "number after it": (f"{event_line()},1", "not_object"),
    "field after it": (f'{event_line()},"a":1', "not_object"),
    "brackets and a field after it": (f'{event_line()}],"a":[1', "not_object"),
    "two objects with a comma": (f"{event_line()},{event_line()}", "not_object"),
    "misspelt word in the payload": (
        event_line().replace('"started"', "tru"),
        "not_object",
    ),
    "object and bracket after it": (
        f'{event_line()},{{"_seal":true}}] x',
        "not_object",
    ),
    "two objects": (event_line() + event_line(), "not_object"),
    "array": (f"[{event_line()}]", "not_object"),
    "null": ("null", "not_object"),
    "not a number": (event_line(payload={"a": float("nan")}), "not_object"),
    "raw tab in a string": (event_line().replace("ada", "a\tda"), "not_object"),
    "no id": (event_line(id=ABSENT, type=None), "bad_id"),
    "boolean id": (event_line(id=True), "bad_id"),
    "object id": (event_line(id={}), "bad_id"),
    "empty id": (event_line(id=""), None),
    "null type": (event_line(type=None, actor=None), "bad_type"),
    "type null when repeated": (event_line()[:-1] + ',"type":null}', "bad_type"),
    "type sound when repeated": ('{"type":null,' + event_line()[1:], None),
    "no actor": (event_line(actor=ABSENT), None),
    "null actor": (event_line(actor=None, repo=None), "bad_actor"),
    "actor that only looks like an object": (event_line(actor="{}"), "bad_actor"),
    "array repo": (event_line(repo=[], created_at="bad"), "bad_repo"),
    "no time": (event_line(created_at=ABSENT), None),
    "null time": (event_line(created_at=None), None),
    "empty time": (event_line(created_at=""), "bad_time"),
    "30 February": (event_line(created_at="2024-02-30T10:00:00Z"), "bad_time"),
    "hour 25": (event_line(created_at="2024-01-08T25:00:00Z"), "bad_time"),
    "year 0": (event_line(created_at="0000-01-08T00:00:00Z"), "bad_time"),
    "mixed formats": (event_line(created_at="2024-0108T01:0203"), "bad_time"),
    "day 366 of a short year": (event_line(created_at="2023-366"), "bad_time"),
    "week 53 of a short year": (event_line(created_at="2024-W53-1"), "bad_time"),
    "nested beyond any stack": (
        event_line().replace('"started"', "[" * 10**6 + "]" * 10**6),
        "too_deep",
    ),
    "only a year": (event_line(created_at="2024"), "bad_time"),
    "numeric time": (event_line(created_at=20240108), "bad_time"),
    "line break after the time": (
        event_line(created_at="2024-01-08T00:15:00Z\n"),
        "bad_time",
    ),
    "NUL in the login": (event_line(actor={"login": "a\0"}), "nul_character"),
    "NUL in a deep key": (event_line(payload={"a": [{'x"\0\\': 1}]}), "nul_character"),
    "NUL in a value that looks like a key": (event_line(payload={"a": '\0":'}), None),
    "letters of a NUL escape in a key": (event_line(payload={"\\u0000": 1}), None),
    "NUL in a dropped field": (event_line(org={"\0": "\0"}), None),
}

TIMESTAMP_CASES = {
    "2024-01-08T01:02:03+05:00": datetime(2024, 1, 8, 1, 2, 3),
    "2024-01-08T01:02:03.25-0800": datetime(2024, 1, 8, 1, 2, 3, 250_000),
    "2024-01-08T01:02:03,123456789Z": datetime(2024, 1, 8, 1, 2, 3, 123_456),
    "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    "2024-01-08 01:02": datetime(2024, 1, 8, 1, 2),
    "20240108T010203Z": datetime(2024, 1, 8, 1, 2, 3),
    "2024-008T01:00:00Z": datetime(2024, 1, 8, 1),
    "2024-W02-1T01:00:00Z": datetime(2024, 1, 8, 1),
    "2024-02-29": datetime(2024, 2, 29),
}


def classify_texts(spark, texts):
    rows = [(line_id, "f", text) for line_id, text in enumerate(texts)]
    lines_df = inline_table(spark, rows, EVENT_LINES.columns)
    return sorted(parsing.classify_lines(lines_df).collect())


def assert_matches_brute_force(rows):
    for row in rows:
        expected_reason, expected_event = brute_force.classify(row.line_text)
        assert row.reason == expected_reason, row.line_text
        if expected_event:
            actual = row.asDict() | {"payload": json.loads(row.payload)}
            assert {name: actual[name] for name in expected_event} == expected_event


@pytest.fixture(scope="module")
def reasons(spark):
    rows = classify_texts(spark, [text for text, _ in CLASSIFICATION_CASES.values()])
    return {case: row.reason for case, row in zip(CLASSIFICATION_CASES, rows)}


@pytest.mark.parametrize("case", CLASSIFICATION_CASES)
def test_rejection_reason_is_first_failed_check(reasons, case):
    assert reasons[case] == CLASSIFICATION_CASES[case][1]


def test_timestamps_keep_wall_clock_time_and_drop_offset(spark):
    rows = classify_texts(
        spark, [event_line(created_at=text) for text in TIMESTAMP_CASES]
    )
    assert [row.created_at for row in rows] == list(TIMESTAMP_CASES.values())


def test_numeric_ids_are_cast_to_strings(spark):
    rows = classify_texts(spark, [event_line(id=7), event_line(id=10**30)])
    assert [row.id for row in rows] == ["7", str(10**30)]


def test_fast_path_and_fallback_parser_return_same_values(spark):
    numbers = [
        "7",
        "7.0",
        "-0",
        str(10**40 + 1),
        "1e400",
        "1e-400",
        "0.1234567890123456789012",
    ]
    values = [*numbers, "1.5e2", "4.1e-322", r'"\ud83d"', r'"\ud83d\ude00"', "[1, 2]"]
    texts = [event_line(id="?").replace('"?"', number) for number in numbers]
    texts += [event_line(payload={"a": "?"}).replace('"?"', value) for value in values]
    texts += [
        event_line(actor={"id": "?", "login": "?"}).replace('"?"', value)
        for value in values
    ]
    texts += [
        event_line(actor={"login": "?"}).replace('"?"', value) for value in values
    ]
    default_rows = classify_texts(spark, texts)
    fallback_rows = classify_texts(
        spark, [text[:-1] + ',"other":"{"}' for text in texts]
    )

    def parse_exact(text):
        return json.loads(text, parse_float=Decimal)

    assert [row.id for row in default_rows[: len(numbers)]] == numbers
    for default_row, fallback_row in zip(default_rows, fallback_rows):
        assert default_row[3:9] == fallback_row[3:9]
        assert (
            parse_exact(default_row.payload)
            == parse_exact(fallback_row.payload)
            == parse_exact(default_row.line_text)["payload"]
        )


def test_oversized_payloads_are_parsed_without_data_loss(spark):
    oversized_values = [
        '"' + "x" * 21_000_000 + '"',
        '{"' + "k" * 60_000 + '":1}',
        "[" * 1_100 + "]" * 1_100,
    ]
    payload = {
        "action": "closed",
        "number": 5,
        "pull_request": {"body": "?", "merged": True},
    }
    for value in [*oversized_values, "9" * 5_000]:
        rows = [
            (
                1,
                "f",
                event_line(type="PullRequestEvent", payload=payload).replace(
                    '"?"', value
                ),
            )
        ]
        lines_df = inline_table(spark, rows, EVENT_LINES.columns)
        with staged(
            parsing.accepted_events(parsing.classify_lines(lines_df))
        ) as events_df:
            facts_df = with_pull_request_fields(events_df)
            is_untruncated = length("payload") > len(value)
            assert rows_of(facts_df, "pr_action", "pr_merged", is_untruncated) == [
                ("closed", True, True)
            ]
            assert rows_of(
                filter_pull_request_events(events_df, "closed"), "pr_number"
            ) == [(5,)]


def test_missing_or_falsy_payloads_default_to_empty_object(spark):
    defaulted = [ABSENT, None, False, 0, 0.0, "", []]
    preserved = [{}, "0", "{}", "null", [0], True, 5]
    rows = classify_texts(
        spark, [event_line(payload=value) for value in defaulted + preserved]
    )
    assert [json.loads(row.payload) for row in rows] == [{}] * len(
        defaulted
    ) + preserved
    assert [row.defaulted for row in rows] == [True] * len(defaulted) + [False] * len(
        preserved
    )


def test_string_payload_with_unicode_escape_remains_string(spark):
    (row,) = classify_texts(spark, [event_line(payload="?}").replace("?", r"\u007b")])
    assert json.loads(row.payload) == "{}"


def test_removes_all_nuls_from_long_payload(spark):
    (row,) = classify_texts(
        spark, [event_line(payload={"body": "\0\\u0000" * 100_000})]
    )
    assert (row.nuls_removed, json.loads(row.payload)) == (
        100_000,
        {"body": "\\u0000" * 100_000},
    )


edge_case_text = st.lists(
    st.sampled_from(["\0", "\\", '"', ":", "u0000", "é", "\n"])
).map("".join)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**20), 10**20) | edge_case_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(edge_case_text, children, max_size=3),
    max_leaves=6,
)


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_values, min_size=40, max_size=40))
def test_payload_scrubbing_matches_python_reference(spark, payloads):
    assert_matches_brute_force(
        classify_texts(spark, [event_line(payload=value) for value in payloads])
    )


def test_fuzzed_lines_match_python_reference(spark):
    rng = random.Random(4)
    payload = {"a": [1, -2.5, True, None, {"b": 'é"\\'}], "c": {}}
    valid_line = event_line(payload=payload, extra=payload, created_at="TIME")
    fragments = [
        "",
        "",
        *"{}[]\":,\\ \t'/0-.x",
        "null",
        "\\u0000",
        '"id":null,',
        '"payload":"{}",',
    ]
    texts = []
    for _ in range(6_000):
        start = rng.randrange(len(valid_line) + 1)
        mutated_line = (
            valid_line[:start]
            + rng.choice(fragments)
            + valid_line[start + rng.randrange(3) :]
        )
        texts.append(mutated_line.replace("TIME", "2024-01-08T00:15:00Z"))
    assert_matches_brute_force(classify_texts(spark, texts))


def test_sample_lines_match_python_reference(spark, data_dir):
    texts = [record["line_text"] for record in read_records(data_dir, "event_lines")]
    assert_matches_brute_force(classify_texts(spark, texts))


def test_every_non_blank_line_is_either_parsed_or_quarantined(spark, data_dir):
    parsed_ids = [
        row.line_id for row in ingest.parse_event_lines(spark, data_dir).collect()
    ]
    rejected_ids = [
        row.line_id for row in ingest.quarantine_bad_lines(spark, data_dir).collect()
    ]
    lines = read_records(data_dir, "event_lines")
    non_blank_ids = [
        record["line_id"] for record in lines if record["line_text"].strip()
    ]
    assert sorted(parsed_ids + rejected_ids) == sorted(non_blank_ids)


def test_scrub_report_shows_cleaned_first_commit_message(spark, data_dir):
    report = ingest.scrub_payloads(spark, data_dir).collect()
    assert any(row.nuls_removed and row.first_message for row in report)
    for row in report:
        payload = json.loads(row.payload)
        commits = payload.get("commits") if isinstance(payload, dict) else None
        assert row.first_message == (commits[0].get("message") if commits else None)


def test_filter_does_not_duplicate_parsing_in_plan(spark, data_dir):
    plan = physical_plan(ingest.parse_event_lines(spark, data_dir))
    assert plan.count("from_json(") == plan.count("read_in_full(") == 1


def test_codegen_method_size_is_below_jit_limit(spark, landing, capsys):
    classified_df = parsing.classify_lines(scan_gzip_lines(spark, landing, []))
    for result_df in (
        parsing.compact_for_storage(classified_df),
        parsing.scrub_report(classified_df),
    ):
        result_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
