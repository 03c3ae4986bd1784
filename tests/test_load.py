"""Tests for exactly-once, per-file atomic loading of hourly files. Corrupt inputs are synthetic."""

from datetime import date

import pytest

from forgemart.jobs import load, raw
from forgemart.schemas import MANIFEST, RAW_EVENTS, RAW_EVENTS_BY_MONTH, REJECTED_LINES
from forgemart.session import map_concurrently
from tests.helpers import (
    event,
    gzipped,
    event_line,
    physical_plan,
    rows_of,
    staged_events,
    values_of,
)

DAY = date(2024, 1, 8)


def hourly_filename(hour):
    return f"2024-01-08-{hour}.json.gz"


def make_event_line(login, event_id):
    return event_line(id=event_id, actor={"login": login})


def read_manifest_statuses(warehouse):
    return rows_of(warehouse.read(MANIFEST), "filename", "status", "row_count")


@pytest.fixture
def day_of_files(landing):
    files = {
        hourly_filename(2): gzipped(
            event_line(id="1", actor=None),
            make_event_line("first", "1"),
            "",
            make_event_line("second", 1),
        ),
        hourly_filename(3): gzipped(
            make_event_line("lost", "2"), "broken", make_event_line("lost", "9")
        )[:-5],
        hourly_filename(4): gzipped(),
        hourly_filename(10): gzipped(
            make_event_line("third", "1"), make_event_line("later", "2")
        ),
        "2024-01-08-05.json.gz": gzipped(make_event_line("misnamed", "3")),
        "2024-01-09-0.json.gz": gzipped(make_event_line("outside", "4")),
    }
    for filename, content in files.items():
        (landing / filename).write_bytes(content)
    return landing


EXPECTED_EVENTS = [
    ("1", "first", hourly_filename(2)),
    ("2", "later", hourly_filename(10)),
]
EXPECTED_MANIFEST = [
    (hourly_filename(10), "completed", 2),
    (hourly_filename(2), "completed", 2),
    (hourly_filename(3), "failed", None),
    (hourly_filename(4), "completed", 0),
]


def assert_day_is_loaded(warehouse):
    assert (
        rows_of(warehouse.read(RAW_EVENTS), "id", "actor_login", "source_file")
        == EXPECTED_EVENTS
    )
    assert read_manifest_statuses(warehouse) == EXPECTED_MANIFEST
    rejected = rows_of(
        warehouse.read(REJECTED_LINES), "source_file", "line_id", "reason"
    )
    assert rejected == [(hourly_filename(2), 1, "bad_actor")]


def test_load_window_is_idempotent(warehouse, day_of_files):
    report = load.load_window(warehouse, day_of_files, DAY, DAY)
    assert report.summary() == "3 loaded, 1 failed, 20 missing, 0 skipped"
    assert report.files[2] == load.FileResult(
        hourly_filename(2), "loaded", row_count=2, skipped_count=1
    )
    assert (hourly_filename(10), "loaded", "completed", 2, 1) in rows_of(
        report.by_file(warehouse.snapshot())
    )
    for row in warehouse.read(MANIFEST).collect():
        assert (row.loaded_at is not None) == (row.status == "completed")
        assert (row.error_message is not None) == (row.status == "failed")

    rerun_report = load.load_window(warehouse, day_of_files, DAY, DAY)
    assert rerun_report.summary() == "0 loaded, 1 failed, 20 missing, 3 skipped"
    assert_day_is_loaded(warehouse)


def test_multi_batch_load_matches_single_batch_load(
    warehouse, day_of_files, monkeypatch
):
    monkeypatch.setattr(load, "MAX_COMPRESSED_BYTES_PER_BATCH", 200)
    report = load.load_window(warehouse, day_of_files, DAY, DAY)
    assert len(warehouse.snapshot().folders(RAW_EVENTS)) == 2
    assert report.summary() == "3 loaded, 1 failed, 20 missing, 0 skipped"
    assert values_of(report.added, "id") == ["1", "2"]
    assert_day_is_loaded(warehouse)


def test_split_file_load_matches_whole_file_load(warehouse, landing, monkeypatch):
    lines = [make_event_line(f"user{i}", str(i % 20)) for i in range(40)] + ["broken"]
    content = b"".join(map(gzipped, lines))
    (landing / hourly_filename(0)).write_bytes(content + b"garbage" + content)
    (landing / hourly_filename(1)).write_bytes(content)
    with monkeypatch.context() as patch:
        patch.setattr("forgemart.sources.landing.MAX_COMPRESSED_BYTES_PER_TASK", 1_000)
        load.load_window(warehouse, landing, DAY, DAY)
    assert read_manifest_statuses(warehouse) == [
        (hourly_filename(0), "failed", None),
        (hourly_filename(1), "completed", 40),
    ]

    assert load.reload_window(warehouse, landing, DAY, DAY).added.isEmpty()
    stored_rows = rows_of(warehouse.read(RAW_EVENTS), "actor_login", "source_file")
    assert stored_rows == sorted((f"user{i}", hourly_filename(1)) for i in range(20))
    assert values_of(warehouse.read(REJECTED_LINES), "line_id") == [41]


def test_rerun_recovers_files_left_in_progress(spark, warehouse, day_of_files):
    load.ingest_files(warehouse, day_of_files, load.list_window_files(spark, DAY, DAY))
    assert set(values_of(warehouse.read(MANIFEST), "status")) == {"in_progress"}
    assert load.load_window(warehouse, day_of_files, DAY, DAY).added.isEmpty()
    assert_day_is_loaded(warehouse)


def test_concurrent_loads_do_not_create_duplicates(spark, warehouse, day_of_files):
    map_concurrently(
        spark, lambda _: load.load_window(warehouse, day_of_files, DAY, DAY), range(3)
    )
    assert_day_is_loaded(warehouse)


def test_refetched_files_are_retried_unless_completed(warehouse, day_of_files):
    first_report = load.load_window(warehouse, day_of_files, DAY, DAY)
    (day_of_files / hourly_filename(3)).write_bytes(
        gzipped(make_event_line("too late", "2"), make_event_line("repaired", "9"))
    )
    (day_of_files / hourly_filename(4)).write_bytes(
        gzipped(make_event_line("ignored", "8"))
    )
    second_report = load.load_window(warehouse, day_of_files, DAY, DAY)

    retries = rows_of(second_report.retries_of(first_report, warehouse.snapshot()))
    assert len(retries) == 21
    assert (hourly_filename(3), "failed", "loaded", "completed", 2, False, 1) in retries
    assert (hourly_filename(0), "missing", "missing", None, None, False, 0) in retries
    assert values_of(warehouse.read(RAW_EVENTS), "actor_login") == [
        "first",
        "later",
        "repaired",
    ]


def test_forced_reload_inserts_only_new_events(warehouse, day_of_files):
    load.load_window(warehouse, day_of_files, DAY, date(2024, 1, 9))
    (day_of_files / hourly_filename(4)).write_bytes(
        gzipped(make_event_line("changed", "1"), make_event_line("new", "8"))
    )
    load.reload_window(warehouse, day_of_files, DAY, DAY)
    logins = values_of(warehouse.read(RAW_EVENTS), "actor_login")
    assert logins == ["first", "later", "new", "outside"]
    assert read_manifest_statuses(warehouse)[-2:] == [
        (hourly_filename(4), "completed", 2),
        ("2024-01-09-0.json.gz", "completed", 1),
    ]


def test_load_files_deduplicates_in_list_order(warehouse, day_of_files):
    load.load_files(
        warehouse,
        day_of_files,
        [hourly_filename(10), hourly_filename(2), hourly_filename(10)],
    )
    assert values_of(warehouse.read(RAW_EVENTS), "actor_login") == ["later", "third"]


def test_reversed_window_only_creates_tables(warehouse, day_of_files):
    assert load.load_window(warehouse, day_of_files, DAY, date(2024, 1, 1)).files == []
    assert warehouse.snapshot().has(RAW_EVENTS) and warehouse.snapshot().has(MANIFEST)


def test_append_events_is_idempotent_across_split_batches(spark, warehouse):
    rows = [
        event("1", type=None),
        event("1", login=None),
        event(None),
        event("1"),
        event("01"),
    ]
    raw.append_events(warehouse, staged_events(spark, rows[:2]))
    raw.append_events(warehouse, staged_events(spark, rows[2:], first_seq=3))
    assert raw.append_events(warehouse, staged_events(spark, rows)).isEmpty()
    assert rows_of(warehouse.read(RAW_EVENTS)) == [rows[4], rows[1]]


def test_month_filter_prunes_partitions(spark, warehouse):
    rows = [
        event("1", at="2023-12-31 23:59"),
        event("2", at="2024-01-01"),
        event("3", at=None),
    ]
    raw.append_events(warehouse, staged_events(spark, rows))
    raw.write_monthly_partitions(warehouse)
    raw.write_monthly_partitions(warehouse)
    partitioned_df = warehouse.read(RAW_EVENTS_BY_MONTH)
    assert values_of(partitioned_df, "event_month") == ["2023-12", "2024-01", "unknown"]
    january_df = partitioned_df.filter("event_month = '2024-01'")
    assert "PartitionFilters: [isnotnull(event_month" in physical_plan(january_df)
    assert rows_of(january_df.drop("event_month")) == [rows[1]]


@pytest.mark.parametrize("their_id", ["other", "2"])
def test_conflict_retry_deduplicates_only_against_concurrent_commit(
    spark, warehouse, their_id
):
    inserter = raw.EventInserter(
        staged_events(spark, [event("1"), event("2")]), "stage_seq"
    )
    files_per_attempt = []

    def insert_with_conflict(transaction):
        files_per_attempt.append(inserter(transaction).inputFiles())
        if len(files_per_attempt) == 1:
            raw.append_events(
                warehouse, staged_events(spark, [event(their_id, login="winner")])
            )

    warehouse.update(insert_with_conflict)
    stored_rows = rows_of(warehouse.read(RAW_EVENTS), "id", "actor_login")
    assert stored_rows == sorted({"1": "ada", "2": "ada", their_id: "winner"}.items())
    assert (files_per_attempt[0] == files_per_attempt[1]) == (their_id == "other")
