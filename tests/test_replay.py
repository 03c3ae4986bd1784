"""Replaying repaired lines. The broken lines are made up for the tests."""

import json
from collections import defaultdict

from forgemart.jobs import raw, replay
from forgemart.plans import ingest
from forgemart.schemas import EVENT_LINES, RAW_EVENTS
from forgemart.sources.tables import inline_table
from tests import brute_force
from tests.helpers import event_line, read_records, rows_of


def test_earliest_valid_delivery_resolves_rejection(spark, warehouse):
    lines = [
        (1, "a", event_line(id="old")),
        *((n, "a", "{") for n in range(2, 7)),
        (2, "b", "{"),
    ]
    raw.append_lines(warehouse, inline_table(spark, lines, EVENT_LINES.columns))
    delivery_rows = [
        (10, 1, "a", event_line(id="for a sound line")),
        (11, 2, "a", "still bad"),
        (13, 2, "a", event_line(id="new", actor={"login": "first"})),
        (13, 2, "a", event_line(id="new", actor={"login": "first"})),
        (14, 2, "a", event_line(id="too late")),
        (15, 3, "a", event_line(id="new", actor={"login": "second"})),
        (16, 4, "a", event_line(id="old", actor={"login": "other"})),
        (17, 5, "a", " "),
        (18, None, "a", event_line(id="for no line")),
    ]
    deliveries_df = inline_table(
        spark, delivery_rows, f"delivery_id bigint, {EVENT_LINES.columns}"
    )
    replay.replay_repairs(warehouse, deliveries_df)
    snapshot_after_replay = warehouse.snapshot()
    report_df = replay.build_rejection_report(snapshot_after_replay, deliveries_df)
    columns = "source_file", "line_id", "delivery_count", "outcome", "actor_login"
    assert rows_of(report_df, *columns) == [
        ("a", 2, 3, "stored", "first"),
        ("a", 3, 1, "duplicate", "first"),
        ("a", 4, 1, "duplicate", "ada"),
        ("a", 5, 1, "open", None),
        ("a", 6, 0, "open", None),
        ("b", 2, 0, "open", None),
    ]
    assert rows_of(snapshot_after_replay.read(RAW_EVENTS), "id", "source_file") == [
        ("new", "a"),
        ("old", "a"),
    ]
    replay.replay_repairs(warehouse, deliveries_df)
    assert warehouse.snapshot().version == snapshot_after_replay.version


def test_sample_repairs_match_python_reference(spark, data_dir):
    stored_ids = {record["id"] for record in read_records(data_dir, "raw_events")}
    outcomes = {}
    payloads = {}
    delivery_ids = defaultdict(set)
    for record in read_records(data_dir, "event_lines"):
        reason, event = brute_force.classify(record["line_text"])
        if event:
            stored_ids.add(event["id"])
        elif reason != "blank":
            outcomes[record["line_id"]] = ("open", None)
    for record in sorted(
        read_records(data_dir, "repaired_lines"), key=lambda r: r["delivery_id"]
    ):
        line_id, (_, event) = record["line_id"], brute_force.classify(
            record["line_text"]
        )
        delivery_ids[line_id].add(record["delivery_id"])
        if event and outcomes.get(line_id) == ("open", None):
            outcomes[line_id] = (
                "duplicate" if event["id"] in stored_ids else "stored",
                event["id"],
            )
            payloads[line_id] = event["payload"]
            stored_ids.add(event["id"])

    rows = ingest.replay_rejected_lines(spark, data_dir).collect()
    assert sorted(
        (r.line_id, r.delivery_count, r.outcome, r.id, r.raw_total) for r in rows
    ) == [
        (line_id, len(delivery_ids[line_id]), *outcomes[line_id], len(stored_ids))
        for line_id in sorted(outcomes)
    ]
    assert all(
        json.loads(r.payload) == payloads[r.line_id]
        for r in rows
        if r.outcome == "stored"
    )
    assert {row.outcome for row in rows} == {"open", "stored", "duplicate"}
