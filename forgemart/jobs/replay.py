"""Replay quarantined lines that a repaired feed has redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from forgemart.jobs.raw import EventInserter
from forgemart.operators import parsing
from forgemart.operators.joins import KeySet, salted_join
from forgemart.operators.relational import first_per_group
from forgemart.operators.star import with_pull_request_fields
from forgemart.schemas import CLOSED_REJECTIONS, RAW_EVENTS, REJECTED_LINES
from forgemart.sources.scratch import materialize, scratch_scope
from forgemart.sources.warehouse import Transaction, Snapshot, Warehouse

OPEN = "open"
STORED = "stored"
DUPLICATE = "duplicate"

_REJECTION_KEY = ["line_id", "source_file"]


def get_open_rejections(snapshot: Snapshot) -> DataFrame:
    """Return the quarantined lines that have not been repaired yet."""
    closed = snapshot.read(CLOSED_REJECTIONS)
    return snapshot.read(REJECTED_LINES).join(closed, _REJECTION_KEY, "left_anti")


def replay_repairs(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Close each open rejection that has a valid delivery, and insert its event if the id is new.

    A delivery has a ``delivery_id``, the new ``line_text`` and the original ``line_id``, plus
    ``source_file`` if lines are numbered per file. The earliest valid delivery is used.
    Events and closed rejections commit atomically, so a replay is idempotent and safe to interrupt.
    """

    def apply_repairs(txn: Transaction) -> None:
        repairs = materialize(_match_repairs(get_open_rejections(txn), deliveries))
        inserted_ids = EventInserter(repairs, "delivery_id")(txn).select("id")
        first_deliveries = repairs.groupBy("id").agg(
            F.min("delivery_id").alias("delivery_id")
        )
        stored = first_deliveries.join(inserted_ids, "id").withColumn(
            "outcome", lit(STORED)
        )
        closed = repairs.join(stored, ["id", "delivery_id"], "left")
        txn.append(CLOSED_REJECTIONS, closed.fillna({"outcome": DUPLICATE}))

    with scratch_scope():
        warehouse.update(apply_repairs)


def build_rejection_report(snapshot: Snapshot, deliveries: DataFrame) -> DataFrame:
    """Return each rejection with its ``delivery_count``, ``outcome`` and matching stored event."""
    keys = _get_join_keys(deliveries)
    events = snapshot.read(RAW_EVENTS)
    counts = deliveries.groupBy(keys).agg(
        count_distinct("delivery_id").alias("delivery_count")
    )
    closed = snapshot.read(CLOSED_REJECTIONS)
    matched_events = KeySet(closed.select("id")).narrow(events.drop("source_file"))
    closed_with_events = salted_join(closed, matched_events, ["id"], spread="line_id")
    report = (
        snapshot.read(REJECTED_LINES)
        .join(counts, keys, "left")
        .join(closed_with_events, _REJECTION_KEY, "left")
        .fillna({"delivery_count": 0, "outcome": OPEN})
        .select(
            *_REJECTION_KEY,
            "reason",
            "delivery_count",
            "outcome",
            *matched_events.columns,
        )
    )
    raw_total = events.agg(count("*")).scalar().alias("raw_total")
    return with_pull_request_fields(report).select(
        *report.columns, "pr_action", raw_total
    )


def _match_repairs(rejections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match each rejection to its earliest valid delivery, deduplicating before the join."""
    keys = _get_join_keys(deliveries)
    rejected_keys = materialize(rejections.select(*_REJECTION_KEY))
    delivered = deliveries.select("delivery_id", *keys, "line_text")
    candidates = KeySet(rejected_keys.select(keys)).narrow(delivered)
    valid_lines = (
        parsing.classify_lines(candidates)
        .filter(parsing.is_accepted())
        .drop("line_text")
    )
    return first_per_group(valid_lines, keys, ["delivery_id"]).join(rejected_keys, keys)


def _get_join_keys(deliveries: DataFrame) -> list[str]:
    return [name for name in _REJECTION_KEY if name in deliveries.columns]
