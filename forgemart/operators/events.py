"""Filtering and deduplication of raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, lit

from forgemart.functions.names import is_marked_bot
from forgemart.operators.joins import KeySet, build_key_range_filter
from forgemart.operators.relational import first_per_group, union_all
from forgemart.schemas import RAW_EVENTS
from forgemart.session import run_concurrently
from forgemart.sources.scratch import materialize

PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
REVIEW = "PullRequestReviewEvent"
ISSUE = "IssuesEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"


def complete_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events with a non-null login, repository and timestamp, optionally filtered by type.

    These are exactly the events that become facts; analyses exclude all others.
    """
    complete = events.filter(
        col("actor_login").isNotNull()
        & col("repo_name").isNotNull()
        & col("created_at").isNotNull()
    )
    return (
        complete.filter(col("event_type").isin(*event_types))
        if event_types
        else complete
    )


def contributions(events: DataFrame) -> DataFrame:
    """Return complete push and pull request events from accounts not marked as bots."""
    return complete_events(events, PUSH, PULL_REQUEST).filter(
        ~is_marked_bot("actor_login")
    )


def select_new_events(batch: DataFrame, stored: DataFrame, order_col: str) -> DataFrame:
    """Return the first row, by ``order_col``, for each id in ``batch`` that is not in ``stored``.

    Rows with a null id or event type are dropped before deduplication. Ids are checked against the
    full history, reading only the id column and only row groups near the batch's id range.
    ``batch`` is scanned more than once, so pass a materialized DataFrame.

    A typical batch is shuffled in full, and the history is not shuffled. For a large backfill, a
    Bloom filter drops nearly all history before the shuffle. Duplicate ids are identified first,
    and only their rows are shuffled with payloads.
    """
    valid_events = batch.filter(col("id").isNotNull() & col("event_type").isNotNull())
    batch_ids = valid_events.select("id")
    batch_keys, in_range = run_concurrently(
        batch.sparkSession,
        lambda: KeySet(batch_ids),
        lambda: build_key_range_filter(batch_ids),
    )
    stored_ids = batch_keys.narrow(stored.select("id").filter(in_range))
    if batch_keys.fits_broadcast:
        return _deduplicate_new_events(valid_events, stored_ids, order_col)

    duplicate_ids = materialize(
        find_duplicate_ids(valid_events.select("id").unionByName(stored_ids)).select(
            "id"
        )
    )
    duplicate_keys = KeySet(duplicate_ids)
    if not duplicate_keys.fits_broadcast:
        return _deduplicate_new_events(valid_events, stored_ids, order_col)
    unique_events = valid_events.join(broadcast(duplicate_ids), "id", "left_anti")
    deduplicated = _deduplicate_new_events(
        duplicate_keys.narrow(valid_events),
        duplicate_keys.narrow(stored_ids),
        order_col,
    )
    return unique_events.select(*RAW_EVENTS.column_names).unionByName(deduplicated)


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return the non-null ids that occur more than once, with their row count as ``copies``."""
    counts = events.groupBy("id").agg(count("*").alias("copies"))
    return counts.filter(col("id").isNotNull() & (col("copies") > 1))


def count_duplicate_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Count the distinct ``versions`` of each duplicate id across ``stored`` and ``batch``.

    One version indicates a harmless redelivery; more indicate conflicting records. Duplicates are
    identified from the id column alone, so only their payloads are shuffled.
    """
    content_cols = ["event_type", "actor_login", "repo_name", "created_at", "payload"]
    all_events = union_all(
        df.select("id", *content_cols, lit(is_stored).alias("is_stored"))
        for df, is_stored in ((stored, True), (batch, False))
    )
    duplicate_keys = KeySet(materialize(find_duplicate_ids(all_events).select("id")))
    return (
        duplicate_keys.narrow(all_events)
        .groupBy("id", *content_cols)
        .agg(count("*").alias("copies"), bool_or("is_stored").alias("is_stored"))
        .groupBy("id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            bool_or("is_stored").alias("is_stored"),
        )
        .filter(col("copies") > 1)
    )


def _deduplicate_new_events(
    events: DataFrame, stored_ids: DataFrame, order_col: str
) -> DataFrame:
    deduplicated = first_per_group(events, ["id"], [order_col])
    return deduplicated.join(stored_ids, "id", "left_anti").select(
        *RAW_EVENTS.column_names
    )
