"""Match pull request open events to close events, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from forgemart.analytics.pull_requests import filter_pull_request_events
from forgemart.functions.clock import day_of, seconds_between, week_start
from forgemart.operators.joins import KeySet, adaptive_grid_join
from forgemart.schemas import Table
from forgemart.sources.warehouse import Transaction, Warehouse
from forgemart.streaming.runner import exactly_once, start_stream

PR_OPENS_AND_CLOSES = Table(
    "pr_opens_and_closes",
    "id string, repo_name string, pr_number bigint, action string, created_at timestamp_ntz, "
    "merged boolean, week date",
    partition_by="week",
)
PR_CLOSE_MATCHES = Table(
    "pr_close_matches",
    "opened_id string, closed_id string, repo_name string, pr_number bigint, "
    "seconds_open bigint, merged boolean",
)

MAX_DAYS_OPEN = 7

_PR_JOIN_KEYS = ["repo_name", "pr_number"]


def keep_close_matches(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write every pair of open and close events for a pull request at most 7 days apart.

    A pair is written by the micro-batch that completes it. Each micro-batch looks up stored events
    only for its own pull requests, in the same and adjacent weeks.
    """

    def match_batch(txn: Transaction, batch_df: DataFrame) -> None:
        history_df = txn.read(PR_OPENS_AND_CLOSES)
        new_df = txn.append(PR_OPENS_AND_CLOSES, batch_df)
        existing_df = KeySet(
            _explode_week_offsets(new_df, -1, 0, 1).select("week", *_PR_JOIN_KEYS)
        ).narrow(history_df)
        matches_df = _join_opens_to_closes(
            new_df, new_df.unionByName(existing_df)
        ).unionByName(_join_opens_to_closes(existing_df, new_df))
        txn.append(PR_CLOSE_MATCHES, matches_df)

    stream_df = (
        filter_pull_request_events(events, "opened", "closed")
        .withColumn("week", week_start("created_at"))
        .select(*PR_OPENS_AND_CLOSES.column_names)
    )
    name = PR_CLOSE_MATCHES.name
    return start_stream(
        warehouse, name, stream_df, exactly_once(warehouse, name, match_batch), every
    )


def _join_opens_to_closes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join opens in ``left_df`` to closes in ``right_df`` up to seven days later.

    The join key includes the day, and skewed keys are split.
    """
    event_day = day_of("created_at")
    candidate_days = explode(sequence(event_day, date_add(event_day, MAX_DAYS_OPEN)))
    opens_df = left_df.filter(col("action") == "opened").withColumn(
        "day", candidate_days
    )
    closes_df = right_df.filter(col("action") == "closed").withColumn("day", event_day)
    opened_at = col("left.created_at")
    closed_at = col("right.created_at")
    in_window = closed_at.between(
        opened_at, opened_at + expr(f"INTERVAL {MAX_DAYS_OPEN} DAYS")
    )
    return adaptive_grid_join(
        opens_df, closes_df, ["day", *_PR_JOIN_KEYS], "id", in_window
    ).select(
        col("left.id").alias("opened_id"),
        col("right.id").alias("closed_id"),
        "right.repo_name",
        "right.pr_number",
        seconds_between(opened_at, closed_at).alias("seconds_open"),
        "right.merged",
    )


def _explode_week_offsets(df: DataFrame, *offsets: int) -> DataFrame:
    """Emit one copy of each row per offset, with ``week`` shifted by that many weeks."""
    weeks = array(*(date_add("week", 7 * offset) for offset in offsets))
    return df.withColumn("week", explode(weeks))
