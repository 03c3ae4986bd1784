"""Evaluate a batch of report requests in a single pass over the facts.

Each function returns the same results as calling its counterpart in ``reports`` once per request.
Requests with identical arguments are computed once. Ranges and thresholds are bucketed into
equi-join keys to avoid comparing every fact with every request. Facts outside the overall
requested time range are not scanned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    unix_date,
)

from forgemart.functions.clock import (
    day_of,
    ceil_epoch_hour,
    from_epoch_hour,
    to_epoch_hour,
)
from forgemart.operators import reports
from forgemart.operators.facts import Facts
from forgemart.operators.relational import top_per_group
from forgemart.operators.star import REPOS

HOURS_PER_BLOCK = 256
MAX_COUNT_BITS = 63


def answer_top_repos(facts: Facts, requests: DataFrame) -> DataFrame:
    """Rank repositories for each request (``call_id``, ``range_start``, ``range_end``, ``top_n``)."""
    top_n = coalesce("top_n", lit(reports.DEFAULT_TOP_N))
    calls = requests.select(
        "call_id",
        ceil_epoch_hour(col("range_start")).alias("first_hour"),
        to_epoch_hour("range_end").alias("last_hour"),
        greatest(top_n, lit(1)).alias("n"),
    ).filter(col("first_hour") <= col("last_hour"))

    range_cols = ["first_hour", "last_hour"]
    blocks = explode(sequence(*(_hour_block(bound) for bound in range_cols)))
    ranges = calls.select(*range_cols).distinct().withColumn("block", blocks)
    counts = (
        _filter_to_call_range(facts, calls, *map(col, range_cols))
        .rows()
        .withColumn("block", _hour_block("time_id"))
        .join(ranges, "block")
        .filter(col("time_id").between(col("first_hour"), col("last_hour")))
        .groupBy(*range_cols, REPOS.key)
        .agg(F.count("*").alias("event_count"))
    )
    named_counts = facts.with_names(counts, REPOS)
    return (
        top_per_group(
            named_counts, range_cols, reports.repo_activity_order(), reports.MAX_ROWS
        )
        .join(calls, range_cols)
        .filter(col("place") <= col("n"))
        .select("call_id", "place", "repo_name", "event_count")
    )


def answer_merge_rates(facts: Facts, requests: DataFrame) -> DataFrame:
    """Return the top merge rates for each request (``call_id``, ``min_closed_prs``)."""
    min_closed = coalesce("min_closed_prs", lit(reports.DEFAULT_MIN_CLOSED))
    calls = requests.select("call_id", greatest(min_closed, lit(-1)).alias("minimum"))

    bit_lengths = sequence(_bit_length(col("minimum")), lit(MAX_COUNT_BITS))
    thresholds = (
        calls.select("minimum").distinct().withColumn("magnitude", explode(bit_lengths))
    )
    eligible_orgs = (
        reports.merge_rates(reports.close_counts(facts))
        .withColumn("magnitude", _bit_length(col("total_closed")))
        .join(thresholds, "magnitude")
        .filter(col("total_closed") > col("minimum"))
    )
    return (
        top_per_group(
            eligible_orgs, ["minimum"], reports.merge_rate_order(), reports.MAX_ROWS
        )
        .join(calls, "minimum")
        .select("call_id", "org_name", "merge_rate_pct", "total_closed")
    )


def answer_contribution_tiers(facts: Facts, requests: DataFrame) -> DataFrame:
    """Count users per tier for each request (``call_id``, ``on_day``).

    The distinct requested days are safe to broadcast: their number is bounded by the calendar,
    regardless of how many requests there are.
    """
    calls = requests.select("call_id", col("on_day").alias("day"))
    day_start_hour = unix_date("day").cast("bigint") * 24
    requested_facts = (
        _filter_to_call_range(facts, calls, day_start_hour, day_start_hour + 23)
        .rows()
        .withColumn("day", day_of(from_epoch_hour(col("time_id"))))
        .join(broadcast(calls.select("day").distinct()), "day", "left_semi")
    )
    tiers = reports.tier_counts(requested_facts, "day")
    return tiers.join(calls, "day").select("call_id", "tier", "user_count")


def _filter_to_call_range(
    facts: Facts, calls: DataFrame, first_hour: Column, last_hour: Column
) -> Facts:
    """Filter facts to the overall requested time range.

    The bounds are collected first because only literals are pushed down to the Parquet scan.
    """
    bounds = from_epoch_hour(F.min(first_hour)), from_epoch_hour(F.max(last_hour))
    start, end = calls.agg(*bounds).first()
    return facts.between(start or datetime.max, end or datetime.min)


def _hour_block(hour_col: str) -> Column:
    return floor(col(hour_col) / HOURS_PER_BLOCK)


def _bit_length(count: Column) -> Column:
    """Return the bit length of ``count``, which is monotonically non-decreasing in ``count``."""
    return length(F.bin(greatest(count, lit(0))))
