"""Approximate aggregates from mergeable sketches. Tasks shuffle fixed-size summaries, not rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    percentile_approx,
    xxhash64,
)

from forgemart.functions.clock import day_of, month_label
from forgemart.functions.names import extract_org
from forgemart.operators.events import complete_events
from forgemart.schemas import Table

# 2**14 HyperLogLog registers: a standard error of 0.8%, and at most 16 KB per sketch.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 10_000

ORG_DAILY_USERS = Table("org_daily_users", "org_name string, day date, users binary")


def daily_distincts(events: DataFrame) -> DataFrame:
    """Count events exactly and estimate distinct users and repositories per day and event type."""
    return (
        complete_events(events)
        .groupBy(day_of("created_at").alias("day"), "event_type")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(_hll_sketch_agg("actor_login")).alias("approx_users"),
            hll_sketch_estimate(_hll_sketch_agg("repo_name")).alias("approx_repos"),
        )
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build the ``ORG_DAILY_USERS`` rows: one HLL sketch of users per organisation and day."""
    return (
        complete_events(events)
        .groupBy(
            extract_org("repo_name").alias("org_name"),
            day_of("created_at").alias("day"),
        )
        .agg(_hll_sketch_agg("actor_login").alias("users"))
    )


def estimate_org_reach(daily_sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Count active days and estimate distinct users per organisation from any daily sketches."""
    return daily_sketches.groupBy("org_name", *group_cols).agg(
        count("*").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_org_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Run ``estimate_org_reach`` per ``period``: each calendar month, plus ``all`` for all time."""
    periods = explode(array(month_label("day"), lit("all")))
    return estimate_org_reach(daily_sketches.withColumn("period", periods), "period")


def heavy_repos(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every repository above ``share`` of all facts, and none below half that.

    A frequent-items sketch with *m* counters has an error of at most 3.5/*m* of the total. It is
    sized to keep the error below ``share / 4``, and the filter threshold is ``0.75 * share``.
    """
    num_counters = math.ceil(3.5 / (share / 4))
    top_k = math.ceil(2 / share)
    sketch = call_function(
        "approx_top_k", col("repo_name"), lit(top_k), lit(num_counters)
    )
    return (
        complete_events(events)
        .agg(sketch.alias("top"), count("*").alias("total_count"))
        .select(inline("top").alias("repo_name", "approx_count"), "total_count")
        .filter(col("approx_count") >= col("total_count") * share * 0.75)
    )


def payload_size_quantiles(events: DataFrame) -> DataFrame:
    """Compute exact payload byte totals and approximate p50, p90 and p99 sizes per event type."""
    payload_bytes = octet_length("payload").cast("bigint")
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        payload_bytes, [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    return (
        events.filter(col("payload").isNotNull())
        .groupBy("event_type")
        .agg(
            count("*").alias("event_count"),
            F.sum(payload_bytes).alias("total_bytes"),
            F.max(payload_bytes).alias("max_bytes"),
            *(
                quantiles[index].alias(f"p{p}_bytes")
                for index, p in enumerate(percents)
            ),
        )
    )


def _hll_sketch_agg(col_name: str) -> Column:
    """Build an HLL sketch of a column, hashing values first because HLL ignores empty strings."""
    return hll_sketch_agg(xxhash64(col_name), HLL_PRECISION)
