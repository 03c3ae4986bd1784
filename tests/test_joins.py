"""Test key lookups above and below the broadcast threshold, and joins on skewed keys."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from forgemart.operators import joins
from forgemart.operators.events import select_new_events
from forgemart.sources.scratch import materialize
from forgemart.sources.tables import inline_table
from tests.helpers import (
    LARGE_TABLE_SETTINGS,
    event,
    physical_plan,
    raw_events,
    rows_of,
    settings,
    staged_events,
    values_of,
)


@pytest.mark.parametrize(("limit", "by_filter"), [(1_000, False), (10, True)])
def test_keys_are_broadcast_only_below_the_limit(spark, monkeypatch, limit, by_filter):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    key_set = joins.KeySet(inline_table(spark, [(3,), (3,), (None,), (7,)], "id int"))
    with settings(spark, LARGE_TABLE_SETTINGS):
        filtered_df = key_set.narrow(spark.range(100))
        assert ("bit_or" in physical_plan(filtered_df)) == by_filter
        assert "hashpartitioning(id" not in physical_plan(filtered_df)
        assert values_of(filtered_df, "id") == [3, 7]


def test_prefilters_history_when_batch_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    history_df, batch_df = (
        spark.range(0, 500_000, step).selectExpr("string(id) id") for step in (1, 500)
    )
    candidate_ids = set(values_of(joins.KeySet(batch_df).narrow(history_df), "id"))
    assert (
        set(values_of(batch_df, "id")) <= candidate_ids and len(candidate_ids) < 5_000
    )


def test_key_range_filter_avoids_full_scan_with_outlier_ids(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_RANGES", 3)
    spark.range(50_000, 300_000).selectExpr("string(id) id").write.parquet(
        str(tmp_path / "ids")
    )
    ids = ["50007", "123456", *map(str, range(299_000, 300_000, 7))]
    range_filter = joins.build_key_range_filter(
        inline_table(spark, [(key,) for key in ids], "id string")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered_df = spark.read.parquet(str(tmp_path / "ids")).filter(range_filter)
        assert "PushedFilters: [Or(" in physical_plan(filtered_df)
    assert set(ids) <= set(values_of(filtered_df, "id")) and filtered_df.count() < 1_100


@pytest.mark.parametrize("keys", [[], [(None,)]])
def test_empty_or_null_keys_match_no_rows(spark, keys):
    assert (
        joins.KeySet(inline_table(spark, keys, "id bigint"))
        .narrow(spark.range(9))
        .isEmpty()
    )


@pytest.mark.parametrize(
    "limit", [1_000_000, 1_000, 0], ids=["all fit", "repeats fit", "none fit"]
)
def test_deduplication_keeps_first_valid_record_at_any_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    new_events = [event(f"{i:02d}") for i in range(50)]
    late_duplicates = [event("07", type="Late")] * 30
    batch = [
        event("07", type=None),
        event("stored"),
        *new_events,
        event(None),
        *late_duplicates,
    ]
    existing_df = raw_events(spark, [event("stored"), event("other")])
    assert (
        rows_of(
            select_new_events(staged_events(spark, batch), existing_df, "stage_seq")
        )
        == new_events
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 20)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    skewed_key = when(col("id") >= 200, 0).otherwise(nullif(col("id") % 7, lit(6)))
    left_df = spark.range(2_000).withColumn("key", skewed_key)
    right_df = inline_table(
        spark, [(n % 5, n) for n in range(7)], "key bigint, value bigint"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = joins.salted_join(left_df, right_df, ["key"], spread="id")
        assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key"))
        rows_per_partition = values_of(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(rows_per_partition) < sum(rows_per_partition) / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_does_not_broadcast_highly_compressible_inputs(spark, how):
    left_df = materialize(spark.range(3_000).selectExpr("id", "id % 1500 AS key"))
    right_df = materialize(
        spark.range(1_000).selectExpr("id AS key", "repeat('x', 500) AS value")
    )
    joined_df = joins.salted_join(left_df, right_df, ["key"], "id", how)
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key", how))
    join_strategies = re.findall(
        r"(\w+Join)\S* \[key#\w+, _shard#", physical_plan(joined_df)
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_grid_join_distributes_hot_key_pairs_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_GRID_SIDE", 20)
    skewed_df = spark.range(310).withColumn("key", col("id") < 300)
    pairs_df = joins.adaptive_grid_join(
        skewed_df, skewed_df, ["key"], "id", col("left.id") < col("right.id")
    )
    actual = rows_of(pairs_df, "left.id", "right.id", spark_partition_id())
    expected = [*combinations(range(300), 2), *combinations(range(300, 310), 2)]
    assert [pair[:2] for pair in actual] == expected
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 4
    )
