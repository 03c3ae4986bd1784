"""Tests for atomic warehouse commits and concurrent writers."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from forgemart.schemas import Table
from forgemart.session import map_concurrently
from forgemart.sources import scratch
from forgemart.sources.tables import inline_table
from forgemart.sources.warehouse import Transaction, Warehouse, WriteConflict
from tests.helpers import values_of

LEFT = Table("left", "n bigint")
RIGHT = Table("right", "n bigint")
BY_DAY = Table("by_day", "n bigint, day date", partition_by="day")


def make_numbers_df(spark, *values):
    return inline_table(spark, [(value,) for value in values], "n bigint")


def days(spark, *values):
    return inline_table(
        spark, [(n, date(2024, 1, day)) for n, day in values], BY_DAY.columns
    )


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(BY_DAY).dtypes == [("n", "bigint"), ("day", "date")]
    assert warehouse.read(BY_DAY).isEmpty()


def test_failed_transaction_leaves_no_visible_writes(spark, warehouse):
    def write_then_fail(txn):
        txn.append(LEFT, make_numbers_df(spark, 1))
        assert values_of(txn.read(LEFT), "n") == [1]
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        warehouse.update(write_then_fail)
    assert warehouse.read(LEFT).isEmpty()


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    warehouse.update(lambda txn: txn.append(LEFT, make_numbers_df(spark, 1)))
    before = warehouse.snapshot()
    warehouse.update(lambda txn: txn.append(LEFT, make_numbers_df(spark, 2)))
    assert values_of(
        warehouse.snapshot().read(LEFT, added_after=before.version), "n"
    ) == [2]
    warehouse.update(lambda txn: txn.replace(LEFT, make_numbers_df(spark, 3)))
    assert values_of(before.read(LEFT), "n") == [1]
    assert values_of(warehouse.read(LEFT), "n") == [3]


def test_empty_append_creates_no_new_version(spark, warehouse):
    warehouse.update(lambda txn: txn.append(LEFT, make_numbers_df(spark, 1)))
    warehouse.update(lambda txn: txn.append(LEFT, make_numbers_df(spark)))
    assert warehouse.snapshot().version == 1


def test_reader_offsets_are_independent_and_advance_only_on_commit(spark, warehouse):
    def consume_unread(reader):
        unread_df = warehouse.update(lambda txn: txn.take_unread(LEFT, reader))
        return None if unread_df is None else values_of(unread_df, "n")

    warehouse.update(lambda txn: txn.append(LEFT, make_numbers_df(spark, 1)))
    assert consume_unread("early") == [1]
    warehouse.update(lambda txn: txn.append(LEFT, make_numbers_df(spark, 2)))
    Transaction(warehouse.snapshot()).take_unread(LEFT, "early")
    assert [
        consume_unread("early"),
        consume_unread("early"),
        consume_unread("late"),
    ] == [[2], None, [1, 2]]


def test_replace_partitions_overwrites_only_written_partitions(spark, warehouse):
    warehouse.update(lambda txn: txn.append(BY_DAY, days(spark, (1, 8), (2, 9))))
    warehouse.update(
        lambda txn: txn.replace_partitions(BY_DAY, days(spark, (3, 9), (4, 10)))
    )
    assert values_of(warehouse.read(BY_DAY), "n") == [1, 3, 4]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    first_txn, same_table_txn, other_table_txn = (
        Transaction(warehouse.snapshot()) for _ in range(3)
    )
    first_txn.append(LEFT, make_numbers_df(spark, 1))
    same_table_txn.append(LEFT, make_numbers_df(spark, 2))
    other_table_txn.append(RIGHT, make_numbers_df(spark, 3))
    first_txn.publish()
    other_table_txn.publish()
    with pytest.raises(WriteConflict):
        same_table_txn.publish()
    assert [values_of(warehouse.read(table), "n") for table in (LEFT, RIGHT)] == [
        [1],
        [3],
    ]


def test_concurrent_updates_are_not_lost(spark, warehouse):
    def increment_counter(txn):
        txn.marks["counter"] = txn.marks.get("counter", 0) + 1

    map_concurrently(spark, lambda _: warehouse.update(increment_counter), range(8))
    assert warehouse.snapshot().marks == {"counter": 8}


def test_warehouse_can_be_moved(spark, warehouse, tmp_path):
    warehouse.update(lambda txn: txn.append(BY_DAY, days(spark, (1, 8))))
    new_root = (tmp_path / "warehouse").rename(tmp_path / "new home")
    assert values_of(Warehouse(spark, str(new_root)).read(BY_DAY), "n") == [1]


def test_staging_uses_shared_scratch_dir_and_cleans_up_on_exit(spark):
    scratch_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    (scratch_dir / "not ours").touch()
    before = set(scratch_dir.iterdir())
    with scratch.staged(make_numbers_df(spark, 1)) as staged_df:
        assert all(str(scratch_dir) in file for file in staged_df.inputFiles())
        assert values_of(staged_df, "n") == [1]
    assert set(scratch_dir.iterdir()) == before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_root(SimpleNamespace(sparkContext=context, conf={}))
