"""Tests for small-file compaction and vacuum with concurrent readers and writers."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from forgemart.jobs import upkeep
from forgemart.schemas import Table
from forgemart.sources.warehouse import Transaction, Warehouse, WriteConflict
from tests.helpers import rows_of, values_of

NUMBERS = Table("numbers", "id bigint")
NOTES = Table("notes", "id bigint, text string, remark string")
BY_PARITY = Table("by_parity", "id bigint, odd bigint", partition_by="odd")
ZERO_RETENTION = timedelta(0)


def add(warehouse, start, end, files=1):
    df = warehouse.spark.range(start, end, 1, files)
    warehouse.update(lambda txn: txn.append(NUMBERS, df))


def list_data_files(warehouse):
    return upkeep.data_files(warehouse.snapshot(), NUMBERS)


def take(warehouse):
    unread_df = warehouse.update(lambda txn: txn.take_unread(NUMBERS, "reader"))
    return [] if unread_df is None else values_of(unread_df, "id")


def test_compaction_merges_small_files_and_skips_large_files(spark, warehouse):
    skewed_df = spark.range(0, 5_000, 1, 1).union(spark.range(5_000, 5_004, 1, 2))
    warehouse.update(lambda txn: txn.append(NUMBERS, skewed_df))
    add(warehouse, 5_004, 5_010, files=3)
    before = warehouse.snapshot()
    large_file = max(list_data_files(warehouse), key=list_data_files(warehouse).get)

    compaction = upkeep.Compaction(warehouse, NUMBERS, target_bytes=10_000)
    add(warehouse, 5_010, 5_011)
    assert len(list_data_files(warehouse)) == 7
    compaction.publish()
    assert len(list_data_files(warehouse)) == 3 and large_file in list_data_files(
        warehouse
    )
    assert values_of(before.read(NUMBERS), "id") == list(range(5_010))

    upkeep.compact(warehouse, NUMBERS, 10_000)
    version = warehouse.snapshot().version
    upkeep.compact(warehouse, NUMBERS, 10_000)
    upkeep.vacuum(warehouse, ZERO_RETENTION)
    assert warehouse.snapshot().version == version
    assert values_of(warehouse.read(NUMBERS), "id") == list(range(5_011))


@pytest.mark.parametrize("files", [1, 3])
def test_compaction_limits_sort_size_per_task(spark, warehouse, monkeypatch, files):
    text_expr = "repeat(string(id), 200) AS text"
    notes = spark.range(1_000, 7_000).selectExpr(
        "id", text_expr, "string(null) AS remark"
    )
    warehouse.update(lambda txn: txn.append(NOTES, notes.repartition(12)))
    stored_bytes = sum(upkeep.data_files(warehouse.snapshot(), NOTES).values())
    original_sort = type(notes).sortWithinPartitions
    rows_per_task = []

    def sort_spy(df, *keys):
        rows_per_task.extend(
            values_of(df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_sort(df, *keys)

    monkeypatch.setattr(type(notes), "sortWithinPartitions", sort_spy)
    monkeypatch.setattr(upkeep, "SORT_BYTES_PER_TASK", 500_000, raising=False)
    upkeep.compact(warehouse, NOTES, stored_bytes // files + 1)
    assert sum(rows_per_task) == 6_000 and max(rows_per_task) < 1_000

    paths = upkeep.data_files(warehouse.snapshot(), NOTES)
    compacted = [
        pq.read_table(warehouse.locate("notes", path), partitioning=None)
        for path in paths
    ]
    ids = sorted(file["id"].to_pylist() for file in compacted)
    assert len(ids) == files and [id for file in ids for id in file] == list(
        range(1_000, 7_000)
    )
    assert rows_of(warehouse.read(NOTES)) == rows_of(notes)


def test_incremental_reader_consumes_rows_exactly_once_across_compaction(warehouse):
    add(warehouse, 0, 4, files=2)
    assert take(warehouse) == [0, 1, 2, 3]
    add(warehouse, 4, 8, files=2)
    upkeep.compact(warehouse, NUMBERS)
    assert len(list_data_files(warehouse)) == 2
    assert [take(warehouse), take(warehouse)] == [[4, 5, 6, 7], []]


@pytest.mark.parametrize("reader_is_first", [True, False])
def test_concurrent_compaction_causes_no_duplicate_reads(warehouse, reader_is_first):
    add(warehouse, 0, 1)
    reader_txn = Transaction(warehouse.snapshot())
    reader_txn.take_unread(NUMBERS, "reader")
    add(warehouse, 1, 2)
    compaction = upkeep.Compaction(warehouse, NUMBERS)
    if reader_is_first:
        reader_txn.publish()
    compaction.publish()
    if not reader_is_first:
        with pytest.raises(WriteConflict):
            reader_txn.publish()
    assert take(warehouse) == ([1] if reader_is_first else [0, 1])


def test_vacuum_deletes_only_replaced_and_aborted_writes_from_current_run(
    spark, warehouse
):
    def overwrite_partitions(target, *id_range):
        df = spark.range(*id_range, numPartitions=1).selectExpr("id", "id % 2 AS odd")
        target.update(lambda txn: txn.replace_partitions(BY_PARITY, df))

    def write_then_fail(txn):
        txn.append(NUMBERS, spark.range(0, 1, 1, 1))
        raise OSError("a stop made up for the test")

    overwrite_partitions(Warehouse(spark, warehouse.root), 0, 1)
    overwrite_partitions(warehouse, 2, 4)
    old_snapshot = warehouse.snapshot()
    overwrite_partitions(warehouse, 5, 6)
    with pytest.raises(OSError):
        warehouse.update(write_then_fail)
    pending_txn = Transaction(warehouse.snapshot())
    pending_txn.append(NUMBERS, spark.range(7, 8, 1, 1))

    assert upkeep.vacuum(warehouse) == {"numbers": 1}
    assert values_of(old_snapshot.read(BY_PARITY), "id") == [2, 3]
    assert upkeep.list_unused_files(warehouse) == []
    assert [upkeep.vacuum(warehouse, ZERO_RETENTION) for _ in range(2)] == [
        {"by_parity": 1},
        {},
    ]
    pending_txn.publish()
    report = upkeep.build_storage_report(warehouse, [NUMBERS, BY_PARITY])
    assert rows_of(report) == [("by_parity", 2, 3), ("numbers", 1, 1)]

    (other_run_file,) = upkeep.list_unused_files(warehouse, ZERO_RETENTION)
    assert values_of(spark.read.parquet(other_run_file), "id") == [0]
    with pytest.raises(ValueError, match="not written by this run"):
        warehouse.delete_own("by_parity", Path(other_run_file).parts[-3])
