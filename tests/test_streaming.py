"""Tests that streaming results match batch results across micro-batch sizes and restarts."""

import json
import os
import uuid
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forgemart.analytics.pull_requests import filter_pull_request_events
from forgemart.functions.clock import day_of, hour_bucket, from_epoch_hour
from forgemart.jobs import load, raw
from forgemart.operators import joins, reports
from forgemart.operators.events import complete_events
from forgemart.operators.facts import RawFacts, StarFacts
from forgemart.schemas import (
    EVENT_LINES,
    MANIFEST,
    RAW_EVENTS,
    REJECTED_LINES,
    STAGED_EVENTS,
    Table,
)
from forgemart.session import run_concurrently
from forgemart.sources.scratch import materialize, scratch_root
from forgemart.sources.tables import read_table
from forgemart.sources.warehouse import Transaction, Warehouse
from forgemart.streaming import ingest, matching, summaries
from forgemart.streaming.runner import read_parquet_stream, start_stream
from tests.helpers import event, gzipped, event_line, raw_events, rows_of, values_of


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table to a job as three files, failing the second micro-batch after it commits."""

    def run(job, warehouse, table):
        rows = pq.read_table(f"{odd_dir}/{table.name}.parquet").sort_by(
            table.column_names[0]
        )
        source_dir = tmp_path / "feed"
        batch_size = len(rows) // 3 + 1
        source_dir.mkdir()

        def write_and_run_batch(index):
            pq.write_table(
                rows.slice(index * batch_size, batch_size),
                source_dir / f"{index}.parquet",
            )
            job(
                warehouse,
                read_parquet_stream(spark, source_dir, table, files_per_batch=1),
            ).awaitTermination()

        def publish_then_fail(txn, publish=Transaction.publish):
            publish(txn)
            if warehouse.snapshot().version > txn.version:
                raise OSError("a stop made up for the test")

        write_and_run_batch(0)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Transaction, "publish", publish_then_fail)
            write_and_run_batch(1)
        write_and_run_batch(2)

    return run


@pytest.fixture(
    params=[joins.BROADCAST_LIMIT_BYTES, 0], ids=["small batches", "large batches"]
)
def any_batch_size(request, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", request.param)
    if not request.param:
        monkeypatch.setattr(joins, "ROWS_PER_GRID_SIDE", 1)


@pytest.fixture
def events(spark, odd_dir):
    return read_table(spark, odd_dir, RAW_EVENTS)


@pytest.fixture
def loaded(spark, odd_dir):
    return Warehouse.trial(spark, odd_dir, RAW_EVENTS)


@pytest.fixture(scope="module")
def merged_in_one_batch(spark, odd_dir):
    warehouse = Warehouse.trial(spark, odd_dir, RAW_EVENTS)
    raw.append_events(warehouse, read_table(spark, odd_dir, STAGED_EVENTS))
    return RawFacts(warehouse.read(RAW_EVENTS))


def test_lines_are_ingested_exactly_once(spark, odd_dir, replay, warehouse):
    replay(ingest.store_line_stream, warehouse, EVENT_LINES)
    batch_warehouse = Warehouse.trial(spark)
    raw.append_lines(batch_warehouse, read_table(spark, odd_dir, EVENT_LINES))
    for table in (RAW_EVENTS, REJECTED_LINES):
        assert (
            rows_of(warehouse.read(table)) == rows_of(batch_warehouse.read(table)) != []
        )


def test_streaming_star_refresh_matches_batch(replay, loaded, merged_in_one_batch):
    replay(ingest.keep_star_current, loaded, STAGED_EVENTS)
    published = StarFacts.published(loaded.snapshot())
    assert rows_of(published.labelled()) == rows_of(merged_in_one_batch.labelled())


def test_merge_rates_count_each_event_once(replay, loaded, merged_in_one_batch):
    replay(summaries.keep_merge_rates, loaded, STAGED_EVENTS)
    expected = rows_of(reports.pr_merge_rate_by_org(merged_in_one_batch))
    assert rows_of(loaded.read(summaries.ORG_MERGE_RATES)) == expected != []


def test_hourly_counts_include_late_events(replay, warehouse, events):
    replay(summaries.keep_hourly_counts, warehouse, RAW_EVENTS)
    hourly_groups = complete_events(events).groupBy(
        "repo_name", hour_bucket("created_at")
    )
    expected = rows_of(hourly_groups.agg(count("*"), F.max("created_at")))
    assert (
        rows_of(warehouse.read(summaries.REPO_HOURLY_COUNTS).drop("part")) == expected
    )


@pytest.mark.usefixtures("any_batch_size")
def test_daily_tiers_count_users_only_in_current_tier(replay, warehouse, events):
    replay(summaries.keep_daily_tiers, warehouse, RAW_EVENTS)
    facts = (
        RawFacts(events)
        .rows()
        .withColumn("day", day_of(from_epoch_hour(col("time_id"))))
    )
    expected = rows_of(reports.tier_counts(facts, "day"))
    assert rows_of(warehouse.read(summaries.DAILY_TIERS)) == expected


@pytest.mark.usefixtures("any_batch_size")
def test_pr_open_and_close_events_join_in_any_arrival_order(replay, warehouse, events):
    replay(matching.keep_close_matches, warehouse, RAW_EVENTS)
    open_events, close_events = (
        filter_pull_request_events(events, a).collect() for a in ("opened", "closed")
    )
    expected = [
        (
            o.id,
            c.id,
            o.repo_name,
            o.pr_number,
            int(time_to_close.total_seconds()),
            c.merged,
        )
        for o in open_events
        for c in close_events
        if (o.repo_name, o.pr_number) == (c.repo_name, c.pr_number)
        and timedelta(0)
        <= (time_to_close := c.created_at - o.created_at)
        <= timedelta(days=7)
    ]
    assert (
        Counter(rows_of(warehouse.read(matching.PR_CLOSE_MATCHES)))
        == Counter(expected)
        != {}
    )


def test_landing_files_are_ingested_on_arrival(warehouse, landing):
    (landing / "2024-01-08-10.json.gz").write_bytes(
        gzipped(event_line(id="1"), event_line(id="2"))
    )
    (landing / "2024-01-08-2.json.gz").write_bytes(gzipped(event_line(id="1")))
    # Simulate a truncated gzip file and an in-progress download.
    (landing / "2024-01-08-3.json.gz").write_bytes(gzipped(event_line(id="3"))[:-1])
    (landing / "2024-01-08-4.json.gz.tmp").write_bytes(gzipped(event_line(id="4")))
    ingest.watch_landing_folder(warehouse, landing).awaitTermination()

    (landing / "1999-01-01-0.json.gz").write_bytes(
        gzipped(event_line(id="2"), event_line(id="5"))
    )
    os.utime(landing / "1999-01-01-0.json.gz", (10**9, 10**9))
    (landing / "2024-01-08-5.json.gz").write_bytes(b"")
    ingest.watch_landing_folder(
        warehouse, landing, files_per_batch=1
    ).awaitTermination()

    assert rows_of(warehouse.read(MANIFEST), "filename", "status", "row_count") == [
        ("1999-01-01-0.json.gz", "completed", 2),
        ("2024-01-08-10.json.gz", "completed", 2),
        ("2024-01-08-2.json.gz", "completed", 1),
        ("2024-01-08-3.json.gz", "failed", None),
        ("2024-01-08-5.json.gz", "completed", 0),
    ]
    assert values_of(warehouse.read(RAW_EVENTS), "id") == ["1", "2", "5"]

    (landing / "2024-01-08-3.json.gz").write_bytes(gzipped(event_line(id="3")))
    ingest.watch_landing_folder(warehouse, landing).awaitTermination()
    assert values_of(warehouse.read(RAW_EVENTS), "id") == ["1", "2", "3", "5"]

    (landing / "2024-01-08-4.json.gz.tmp").rename(landing / "2024-01-08-4.json.gz")
    ingest.watch_landing_folder(warehouse, landing).awaitTermination()
    assert set(values_of(warehouse.read(MANIFEST), "status")) == {"completed"}
    assert values_of(warehouse.read(RAW_EVENTS), "id") == ["1", "2", "3", "4", "5"]


def test_file_missing_at_load_time_is_retried(warehouse, landing, monkeypatch):
    (landing / "2024-01-08-0.json.gz").write_bytes(gzipped(event_line()))
    with monkeypatch.context() as patch:
        patch.setattr(load.landing, "list_landed_files", lambda *_: [])
        ingest.watch_landing_folder(warehouse, landing).awaitTermination()
    assert values_of(warehouse.read(MANIFEST), "status") == ["failed"]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "load_files", None)
        ingest.watch_landing_folder(warehouse, landing).awaitTermination()
    ingest.watch_landing_folder(warehouse, landing).awaitTermination()
    assert values_of(warehouse.read(MANIFEST), "status") == ["completed"]


def test_path_without_scheme_uses_default_filesystem(spark, warehouse, landing):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", landing.parent.as_uri())
    hadoop_conf.set("fs.viewfs.mounttable.cluster.linkFallback", "file:///")
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        for hour in range(2):
            (landing / f"2024-01-08-{hour}.json.gz").write_bytes(
                gzipped(event_line(id=str(hour)))
            )
        assert load.load_files(
            warehouse, "/data/landing", ["2024-01-08-0.json.gz"]
        ).count("loaded")
        ingest.watch_landing_folder(warehouse, "/data/landing").awaitTermination()
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
    assert values_of(warehouse.read(RAW_EVENTS), "id") == ["0", "1"]


def test_late_event_rewrites_one_partition_and_checkpoint_reset_raises(
    spark, warehouse, tmp_path
):
    def write_and_run_batch(name, rows):
        raw_events(spark, rows).write.parquet(str(tmp_path / "feed" / name))
        stream_df = read_parquet_stream(spark, tmp_path / "feed", RAW_EVENTS)
        summaries.keep_hourly_counts(warehouse, stream_df).awaitTermination()
        return warehouse.snapshot()

    days = [f"2024-01-{day:02d}" for day in range(8, 15)]
    before = write_and_run_batch(
        "first", [event(repo=f"a/{n}", at=day) for n in range(20) for day in days]
    )
    after = write_and_run_batch("late", [event(repo="a/0", at=days[0])])
    rewritten_df = after.read(summaries.REPO_HOURLY_COUNTS, added_after=before.version)
    assert len(set(values_of(rewritten_df, "part"))) == 1 and rewritten_df.count() < 10

    # Change the query ID to simulate a recreated checkpoint.
    metadata = (
        tmp_path
        / "warehouse"
        / "_streams"
        / summaries.REPO_HOURLY_COUNTS.name
        / "metadata"
    )
    metadata.write_text(json.dumps({"id": str(uuid.uuid4())}))
    metadata.with_name(".metadata.crc").unlink()
    with pytest.raises(StreamingQueryException, match="CheckpointReset"):
        write_and_run_batch("third", [event()])


def test_scratch_tables_are_cleaned_up_after_each_batch(spark, warehouse, tmp_path):
    spark.range(0, 20, 1, 20).write.parquet(str(tmp_path / "feed"))
    scratch_dir = Path(scratch_root(spark))
    entry_counts = []

    def process_batch(batch_df, _):
        run_concurrently(spark, lambda: materialize(batch_df))
        entry_counts.append(len(list(scratch_dir.iterdir())))

    before = set(scratch_dir.iterdir())
    stream_df = read_parquet_stream(
        spark, tmp_path / "feed", Table("numbers", "id bigint"), files_per_batch=1
    )
    start_stream(
        warehouse, "numbers", stream_df, process_batch, None
    ).awaitTermination()
    assert (
        entry_counts == [len(before) + 1] * 20 and set(scratch_dir.iterdir()) == before
    )
