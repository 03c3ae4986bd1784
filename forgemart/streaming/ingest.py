"""Streaming ingestion into the raw table and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, substring_index
from pyspark.sql.streaming import StreamingQuery

from forgemart.functions.names import parse_file_hour
from forgemart.jobs.load import fail_missing_files, load_files
from forgemart.jobs.raw import append_events, append_lines
from forgemart.jobs.refresh import refresh_star
from forgemart.operators.manifest import COMPLETED
from forgemart.operators.relational import union_all
from forgemart.schemas import MANIFEST
from forgemart.sources.landing import list_landed_files
from forgemart.sources.tables import inline_table
from forgemart.sources.warehouse import Warehouse
from forgemart.streaming.runner import file_stream, start_stream

MAX_FILES_PER_BATCH = 24 * 366

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def watch_landing_folder(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest hourly files as they arrive, using the same rules as the batch load.

    The stream carries only file names; the load job reads the contents. Files must be moved into
    place with an atomic rename. Every run and trigger also retries previously failed files, even if
    no new file has arrived, in case they have been downloaded again.
    """
    spark = warehouse.spark

    def load_pending_files(batch_df: DataFrame, _: int) -> None:
        retry_df = warehouse.read(MANIFEST).filter(col("status") != COMPLETED)
        # A zero-byte file triggers a micro-batch but produces no row in it.
        empty_files = [
            (f.name,) for f in list_landed_files(spark, landing_dir) if not f.size
        ]
        pending = (
            union_all(
                [
                    batch_df,
                    retry_df,
                    inline_table(spark, empty_files, "filename string"),
                ]
            )
            .select(
                parse_file_hour(col("filename")).alias("hour"),
                "filename",
                isnull("status"),
            )
            .dropna()
            .collect()
        )
        report = load_files(
            warehouse, landing_dir, [name for _, name, _ in sorted(pending)]
        )
        fail_missing_files(
            warehouse, report, {name for _, name, is_new in pending if is_new}
        )

    reader = (
        file_stream(spark, files_per_batch).format("binaryFile").schema(_FILE_COLUMNS)
    )
    base_name = substring_index("path", "/", -1).alias("filename")
    # One heartbeat row (null filename) per trigger forces a micro-batch even with no new files.
    heartbeat_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    stream_df = union_all(
        [reader.load(str(landing_dir)).select(base_name), heartbeat_df]
    ).select("filename")
    return start_stream(warehouse, "landed_files", stream_df, load_pending_files, every)


def store_line_stream(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest deduplicated events from JSON lines, routing invalid lines to ``rejected_lines``.

    Replaying a micro-batch is idempotent because both tables skip rows they already contain.
    """
    return start_stream(
        warehouse,
        "event_lines",
        lines,
        lambda df, _: append_lines(warehouse, df),
        every,
    )


def keep_star_current(
    warehouse: Warehouse,
    staged_events: DataFrame,
    every: str | None = None,
    strict: bool = True,
) -> StreamingQuery:
    """Append new events from a stream and incrementally refresh the star schema.

    Both steps are idempotent. New facts and their dimension rows are committed atomically. A
    non-boolean ``merged`` value fails the stream, as it would a full rebuild, or becomes null if
    ``strict`` is false.
    """

    def append_and_refresh(batch_df: DataFrame, _: int) -> None:
        append_events(warehouse, batch_df)
        refresh_star(warehouse, strict)

    return start_stream(
        warehouse, "star_schema", staged_events, append_and_refresh, every
    )
