"""Parquet tables with atomic multi-table commits.

The five star schema tables must be updated together, and concurrent loads must not insert the same
id. Plain Parquet directories guarantee neither. This module adds only those guarantees and leaves
all data reads and writes to Spark.

Each write goes to a new directory, called a *segment*, and nothing is ever overwritten. A small
versioned metadata file lists the segments of each table. A transaction commits by renaming the next
version's metadata into place::

    <root>/_versions/000000000007/tables.json
    <root>/raw_events/segment=s3f9…/part-….parquet
    <root>/fact_events/segment=s81c…/month_start=2024-01-01/part-….parquet

A failed job leaves only unreferenced directories. Concurrent writers require a file system with
atomic directory renames, such as HDFS or a POSIX file system; otherwise, run one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from forgemart.schemas import Table
from forgemart.sources.paths import SharedPath
from forgemart.sources.scratch import scratch_folder
from forgemart.sources.tables import inline_table, table_path

log = logging.getLogger(__name__)

Result = TypeVar("Result")

LISTING = "tables.json"
MAX_ATTEMPTS = 10


class WriteConflict(RuntimeError):
    """Raised when another writer modifies a table between a transaction's start and commit."""


class Snapshot:
    """A view of all tables at one version, unaffected by later commits.

    ``segments`` maps each table's directories to the version that added them.
    ``marks`` holds named progress markers that jobs commit atomically with their data, such as the
    id of the last micro-batch a stream wrote.
    """

    def __init__(self, warehouse: Warehouse, version: int, segments: dict, marks: dict):
        self.warehouse = warehouse
        self.version = version
        self.segments = segments
        self.marks = marks

    def has(self, table: Table) -> bool:
        return table.name in self.segments

    def folders(self, table: Table, added_after: int = 0) -> list[str]:
        """List a table's directories, optionally only those added after a given version."""
        segments = self.segments.get(table.name, {})
        return [
            folder for folder, added_in in segments.items() if added_in > added_after
        ]

    def read(self, table: Table, added_after: int = 0) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        return self.scan(table, self.folders(table, added_after))

    def read_partitions(self, table: Table, values: Iterable[object]) -> DataFrame:
        """Read the given partitions of a table without listing files in the other partitions."""
        selected = {f"{table.partition_by}={value}" for value in values}
        return self.scan(
            table, (p for p in self.folders(table) if p.rpartition("/")[2] in selected)
        )

    def read_marks(self, table: Table) -> list[int]:
        """Return the last version consumed by each incremental reader of a table."""
        return [
            version
            for key, version in self.marks.items()
            if key.startswith(f"{table.name}:")
        ]

    def scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        """Read the given directories or files of a table."""
        spark = self.warehouse.spark
        base_path = f"{self.warehouse.root}/{table.name}"
        paths = [self.warehouse.locate(table.name, folder) for folder in folders]
        if not paths:
            return inline_table(spark, [], table.columns)
        reader = spark.read.schema(table.columns)
        if table.partition_by:
            reader = reader.option("basePath", base_path)
        else:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(*paths).select(*table.column_names)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes and keeps them isolated until commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.warehouse, base.version, dict(base.segments), dict(base.marks)
        )
        self.written: list[tuple[str, str]] = []
        self._base = base
        self._marks_relied_on: set[str] = set()

    def create(self, *tables: Table) -> None:
        """Create each table as empty if it doesn't already exist."""
        for table in tables:
            self.segments.setdefault(table.name, {})

    def clear(self, table: Table) -> None:
        """Truncate a table without deleting its files, so existing DataFrames remain valid."""
        self.segments[table.name] = {}

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data with an unpartitioned table without copying it."""
        self.attach(table, [str(SharedPath(self.warehouse.spark, path))])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        return self.attach(table, self.write(table, df))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        self.clear(table)
        return self.append(table, df)

    def replace_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        written_paths = self.write(table, df)
        replaced_partitions = {path.rpartition("/")[2] for path in written_paths}
        self.segments[table.name] = {
            path: added_in
            for path, added_in in self.segments.get(table.name, {}).items()
            if path.rpartition("/")[2] not in replaced_partitions
        }
        return self.attach(table, written_paths)

    def reorganise(
        self, table: Table, old_paths: Collection[str], new_paths: Iterable[str]
    ) -> None:
        """Replace paths with others holding the same rows, without marking the rows as new."""
        paths = dict(self.segments[table.name])
        added_in = max([paths.pop(path) for path in old_paths])
        self.segments[table.name] = paths | dict.fromkeys(new_paths, added_in)
        self.marks[f"layout:{table.name}"] = self.version
        self._marks_relied_on.add(f"{table.name}:")

    def take_unread(self, table: Table, consumer: str) -> DataFrame | None:
        """Return the rows added since ``consumer`` last read the table, or ``None`` if none were.

        The consumer's progress marker is committed atomically with this transaction's output.
        """
        progress_key = f"{table.name}:{consumer}"
        unread_paths = self.folders(table, added_after=self.marks.get(progress_key, 0))
        if not unread_paths:
            return None
        self.marks[progress_key] = self.version
        self._marks_relied_on.add(f"layout:{table.name}")
        return self.scan(table, unread_paths)

    def publish(self) -> None:
        """Commit the transaction on top of any concurrent commits to other tables."""
        base = self._base
        tables = _changed_entries(self.segments, base.segments)
        marks = _changed_entries(self.marks, base.marks)
        committed = not tables and not marks
        while not committed:
            latest = self.warehouse.snapshot()
            conflicts = tables.keys() & _changed_entries(latest.segments, base.segments)
            conflicts |= {
                key
                for key in _changed_entries(latest.marks, base.marks)
                if key in marks or key.startswith(tuple(self._marks_relied_on))
            }
            if conflicts:
                raise WriteConflict(
                    f"Another writer changed {', '.join(sorted(conflicts))}"
                )
            version = latest.version + 1
            segments = latest.segments | {
                name: {
                    path: version if v > base.version else v
                    for path, v in paths.items()
                }
                for name, paths in tables.items()
            }
            committed = self._claim(
                version, {"segments": segments, "marks": latest.marks | marks}
            )

    def _claim(self, version: int, metadata: dict) -> bool:
        """Try to commit ``metadata`` as ``version``. Exactly one concurrent writer succeeds."""
        root = SharedPath(self.warehouse.spark, self.warehouse.root)
        writer_id = uuid.uuid4().hex
        metadata_json = json.dumps({"writer": writer_id, **metadata})
        staging_dir = root / f"_drafts/{writer_id}"
        version_dir = root / f"_versions/{version:012d}"
        (staging_dir / LISTING).write_text(metadata_json)
        staging_dir.move_to(version_dir)
        return (version_dir / LISTING).read_text() == metadata_json

    def write(self, table: Table, df: DataFrame) -> list[str]:
        """Write a segment without adding it to the table, and return its non-empty directories."""
        segment = f"segment=s{uuid.uuid4().hex}"
        segment_dir = self.warehouse.locate(table.name, segment)
        df = df.select(*table.column_names)
        self.written.append((table.name, segment))
        if not table.partition_by:
            observation = Observation()
            df.observe(observation, count("*").alias("rows")).write.parquet(segment_dir)
            return [segment] if observation.get["rows"] else []
        df.write.partitionBy(table.partition_by).parquet(segment_dir)
        names = SharedPath(self.warehouse.spark, segment_dir).children()
        paths = [
            f"{segment}/{name}"
            for name in names
            if name.startswith(f"{table.partition_by}=")
        ]
        self.written += [(table.name, path) for path in paths]
        return paths

    def attach(self, table: Table, paths: list[str]) -> DataFrame:
        """Add already written directories to a table and return their rows."""
        new_segments = dict.fromkeys(paths, self.version + 1)
        self.segments[table.name] = self.segments.get(table.name, {}) | new_segments
        return self.scan(table, paths)


class Warehouse:
    """A set of versioned tables under one root directory.

    ``own_folders`` holds the (table name, directory) pairs written by this instance's finished
    transactions, whether committed or aborted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(SharedPath(spark, root))
        self.own_folders: set[tuple[str, str]] = set()

    @classmethod
    def trial(
        cls, spark: SparkSession, data_dir: str = "", *tables: Table
    ) -> Warehouse:
        """Create a scratch warehouse seeded with tables from ``data_dir``.

        The tables are neither copied nor modified, so a job can be tested on real data cheaply.
        """

        def register_tables(txn: Transaction) -> None:
            for table in tables:
                txn.adopt(table, table_path(data_dir, table))

        warehouse = cls(spark, scratch_folder(spark, "warehouse"))
        warehouse.update(register_tables)
        return warehouse

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        latest = SharedPath(self.spark, f"{self.root}/_versions").last_child()
        return self._snapshot(int(latest)) if latest else Snapshot(self, 0, {}, {})

    def recent_snapshots(self, period: timedelta) -> Iterator[Snapshot]:
        """Yield the latest snapshot, then any others that were current in the last ``period``."""
        snapshot = self.snapshot()
        yield snapshot
        while snapshot.version > 1 and self._listing(snapshot.version).age() < period:
            snapshot = self._snapshot(snapshot.version - 1)
            yield snapshot

    def locate(self, table_name: str, path: str) -> str:
        """Resolve a path from the version metadata to a fully qualified path."""
        return path if ":/" in path else f"{self.root}/{table_name}/{path}"

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use ``snapshot`` for consistent multi-table reads."""
        return self.snapshot().read(table)

    def update(self, operation: Callable[[Transaction], Result]) -> Result:
        """Run ``operation`` and commit its writes atomically. If it raises, nothing is committed.

        If another writer commits to one of the same tables first, ``operation`` is retried on the
        latest snapshot. This keeps ids unique across concurrent loads.
        """
        attempts: list[Transaction] = []
        try:
            while True:
                attempts.append(Transaction(self.snapshot()))
                result = operation(attempts[-1])
                try:
                    attempts[-1].publish()
                    return result
                except WriteConflict as conflict:
                    if len(attempts) == MAX_ATTEMPTS:
                        raise
                    log.info("%s; trying again", conflict)
        finally:
            self.finish(*attempts)

    def finish(self, *transactions: Transaction) -> None:
        """Record the directories of finished transactions, which must not commit afterwards."""
        self.own_folders.update(
            folder for txn in transactions for folder in txn.written
        )

    def delete_own(self, table_name: str, folder: str) -> None:
        """Delete a directory in ``own_folders``. Raise ``ValueError`` for any other path."""
        if (table_name, folder) not in self.own_folders:
            raise ValueError(f"{table_name}/{folder} was not written by this run")
        location = SharedPath(self.spark, self.locate(table_name, folder))
        if location.exists():
            filesystem, path = location.for_arrow()
            filesystem.delete_dir(path)
        self.own_folders.discard((table_name, folder))

    def _listing(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version:012d}/{LISTING}")

    def _snapshot(self, version: int) -> Snapshot:
        metadata = json.loads(self._listing(version).read_text())
        return Snapshot(self, version, metadata["segments"], metadata["marks"])


def _changed_entries(current: dict, previous: dict) -> dict:
    return {
        name: value for name, value in current.items() if value != previous.get(name)
    }
