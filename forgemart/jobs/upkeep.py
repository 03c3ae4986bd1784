"""Table maintenance: compact small files and vacuum unreferenced data."""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length

from forgemart.operators.audit import count_table_rows
from forgemart.operators.relational import union_all
from forgemart.schemas import RAW_EVENTS, Table
from forgemart.session import map_concurrently
from forgemart.sources.paths import SharedPath
from forgemart.sources.scratch import materialize_step, scratch_scope
from forgemart.sources.tables import inline_table
from forgemart.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 << 20
RETENTION = timedelta(days=1)

# Measured on uncompressed rows, which are many times larger than their files.
SORT_BYTES_PER_TASK = 128 << 20
# Per-value sort overhead, in addition to any string or binary content.
SORT_VALUE_OVERHEAD_BYTES = 20


@dataclass
class _MergePlan:
    """Table segments to compact, the versions that added them, and their replacement paths."""

    sources: dict[str, int] = field(default_factory=dict)
    small_files: dict[str, int] = field(default_factory=dict)
    replacements: list[str] = field(default_factory=list)


class Compaction:
    """A compaction of a table's small files, written on construction and committed by ``publish``.

    A file is small if it is at most half of ``target_bytes``. Rows are sorted by the table's first
    column so that id lookups can skip most of the compacted files. Files are never merged across
    an incremental reader's checkpoint.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
    ):
        if table.partition_by:
            raise ValueError(f"{table.name} is divided; rebuild it to merge its files")
        self._table = table
        self._draft = Transaction(warehouse.snapshot())
        self._merges = _plan_merges(self._draft, table, target_bytes)
        for plan in self._merges:
            num_files = math.ceil(sum(plan.small_files.values()) / target_bytes)
            df = self._draft.scan(table, plan.small_files)
            plan.replacements += _write_sorted(self._draft, table, df, num_files)

    def publish(self) -> None:
        """Atomically swap in the compacted files, preserving concurrent appends."""
        warehouse = self._draft.warehouse
        warehouse.update(self._swap)
        warehouse.finish(self._draft)

    def _swap(self, txn: Transaction) -> None:
        for plan in self._merges:
            first, last = min(plan.sources.values()), max(plan.sources.values())
            is_unchanged = (
                plan.sources.items() <= txn.segments[self._table.name].items()
            )
            if is_unchanged and not any(
                first <= v < last for v in txn.read_marks(self._table)
            ):
                txn.reorganise(self._table, plan.sources, plan.replacements)
            else:
                log.info(
                    "%s has changed; some files are left for the next run",
                    self._table.name,
                )


def compact(
    warehouse: Warehouse,
    table: Table = RAW_EVENTS,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact a table's small files without changing its rows or blocking loads and readers."""
    Compaction(warehouse, table, target_bytes).publish()


def data_files(snapshot: Snapshot, table: Table) -> dict[str, int]:
    """Return a table's committed data files and their sizes."""
    listings = (
        _get_file_sizes(snapshot.warehouse, table.name, path)
        for path in snapshot.folders(table)
    )
    return {path: size for files in listings for path, size in files.items()}


def vacuum(warehouse: Warehouse, retention: timedelta = RETENTION) -> dict[str, int]:
    """Delete replaced or abandoned data written by this ``Warehouse`` instance.

    A version stays readable for ``retention`` after its successor is committed. In-progress writes
    and files written by other runs are never deleted; see ``list_unused_files``.
    Return the number of data files deleted per table.
    """
    deleted_counts: dict[str, int] = defaultdict(int)
    candidates = sorted(warehouse.own_folders)
    retained = _get_retained_paths(warehouse, retention)
    referenced = {
        (name, prefix) for name, path in retained for prefix in _get_path_prefixes(path)
    }
    for name, folder in candidates:
        if (name, folder) not in referenced:
            deleted_counts[name] += len(_get_file_sizes(warehouse, name, folder))
            warehouse.delete_own(name, folder)
    return dict(deleted_counts)


def list_unused_files(
    warehouse: Warehouse, retention: timedelta = RETENTION
) -> list[str]:
    """List data files from any run that are older than ``retention`` and not in a retained version.

    They are safe to delete if no write takes longer than ``retention``. Nothing is deleted here.
    """
    root = SharedPath(warehouse.spark, warehouse.root)
    table_names = [name for name in root.children() if not name.startswith("_")]
    files = [
        (name, path)
        for name in table_names
        for path in (root / name).data_files(retention)
    ]
    retained = _get_retained_paths(warehouse, retention)
    return [
        f"{root}/{name}{path}"
        for name, path in files
        if path.startswith("/segment=")
        and not any(
            (name, prefix) in retained for prefix in _get_path_prefixes(path[1:])
        )
    ]


def build_storage_report(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the visible ``row_count`` and on-disk ``stored_rows`` for each ``table_name``."""
    snapshot = warehouse.snapshot()
    visible, stored = {}, {}
    for table in tables:
        external = [path for path in snapshot.folders(table) if ":/" in path]
        managed = [path[1:] for path in _get_file_sizes(warehouse, table.name, "")]
        visible[table] = snapshot.read(table)
        stored[table] = snapshot.scan(
            Table(table.name, table.columns), external + managed
        )
    stored_counts = count_table_rows(stored).withColumnRenamed(
        "row_count", "stored_rows"
    )
    return count_table_rows(visible).join(stored_counts, "table_name")


def vacuum_and_report(
    warehouse: Warehouse, tables: Iterable[Table], retention: timedelta = RETENTION
) -> DataFrame:
    """Run ``vacuum``, then return the storage report with each table's ``freed_files``."""
    deleted = vacuum(warehouse, retention).items()
    counts = inline_table(
        warehouse.spark, deleted, "table_name string, freed_files bigint"
    )
    report = build_storage_report(warehouse, tables).join(
        broadcast(counts), "table_name", "left"
    )
    return report.fillna({"freed_files": 0})


def _plan_merges(
    snapshot: Snapshot, table: Table, target_bytes: int
) -> list[_MergePlan]:
    plans: dict[int, _MergePlan] = defaultdict(_MergePlan)
    checkpoints = sorted(snapshot.read_marks(table))
    for path, version in snapshot.segments.get(table.name, {}).items():
        files = _get_file_sizes(snapshot.warehouse, table.name, path)
        if small_files := {
            file: size for file, size in files.items() if 2 * size <= target_bytes
        }:
            plan = plans[bisect_left(checkpoints, version)]
            plan.sources[path] = version
            plan.small_files |= small_files
            plan.replacements += files.keys() - small_files.keys()
    return [plan for plan in plans.values() if len(plan.small_files) > 1]


def _write_sorted(
    draft: Transaction, table: Table, df: DataFrame, files: int
) -> list[str]:
    """Rewrite ``df`` into ``files`` files sorted by the first column. Return the output folders.

    If a file would be too large for one task to sort, its rows are first sorted into smaller runs
    in a scratch table. The task that writes the file then only concatenates those runs.
    """
    spark = df.sparkSession
    key = table.column_names[0]
    runs_per_file = max(
        1, math.ceil(_get_uncompressed_bytes(df) / files / SORT_BYTES_PER_TASK)
    )
    sorted_df = df.repartitionByRange(files * runs_per_file, key).sortWithinPartitions(
        key
    )
    if runs_per_file == 1:
        return draft.write(table, sorted_df)

    def write_file(runs: list[str]) -> list[str]:
        # Scan each run separately: a single scan would order them by size and break the sort.
        return draft.write(
            table, union_all(draft.scan(table, [run]) for run in runs).coalesce(1)
        )

    with scratch_scope():
        run_uris = materialize_step(spark, lambda: sorted_df).inputFiles()
        runs = sorted(map(unquote, run_uris), key=lambda path: (len(path), path))
        bounds = sorted({len(runs) * i // files for i in range(files + 1)})
        groups = [runs[start:end] for start, end in pairwise(bounds)]
        written = map_concurrently(
            spark, write_file, groups, spark.sparkContext.defaultParallelism
        )
    return [folder for folders in written for folder in folders]


def _get_uncompressed_bytes(df: DataFrame) -> int:
    varlen_cols = (name for name, dtype in df.dtypes if dtype in ("string", "binary"))
    overhead = count("*") * len(df.columns) * SORT_VALUE_OVERHEAD_BYTES
    (sizes,) = df.agg(
        overhead, *(F.sum(octet_length(name)) for name in varlen_cols)
    ).collect()
    return sum(size or 0 for size in sizes)


def _get_file_sizes(warehouse: Warehouse, table_name: str, path: str) -> dict[str, int]:
    location = SharedPath(warehouse.spark, warehouse.locate(table_name, path))
    return {path + suffix: size for suffix, size in location.data_files().items()}


def _get_retained_paths(
    warehouse: Warehouse, retention: timedelta
) -> set[tuple[str, str]]:
    return {
        (name, path)
        for snapshot in warehouse.recent_snapshots(retention)
        for name, paths in snapshot.segments.items()
        for path in paths
    }


def _get_path_prefixes(path: str) -> list[str]:
    parts = path.split("/")
    return ["/".join(parts[:depth]) for depth in range(1, len(parts) + 1)]
