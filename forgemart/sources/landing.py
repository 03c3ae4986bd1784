"""Read gzip files from a landing folder line by line, reporting errors per file.

Spark's text source either fails the whole job on one corrupt file or silently keeps the lines
before the corruption. It also accepts invalid UTF-8 and reads each gzip file in a single task.
Each file must load atomically regardless of size, so this reader divides large files into splits.
Tasks stream each split block by block and then emit a status row for it.
"""

from __future__ import annotations

import gzip
import io
import itertools
import math
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, shiftright

from forgemart.sources.paths import SharedPath
from forgemart.sources.tables import inline_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ_BUFFER_BYTES = 1 << 20
# Keep blocks small: a worker holds several copies of each, at four bytes per character if the
# block contains an emoji, and does not release that memory until it exits.
BLOCK_CHARACTERS = 128 << 10
MIN_COMPRESSED_BYTES_PER_TASK = 1 << 20
MAX_COMPRESSED_BYTES_PER_TASK = 128 << 20
LINE_NUMBER_BITS = 40

GZIP_HEADER = b"\x1f\x8b\x08"
# Keep chunks small: decompression can expand the data by a factor of 1,000.
VALIDATION_CHUNK_BYTES = 32 << 10

SCAN_COLUMNS = (
    "source_file string, line_id bigint, arrival bigint, line_text string, error string"
)

# Any other error, such as a lost storage connection, fails the task so that Spark retries it.
_UNREADABLE_FILE_ERRORS = (
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    UnicodeDecodeError,
    FileNotFoundError,
    PermissionError,
)


class LandedFile(NamedTuple):
    name: str
    size: int


class FileSplit(NamedTuple):
    """A byte range within a file. ``position`` is the split's index in read order."""

    position: int
    name: str
    start: int
    size: int


FileOpener = Callable[[str], pa.NativeFile]


def list_landed_files(spark: SparkSession, folder: str) -> list[LandedFile]:
    """List the files directly in ``folder``, sorted by name. A missing folder counts as empty."""
    filesystem, path = SharedPath(spark, folder).for_arrow()
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        LandedFile(entry.base_name, entry.size) for entry in entries if entry.is_file
    )


def split_files(
    spark: SparkSession, folder: str, files: Sequence[LandedFile]
) -> list[FileSplit]:
    """Return independently decompressible splits in file order, dividing only the large files.

    Each boundary follows a gzip member that ends with a newline and passes its checksum, so a
    file is valid if and only if all its splits are. Single-member files are never split.
    """
    target_size = _bytes_per_task(spark, files)
    search_ranges = [
        FileSplit(0, file.name, start, min(target_size, file.size - start))
        for file in files
        if file.size > 2 * target_size
        for start in range(target_size, file.size, target_size)
    ]
    boundaries = {file.name: set() for file in files}
    if search_ranges:
        offsets_df = _map_splits(
            spark,
            folder,
            search_ranges,
            _find_split_boundary,
            "name string, offset bigint",
        )
        for name, offset in offsets_df.collect():
            boundaries[name].add(offset)
    byte_ranges = (
        (file.name, start, end - start)
        for file in files
        for start, end in itertools.pairwise(
            [0, *sorted(boundaries[file.name]), file.size]
        )
    )
    return [
        FileSplit(position, *byte_range)
        for position, byte_range in enumerate(byte_ranges)
    ]


def scan_gzip_lines(
    spark: SparkSession, folder: str, pieces: Sequence[FileSplit]
) -> DataFrame:
    """Return one row per line, plus a final status row per split with a null ``line_text``.

    The status row's ``error`` is null if the split was valid gzip and UTF-8. Otherwise it holds
    the error message, and all lines from that file must be ignored. ``line_id`` starts at 1 in
    each split, and ``arrival`` increases monotonically across all splits.

    Lines from splits that are still too large for one task are repartitioned, so the much more
    expensive parsing step uses the whole cluster.
    """
    target_size = _bytes_per_task(spark, pieces)
    oversized_splits = [split for split in pieces if split.size > 2 * target_size]
    regular_splits = [split for split in pieces if split.size <= 2 * target_size]
    regular_df = _map_splits(spark, folder, regular_splits, _read_lines, SCAN_COLUMNS)
    if not oversized_splits:
        return regular_df
    task_count = math.ceil(sum(split.size for split in oversized_splits) / target_size)
    oversized_df = _map_splits(
        spark, folder, oversized_splits, _read_lines, SCAN_COLUMNS
    )
    return regular_df.unionByName(oversized_df.repartition(task_count, "line_id"))


def renumber_lines_per_file(scanned_df: DataFrame) -> DataFrame:
    """Renumber ``line_id`` per file instead of per split. The input must be materialized.

    Only one row per split is broadcast.
    """
    lines_df = scanned_df.withColumn("piece", shiftright("arrival", LINE_NUMBER_BITS))
    counts_df = lines_df.groupBy("source_file", "piece").agg(
        (count("*") - 1).alias("size")
    )
    offset = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("piece")
    ) - col("size")
    return (
        lines_df.join(
            broadcast(counts_df.select("piece", offset.alias("lines_before"))), "piece"
        )
        .withColumn("line_id", col("lines_before") + col("line_id"))
        .select(*scanned_df.columns)
    )


def _bytes_per_task(
    spark: SparkSession, parts: Sequence[LandedFile | FileSplit]
) -> int:
    bytes_per_core = math.ceil(
        sum(part.size for part in parts) / spark.sparkContext.defaultParallelism
    )
    return min(
        max(bytes_per_core, MIN_COMPRESSED_BYTES_PER_TASK),
        MAX_COMPRESSED_BYTES_PER_TASK,
    )


def _map_splits(
    spark: SparkSession,
    folder: str,
    pieces: Sequence[FileSplit],
    read: Callable[[FileSplit, FileOpener], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Apply ``read`` to each split on the executors."""
    filesystem, path = SharedPath(spark, folder).for_arrow()

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            yield from read(
                FileSplit(**row),
                lambda name: filesystem.open_input_file(f"{path}/{name}"),
            )

    splits_df = inline_table(
        spark, pieces, "position bigint, name string, start bigint, size bigint"
    )
    required_tasks = math.ceil(
        sum(split.size for split in pieces) / MAX_COMPRESSED_BYTES_PER_TASK
    )
    task_count = min(len(pieces), required_tasks)
    # The DataFrame already has one partition per core.
    if task_count > spark.sparkContext.defaultParallelism:
        splits_df = splits_df.repartitionByRange(
            task_count, "position", "name", "start"
        )
    return splits_df.mapInArrow(read_splits, columns)


def _find_split_boundary(
    search: FileSplit, open_file: FileOpener
) -> Iterator[pa.RecordBatch]:
    """Yield the end offset of the first gzip member that ends at a valid split boundary.

    The member must start within the ``search`` range but may extend beyond it.
    """
    try:
        with open_file(search.name) as file:
            for start in _find_candidate_member_offsets(file, search):
                end = _find_line_aligned_member_end(file, start)
                if end and file.read_at(len(GZIP_HEADER), end) == GZIP_HEADER:
                    yield pa.record_batch({"name": [search.name], "offset": [end]})
                    return
    except _UNREADABLE_FILE_ERRORS:
        return


def _find_candidate_member_offsets(
    file: pa.NativeFile, search: FileSplit
) -> Iterator[int]:
    stop = min(search.start + search.size, file.size())
    for offset in range(search.start, stop, READ_BUFFER_BYTES):
        block = file.read_at(
            min(READ_BUFFER_BYTES, stop - offset) + len(GZIP_HEADER) - 1, offset
        )
        yield from (
            offset + header.start() for header in re.finditer(GZIP_HEADER, block)
        )


def _find_line_aligned_member_end(file: pa.NativeFile, start: int) -> int | None:
    """Return the end offset of the gzip member at ``start``.

    Return ``None`` unless the member passes its checksum and ends with a newline.
    """
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    ends_with_newline = False
    end = start
    while block := file.read_at(READ_BUFFER_BYTES, end):
        for offset in range(0, len(block), VALIDATION_CHUNK_BYTES):
            chunk = block[offset : offset + VALIDATION_CHUNK_BYTES]
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            ends_with_newline = (
                decompressed.endswith(b"\n") if decompressed else ends_with_newline
            )
            end += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof:
                return end if ends_with_newline else None
    return None


def _read_lines(piece: FileSplit, open_file: FileOpener) -> Iterator[pa.RecordBatch]:
    def build_batch(lines: pa.StringArray, error: str | None = None) -> pa.RecordBatch:
        line_numbers = np.arange(len(lines), dtype=np.int64) + lines_read + 1
        return pa.record_batch(
            {
                "source_file": pa.repeat(piece.name, len(lines)),
                "line_id": line_numbers,
                "arrival": line_numbers + (piece.position << LINE_NUMBER_BITS),
                "line_text": lines,
                "error": pa.repeat(pa.scalar(error, pa.string()), len(lines)),
            }
        )

    lines_read, error_message = 0, None
    try:
        split_stream = open_file(piece.name).get_stream(piece.start, piece.size)
        with pa.BufferedInputStream(
            split_stream, READ_BUFFER_BYTES
        ) as compressed_stream:
            reader = io.TextIOWrapper(
                gzip.GzipFile(fileobj=compressed_stream), encoding="utf-8"
            )
            while block := reader.read(BLOCK_CHARACTERS) + reader.readline():
                lines = pc.split_pattern(block.removesuffix("\n"), "\n").values
                yield build_batch(lines)
                lines_read += len(lines)
    except _UNREADABLE_FILE_ERRORS as exc:
        error_message = f"{type(exc).__name__}: {exc}"
    yield build_batch(pa.nulls(1, pa.string()), error_message)
