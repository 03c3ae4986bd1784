"""Telling sound gzip files from damaged ones. The damage is made up for the tests."""

import gzip
import random
import tracemalloc

import pyarrow as pa
import pytest

from forgemart.jobs.load import inspect_landing_folder
from forgemart.sources import landing as source
from tests.helpers import gzipped, rows_of, values_of

VALID_GZIP = gzipped("one", "two")
CORRUPT_RESULT = (False, None, None)

FILE_CASES = {
    "sound.json.gz": (VALID_GZIP, (True, 2, 6)),
    "any name, even [this] one.tmp": (VALID_GZIP, (True, 2, 6)),
    "_hidden.gz": (VALID_GZIP, (True, 2, 6)),
    "members.gz": (VALID_GZIP + gzipped() + VALID_GZIP, (True, 4, 12)),
    "character across members.gz": (
        gzip.compress(b"\xc3") + gzip.compress(b"\xa9"),
        (True, 1, 2),
    ),
    "line across members.gz": (
        VALID_GZIP * 2 + gzip.compress(b"half") + VALID_GZIP * 2,
        (True, 8, 28),
    ),
    "padded members.gz": (VALID_GZIP * 2 + b"\0" * 9 + VALID_GZIP * 2, (True, 8, 24)),
    "line ends.gz": (gzip.compress(b"a\r\nb\rc\n d "), (True, 4, 6)),
    "no line ends.gz": (gzipped("a b\x0bc\x85d"), (True, 1, 10)),
    "blank lines.gz": (gzipped("", " \t"), (True, 0, 0)),
    "no lines.gz": (gzipped(), (True, 0, 0)),
    "no bytes.gz": (b"", (True, 0, 0)),
    "cut off.gz": (VALID_GZIP + VALID_GZIP[:-3], CORRUPT_RESULT),
    "cut in the header.gz": (VALID_GZIP + VALID_GZIP[:1], CORRUPT_RESULT),
    "checksum.gz": (VALID_GZIP[:-8] + b"\1\2\3\4" + VALID_GZIP[-4:], CORRUPT_RESULT),
    "garbage inside.gz": (VALID_GZIP * 3 + b"garbage" + VALID_GZIP * 3, CORRUPT_RESULT),
    "cut off inside.gz": (
        VALID_GZIP * 3 + VALID_GZIP[:-3] + VALID_GZIP * 3,
        CORRUPT_RESULT,
    ),
    "garbage after it.gz": (VALID_GZIP + b"garbage", CORRUPT_RESULT),
    "not gzip.gz": (b"<html>", CORRUPT_RESULT),
    "not UTF-8.gz": (VALID_GZIP + gzip.compress(b"caf\xe9\n"), CORRUPT_RESULT),
    "half a character.gz": (gzip.compress(b"caf\xc3"), CORRUPT_RESULT),
}


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 10], ids=["whole", "in pieces"])
def test_validates_each_file_independently(spark, landing, monkeypatch, bytes_per_task):
    monkeypatch.setattr(source, "MAX_COMPRESSED_BYTES_PER_TASK", bytes_per_task)
    for name, (content, _) in FILE_CASES.items():
        (landing / name).write_bytes(content)
    actual = {
        row[0]: row[1:]
        for row in rows_of(inspect_landing_folder(spark, landing.as_uri()))
    }
    assert actual == {name: expected for name, (_, expected) in FILE_CASES.items()}


def test_file_deleted_after_listing_is_reported_without_failing_scan(spark, landing):
    splits = source.split_files(spark, landing, [source.LandedFile("gone.gz", 1 << 30)])
    (error,) = values_of(source.scan_gzip_lines(spark, landing, splits), "error")
    assert error.startswith("FileNotFoundError")


def test_missing_directory_returns_no_files(spark, landing):
    assert rows_of(inspect_landing_folder(spark, landing / "absent")) == []


@pytest.mark.parametrize(("member_lines", "is_cut"), [(5_000, False), (30, True)])
def test_large_file_is_partitioned_and_preserves_line_order(
    spark, landing, monkeypatch, member_lines, is_cut
):
    monkeypatch.setattr(source, "MAX_COMPRESSED_BYTES_PER_TASK", 10_000)
    lines = [random.Random(seed).randbytes(20).hex() for seed in range(5_000)]
    members = (
        gzipped(*lines[start : start + member_lines])
        for start in range(0, 5_000, member_lines)
    )
    (landing / "large.gz").write_bytes(b"".join(members))

    splits = source.split_files(
        spark, landing, source.list_landed_files(spark, landing)
    )
    assert (len(splits) > 1) == is_cut
    scanned_df = source.scan_gzip_lines(spark, landing, splits)
    assert scanned_df.selectExpr("spark_partition_id()").distinct().count() >= 8
    lines_df = source.renumber_lines_per_file(scanned_df).dropna(subset="line_text")
    sorted_lines = [
        row[1:] for row in rows_of(lines_df, "arrival", "line_id", "line_text")
    ]
    assert sorted_lines == list(enumerate(lines, 1))


def test_file_with_large_gzip_members_splits_on_member_boundaries(spark, landing):
    member = gzip.compress(
        random.Random(0).randbytes(3 << 20).hex().encode() + b"\n", 0
    )
    (landing / "large.gz").write_bytes(member * 12)
    splits = source.split_files(
        spark, landing, source.list_landed_files(spark, landing)
    )
    assert len(splits) > 4 and all(split.size % len(member) == 0 for split in splits)


def test_reading_large_file_uses_bounded_memory(landing):
    line = "\N{ROCKET} " + "x" * 400
    path = landing / "long.gz"
    path.write_bytes(gzipped(*[line] * 1_000) * 30)
    split = source.FileSplit(0, str(path), 0, path.stat().st_size)
    matching_line_count = 0
    # Warm up before tracing: reading the first block also loads the libraries that Arrow needs.
    next(source._read_lines(split, pa.OSFile))
    tracemalloc.start()
    try:
        for batch in source._read_lines(split, pa.OSFile):
            matching_line_count += batch["line_text"].to_pylist().count(line)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matching_line_count == 30_000 and peak_bytes < 4 << 20
