"""Remove exact and near-duplicate lines across a corpus.

Near duplicates are found with a segment-partition edit-distance join. A line needs only one earlier
match, so this is a semi join and pairs are never materialized. Lines are shuffled as hashes; text
is fetched only for those that share a segment with another line. No Python UDFs are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from forgemart.functions.binding import let
from forgemart.llm.columns import attach, doc_key, sanitized_text
from forgemart.llm.edit_distance import (
    may_be_within_edit_distance,
    bigram_parities,
    segment_keys,
    is_within_edit_distance,
)
from forgemart.operators.joins import LookupTable, grid_join
from forgemart.sources.scratch import materialize

WHITE_SPACE = " \t\v\f\r"
LINES_PER_SHARD = 1_000


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_near_chars: int = 30
) -> DataFrame:
    """Deduplicate lines in ``text``; add ``n_lines``, ``n_exact_lines`` and ``n_near_lines``.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. A line is
    removed if an earlier input line, ordered by ``doc_id`` and then position, is identical (exact)
    or within ``max_edits`` character edits (near). Near matches require both lines to have at least
    ``min_near_chars`` characters, since unrelated short lines can be only a few edits apart.
    ``n_lines`` is the line count before deduplication.

    Blank lines are preserved. Null text stays null and has zero lines. Null ids sort last. Rows
    with the same id and text are treated as one document and get the same result.
    """
    keys = when(length("line") >= min_near_chars, segment_keys(col("line"), max_edits))
    hashed_lines = materialize(
        _explode_lines(docs).select(
            "place", unhex(md5("line")).alias("digest"), keys.alias("keys")
        )
    )
    digest_stats = hashed_lines.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    duplicate_digests = LookupTable(digest_stats.filter(col("n") > 1).drop("n"))
    lines = duplicate_digests.join_to(
        hashed_lines, ["digest"], spread="place", how="left"
    )
    is_first = col("place") == coalesce("first", "place")

    exact_duplicates = lines.filter(~is_first).select(
        "place.*", lit(False).alias("near")
    )
    near_duplicates = _find_near_duplicate_lines(
        docs, lines.filter(is_first), max_edits
    )
    removals = (
        exact_duplicates.union(near_duplicates.select("place.*", lit(True)))
        .groupBy("doc")
        .agg(
            collect_set(when(~col("near"), col("number"))).alias("n_exact_lines"),
            collect_set(when(col("near"), col("number"))).alias("n_near_lines"),
        )
    )
    # Both count columns hold arrays of line numbers until the final projection.
    lines_to_remove = concat("n_exact_lines", "n_near_lines")
    return attach(
        docs, LookupTable(removals, 4 * size(lines_to_remove)).rows
    ).withColumns(
        {
            "text": when(lines_to_remove.isNull(), col("text")).otherwise(
                _remove_lines(lines_to_remove)
            ),
            "n_lines": _count(split("text", "\n")),
            "n_exact_lines": _count(col("n_exact_lines")),
            "n_near_lines": _count(col("n_near_lines")),
        }
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank ``line``, with its ``place`` (``doc``, ``number``)."""
    lines = split(sanitized_text(), "\n")
    trimmed = transform(lines, lambda line: btrim(line, lit(WHITE_SPACE)))
    return (
        docs.select(doc_key().alias("doc"), "text")
        .select("doc", posexplode(trimmed).alias("number", "line"))
        .filter(col("line") != "")
        .select(struct("doc", "number").alias("place"), "line")
    )


def _find_near_duplicate_lines(
    docs: DataFrame, distinct: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each distinct line with an earlier near match. Rows may repeat."""
    key_entries = distinct.select(
        "place", posexplode("keys").alias("slot", "key")
    ).select("place", "key", (col("slot") <= max_edits).alias("indexed"))
    shared_keys = LookupTable(
        key_entries.groupBy("key")
        .agg(count("*").alias("lines"), F.max("indexed").alias("indexed"))
        .filter(col("indexed") & (col("lines") > 1))
        .select("key", ceil(col("lines") / LINES_PER_SHARD).alias("shards"))
    )
    hits_by_line = (
        shared_keys.join_to(key_entries, ["key"], spread="place")
        .groupBy("place")
        .agg(collect_set(struct("key", "indexed", "shards")).alias("hits"))
    )
    candidates = materialize(
        _explode_lines(docs)
        .join(LookupTable(hits_by_line, 40 * size("hits")).rows, "place")
        .dropDuplicates(["place"])
        .withColumn("parities", bigram_parities(col("line")))
    )
    postings = candidates.select(
        "place", "line", "parities", inline("hits")
    ).withColumns({"left_shards": col("shards"), "right_shards": col("shards")})
    is_candidate = (
        may_be_within_edit_distance(
            col("left.parities"), col("right.parities"), max_edits
        )
        & (col("left.indexed") | col("right.indexed"))
        & (col("right.place") < col("left.place"))
    )
    is_within_distance = is_within_edit_distance(
        col("left.line"), col("right.line"), max_edits
    )
    is_near_duplicate = when(is_candidate, is_within_distance)
    return grid_join(
        postings, postings, ["key"], "place", is_near_duplicate, "left_semi"
    ).select("place")


def _remove_lines(numbers: Column) -> Column:
    """Return ``text`` without the lines at the given zero-based line numbers."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return let(split("text", "\n"), join_remaining_lines)


def _count(items: Column) -> Column:
    return coalesce(array_size(items), lit(0)).cast("long")
