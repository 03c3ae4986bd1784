"""Remove long duplicate substrings using de Bruijn graph compaction.

Each window of words is an edge from its prefix node (all words but the last) to its suffix node
(all words but the first), and each text is a walk through the graph. A *junction* is a node that
occurs more than once and where walks branch, merge, start or end. There are no branches between
consecutive junctions, so if a junction's outgoing edge is repeated, so is the whole path to the
next junction. The algorithm has four steps:

1. Compare minimizer runs (see ``de_bruijn``), of which there is about one per ten words. If all
   runs of a minimizer are identical, they contain no junction and are not expanded into nodes.
2. Count the edges in the remaining runs and identify the junctions.
3. Join the junctions to their positions in the texts. Consecutive junctions delimit a compacted
   path of any length, so no pointer jumping is needed.
4. Hash each path's words at those positions, and keep only paths whose words also occur elsewhere.

Every step aggregates before shuffling, and occurrences are never compared pairwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from forgemart.functions.binding import let
from forgemart.llm.arrays import WordBatch, chunks
from forgemart.llm.columns import (
    DOC_KEY_TYPE,
    WORD,
    attach,
    extract_doc_id,
    select_keyed_texts,
    sanitized_text,
)
from forgemart.llm.de_bruijn import (
    TEXT_BOUNDARY,
    find_minimizer_runs,
    expand_runs_to_nodes,
)
from forgemart.operators.joins import LookupTable, with_key_aggregates
from forgemart.sources.scratch import materialize, materialize_step

WINDOW_WORDS = 35
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the maximal word spans covered by repeated windows: ``doc_id``, ``start``, ``end``.

    Words are split on ASCII whitespace and compared without normalization. Offsets are zero-based
    and ``end`` is exclusive. A window is repeated if the same words occur at any other position,
    in the same text or in another row, including a duplicate row. Rows with the same ID and text
    are reported once.
    """
    return _find_spans_by_doc(docs, window).select(
        extract_doc_id("doc").alias("doc_id"), inline("removed")
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove all spans reported by ``find_repeated_spans`` from ``text``.

    Adds the spans as ``removed`` and their total word count as ``n_removed``. Each word is removed
    with its trailing whitespace. Texts with no repeated spans, including nulls, are unchanged.
    """
    spans = LookupTable(_find_spans_by_doc(docs, window), 24 * size("removed"))
    removed = coalesce("removed", array().cast(_SPANS_TYPE))
    zero = lit(0).cast("long")
    return attach(docs, spans.rows).withColumns(
        {
            "text": when(size(removed) > 0, _remove_spans(removed)).otherwise(
                col("text")
            ),
            "removed": removed,
            "n_removed": aggregate(
                removed, zero, lambda acc, span: acc + span.end - span.start
            ),
        }
    )


def _find_spans_by_doc(docs: DataFrame, window: int) -> DataFrame:
    """Return the sorted ``removed`` spans for each ``doc`` that has repeated spans."""
    if window < 2:
        raise ValueError("A window needs two words or more")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    words_per_node = window - 1
    # Each step's input is retained only until its output is materialized.
    build_nodes = partial(
        materialize_step, spark, lambda: _find_candidate_nodes(texts, words_per_node)
    )
    build_junctions = partial(
        materialize_step, spark, lambda: _find_junctions(build_nodes())
    )
    build_paths = partial(
        materialize_step,
        spark,
        lambda: _build_junction_paths(texts, build_junctions(), words_per_node),
    )
    return materialize_step(spark, lambda: _confirm_repeated_spans(build_paths()))


def _find_branching_runs(texts: DataFrame, words_per_node: int) -> DataFrame:
    """Return the minimizer runs that may contain a junction."""

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield _with_doc_keys(
                chunk, find_minimizer_runs(WordBatch(chunk["text"]), words_per_node)
            )

    output_schema = (
        f"doc {DOC_KEY_TYPE}, start int, nodes int, minimizer bigint, context bigint"
    )
    runs = materialize(texts.mapInArrow(find_runs, output_schema))
    is_branching = (count("*") > 1) & _is_branch_or_boundary("context")
    return with_key_aggregates(runs, ["minimizer"], spread="doc", having=is_branching)


def _find_candidate_nodes(texts: DataFrame, words_per_node: int) -> DataFrame:
    """Return each candidate junction occurrence with its ``before`` and ``after`` word hashes."""

    def expand_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            row_indices = np.repeat(
                np.arange(len(chunk)), pc.list_value_length(chunk["marks"])
            )
            starts, lengths = (
                field.to_numpy() for field in chunk["marks"].flatten().flatten()
            )
            words = WordBatch(chunk["text"])
            yield _with_doc_keys(
                chunk,
                expand_runs_to_nodes(
                    words, words_per_node, row_indices, starts, lengths
                ),
            )

    output_schema = (
        f"doc {DOC_KEY_TYPE}, start int, node bigint, before bigint, after bigint"
    )
    runs = _find_branching_runs(texts, words_per_node)
    return _attach_positions(texts, runs, "start", "nodes").mapInArrow(
        expand_runs, output_schema
    )


def _find_junctions(nodes: DataFrame) -> DataFrame:
    is_junction = (count("*") > 1) & (
        _is_branch_or_boundary("before") | _is_branch_or_boundary("after")
    )
    return with_key_aggregates(nodes, ["node"], spread="doc", having=is_junction).drop(
        "before"
    )


def _build_junction_paths(
    texts: DataFrame, junctions: DataFrame, words_per_node: int
) -> DataFrame:
    """Return the span and ``digest`` of each junction-to-junction path with a repeated first edge."""
    path_schema = pa.schema(
        {"start": pa.int32(), "end": pa.int32(), "digest": pa.binary()}
    )

    def hash_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            row_indices, paths = [], []
            encoded_texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            for row_index, (text, doc_junctions) in enumerate(
                zip(encoded_texts, chunk["marks"].to_pylist())
            ):
                words = text.split()
                for junction, next_junction in pairwise(doc_junctions):
                    if junction["repeated"]:
                        start = junction["start"]
                        end = next_junction["start"] + words_per_node
                        digest = hashlib.blake2b(
                            b" ".join(words[start:end]), digest_size=16
                        )
                        row_indices.append(row_index)
                        paths.append(
                            {"start": start, "end": end, "digest": digest.digest()}
                        )
            if paths:
                path_batch = pa.RecordBatch.from_pylist(paths, path_schema)
                yield path_batch.add_column(0, "doc", chunk["doc"].take(row_indices))

    output_schema = f"doc {DOC_KEY_TYPE}, start int, end int, digest binary"
    is_repeated = (count("*") > 1) & (col("after") != TEXT_BOUNDARY)
    edges = with_key_aggregates(
        junctions, ["node", "after"], "doc", lit(True), repeated=is_repeated
    )
    return _attach_positions(texts, edges, "start", "repeated").mapInArrow(
        hash_paths, output_schema
    )


def _confirm_repeated_spans(paths: DataFrame) -> DataFrame:
    return (
        with_key_aggregates(paths, ["digest"], spread="doc", having=count("*") > 1)
        .groupBy("doc")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("paths"))
        .select("doc", let(col("paths"), _merge_spans).alias("removed"))
    )


def _attach_positions(
    texts: DataFrame, positions: DataFrame, *fields: str
) -> DataFrame:
    """Inner-join each text to its distinct positions, collected into a sorted ``marks`` array."""
    sorted_positions = sort_array(collect_set(struct(*fields))).alias("marks")
    return texts.join(positions.groupBy("doc").agg(sorted_positions), "doc")


def _is_branch_or_boundary(hash_col: str) -> Column:
    """Return whether a group's hashes differ or mark a text boundary."""
    return (F.min(hash_col) != F.max(hash_col)) | (F.min(hash_col) == TEXT_BOUNDARY)


def _with_doc_keys(
    chunk: pa.RecordBatch, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Build a record batch from ``columns``, replacing ``row`` indices with document keys."""
    return pa.record_batch({"doc": chunk["doc"].take(columns.pop("row")), **columns})


def _merge_spans(paths: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    opening_paths = F.filter(paths, lambda path, i: has_gap(get(paths, i - 1), path))
    closing_paths = F.filter(paths, lambda path, i: has_gap(path, get(paths, i + 1)))
    return arrays_zip(opening_paths["start"], closing_paths["end"]).cast(_SPANS_TYPE)


def _remove_spans(spans: Column) -> Column:
    """Return ``text`` with the words in ``spans`` removed."""

    def rebuild_text(tokens: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(size(tokens)))
        retained_slices = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return concat_ws(
            "", regexp_extract("text", r"^\s*", 0), flatten(retained_slices)
        )

    return let(
        regexp_extract_all(sanitized_text(), lit(WORD + r"\s*"), 0), rebuild_text
    )
