"""Detect copied or paraphrased benchmark items in training documents.

Every passage of the corpus is compared with the items in a latent semantic space. Where cosine
similarity is high, the words around the passage are aligned with the item and searched for its
answer. The corpus is scanned three times and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from forgemart.llm.alignment import lcs_length
from forgemart.llm.arrays import WordBatch, chunks
from forgemart.llm.columns import (
    DOC_KEY_TYPE,
    attach,
    extract_doc_id,
    select_keyed_texts,
    sanitized_text,
)
from forgemart.llm.latent import (
    BLOCK_WORDS,
    LatentIndex,
    Passages,
    count_block_frequencies,
    fit_latent_index,
)
from forgemart.operators.joins import LookupTable
from forgemart.operators.relational import union_all
from forgemart.sources.scratch import materialize_and_measure
from forgemart.sources.tables import inline_table

# Longer items are split into evenly sized parts, which are matched independently.
MAX_PART_WORDS = 3 * BLOCK_WORDS
# Larger benchmarks are processed in batches to limit how much data is collected and broadcast.
BENCHMARK_BYTES_PER_PORTION = 4 << 20

_EVIDENCE_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "near_word": pa.int64(),
    }
)
_LEAK_SCHEMA = f"doc {DOC_KEY_TYPE}, item_id bigint, overlap double, has_answer boolean, near_word bigint"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings that determine when a passage counts as a leak of a benchmark item.

    *Overlap* is the fraction of an item part found in order near the passage, with gaps allowed
    (longest common subsequence). A leak requires ``min_overlap``, or ``paraphrase_overlap`` plus
    the exact answer. Items shorter than ``min_item_words`` are skipped, as they would match by
    chance. A higher ``rank`` gives fewer false-positive candidates, and a lower ``min_cosine``
    finds looser paraphrases.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    min_item_words: int = 8


@dataclass(frozen=True)
class _BenchmarkPart:
    item_id: int | None
    item_words: int
    words: np.ndarray
    answer: bytes


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the strongest evidence for each pair of a ``docs`` row and an item it leaks.

    ``benchmark`` has ``item_id``, ``text`` and, optionally, ``answer``. The result has ``doc_id``,
    ``item_id``, ``overlap``, ``has_answer`` and ``near_word``, the passage's word offset. Case and
    punctuation are ignored. Null texts and answers are treated as empty and never match. Items with
    the same id, including null, are reported as one.
    """
    return _find_keyed_leaks(docs, benchmark, config).select(
        extract_doc_id("doc").alias("doc_id"), *_EVIDENCE_SCHEMA.names
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` and the maximum ``overlap`` (0 if clean)."""
    leaks_by_doc = (
        _find_keyed_leaks(docs, benchmark, config)
        .groupBy("doc")
        .agg(
            lit(True).alias("contaminated"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
        )
    )
    defaults = {"contaminated": lit(False), "item_ids": array(), "overlap": lit(0.0)}
    flagged = attach(docs, LookupTable(leaks_by_doc, 8 * size("item_ids")).rows)
    return flagged.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that leak a benchmark item, leaving the others unchanged."""
    contaminated_keys = LookupTable(
        _find_keyed_leaks(docs, benchmark, config).select("doc").distinct()
    )
    return attach(docs, contaminated_keys.rows, "left_anti")


def _find_keyed_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    texts = select_keyed_texts(docs)
    frequencies = count_block_frequencies(texts)
    leak_dfs = [inline_table(docs.sparkSession, [], _LEAK_SCHEMA)]
    for items in _batch_benchmark_items(benchmark):
        if parts := _split_items(items, config.min_item_words):
            index = fit_latent_index(
                texts, frequencies, [p.words for p in parts], config.rank
            )
            leak_dfs.append(_search_corpus(texts, index, parts, config))
    return union_all(leak_dfs)


def _batch_benchmark_items(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield deduplicated benchmark items in batches of bounded size."""
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitized_text().alias("text"),
        make_valid_utf8(coalesce(answer, lit(""))).alias("answer"),
    )
    total_bytes = F.sum(octet_length("text") + octet_length("answer") + 8)
    items, metrics = materialize_and_measure(items.distinct(), size=total_bytes)
    num_batches = ceil((metrics["size"] or 0) / BENCHMARK_BYTES_PER_PORTION)
    for batch_idx in range(num_batches):
        batch = items.filter(
            pmod(xxhash64(*items.columns), num_batches) == batch_idx
        ).toArrow()
        yield batch.sort_by([(name, "ascending") for name in items.columns])


def _split_items(items: pa.Table, min_words: int) -> list[_BenchmarkPart]:
    texts, answers = (
        WordBatch(items[name], folded=True) for name in ("text", "answer")
    )
    return [
        _BenchmarkPart(item_id, len(words), part, answer.tobytes())
        for item_id, words, answer in zip(
            items["item_id"].to_pylist(),
            np.split(texts.hashes, texts.bounds[1:-1]),
            np.split(answers.hashes, answers.bounds[1:-1]),
        )
        if len(words) >= max(min_words, 1)
        for part in np.array_split(words, ceil(len(words) / MAX_PART_WORDS))
    ]


def _search_corpus(
    texts: DataFrame,
    index: LatentIndex,
    parts: list[_BenchmarkPart],
    config: LeakSearchConfig,
) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = WordBatch(chunk["text"], folded=True)
            passages = Passages(words.hashes, words.counts)
            best_evidence: dict[tuple[int, int | None], dict] = {}
            for passage_idx, part_idx in index.candidates(passages, config.min_cosine):
                row, part = passages.text[passage_idx], parts[part_idx]
                best_score = _evidence_sort_key(best_evidence.get((row, part.item_id)))
                if best_score < (1.0, bool(part.answer)):
                    text = words.hashes[words.bounds[row] : words.bounds[row + 1]]
                    evidence = _find_leak_evidence(
                        text, passages.first_word[passage_idx], part, config
                    )
                    if _evidence_sort_key(evidence) > best_score:
                        best_evidence[row, part.item_id] = evidence
            if best_evidence:
                leaks = pa.RecordBatch.from_pylist(
                    list(best_evidence.values()), _EVIDENCE_SCHEMA
                )
                yield leaks.add_column(
                    0, "doc", chunk["doc"].take([row for row, _ in best_evidence])
                )

    return texts.mapInArrow(search_partition, _LEAK_SCHEMA)


def _find_leak_evidence(
    text: np.ndarray, start: int, part: _BenchmarkPart, config: LeakSearchConfig
) -> dict | None:
    """Return evidence that the passage at word offset ``start`` leaks ``part``, or None."""

    def get_context(margin: int) -> np.ndarray:
        return text[max(0, start - margin) : start + 2 * BLOCK_WORDS + margin]

    part_length = len(part.words)
    overlap = (
        lcs_length(part.words.tolist(), get_context(part_length).tolist()) / part_length
    )
    answer_margin = 2 * part.item_words + len(part.answer) // text.itemsize
    has_answer = (
        bool(part.answer) and part.answer in get_context(answer_margin).tobytes()
    )
    if overlap < (config.paraphrase_overlap if has_answer else config.min_overlap):
        return None
    return dict(zip(_EVIDENCE_SCHEMA.names, (part.item_id, overlap, has_answer, start)))


def _evidence_sort_key(evidence: dict | None) -> tuple[float, bool]:
    return (evidence["overlap"], evidence["has_answer"]) if evidence else (0.0, False)
