"""Queries that run each operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from forgemart.functions.binding import let
from forgemart.llm.chat import format_chats
from forgemart.llm.columns import sanitized_text, words
from forgemart.llm.decontamination import flag_contaminated
from forgemart.llm.language import identify_languages, learn_profiles
from forgemart.llm.licenses import scan_licenses
from forgemart.llm.line_dedup import dedup_lines
from forgemart.llm.mixing import MixtureConfig, mix_sources
from forgemart.llm.near_duplicates import cluster_near_duplicates
from forgemart.llm.quality import REPEATED_WORDS, TOO_FEW_WORDS, evaluate_quality
from forgemart.llm.substrings import remove_repeated_spans
from forgemart.llm.token_files import read_token_files, write_token_files
from forgemart.sources.paths import SharedPath
from forgemart.sources.scratch import scratch_root

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Items with no explicit answer are completion tasks: the trailing words are used as the answer.
ANSWER_WORDS = 4

# Sources by domain. Unlisted sources default to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
MIXTURE_WEIGHTS = {
    "domain": {"web": 0.5, "books": 0.25, "news": 0.25},
    "lang": {"en": 4, "de": 2, "fr": 2, "es": 2, None: 0.1},
    "source": {None: 0.1},
}
MAX_EPOCHS = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, deriving the ``answer`` column if it is missing."""
    items = read(spark, data_dir, "benchmark")
    if "answer" in items.columns:
        return items
    last_words = F.slice(words(sanitized_text()), -ANSWER_WORDS, ANSWER_WORDS)
    return items.withColumn("answer", array_join(last_words, " "))


def build_mixture_config() -> MixtureConfig:
    """Build a config with ``MIXTURE_WEIGHTS`` and a token budget equal to the corpus size."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = {
        "domain": coalesce(*domain_cases, lit("web")),
        "lang": "lang",
        "source": "source",
    }
    return MixtureConfig(levels, MIXTURE_WEIGHTS, max_epochs=MAX_EPOCHS)


def round_trip_token_files(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``output_dir`` (scratch by default) and read back document metadata."""
    spark = docs.sparkSession
    output_dir = output_dir or str(
        SharedPath(spark, scratch_root(spark)).session_child()
    )
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_file, END_ID)
    return read_token_files(spark, output_dir, with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic measures per document, with flags for failing a base rule and passing all rules."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read(spark, data_dir, "documents"), report=report)
    base_failed = TOO_FEW_WORDS.rejects(evaluated) | REPEATED_WORDS.rejects(evaluated)
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's remaining text and duplicate line counts."""
    deduped = dedup_lines(read(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_exact_lines", "n_near_lines", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and maximum overlap."""
    flagged = flag_contaminated(
        read(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    return flagged.select("doc_id", "contaminated", n_items, "overlap")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum after a token file round trip."""
    return round_trip_token_files(read(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as transcripts in reply order, with quoted text removed."""
    return format_chats(read(spark, data_dir, "conversations"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and all licenses matched by name or notice."""
    mentioned_labels = sort_array(array_distinct("mentions.label"))
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(mentioned_labels, ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("containment").alias("score"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated spans and hash the remaining words."""

    def summarize(remaining_words: Column) -> Column:
        n_words = (size(remaining_words) + col("n_removed")).alias("n_words")
        digest = sha2(concat_ws(" ", remaining_words), 256).alias("kept_sha256")
        return array(struct(n_words, "n_removed", digest))

    deduped = remove_repeated_spans(read(spark, data_dir, "documents"))
    return deduped.select("doc_id", inline(let(words(sanitized_text()), summarize)))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training profiles on all but the ``held_out`` third."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled mixture, with one row per document for each epoch it appears in."""
    config = build_mixture_config()
    mixed = mix_sources(read(spark, data_dir, "documents"), config)
    domain = config.levels["domain"].alias("domain")
    return mixed.select("doc_id", domain, "lang", "source", "epoch", "draw", "n_tokens")
