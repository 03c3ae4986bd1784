"""Column expressions for documents, and helpers for joining results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    struct,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
# Replaces a null id in a document key, so that such documents sort last.
NULL_ID_SENTINEL = 2**63 - 1
ARROW_BATCH_BYTES = 4 << 20


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def words(text: Column, pattern: str = WORD) -> Column:
    """Tokenize text into words, splitting on ASCII whitespace by default."""
    return regexp_extract_all(text, lit(pattern), 0)


def doc_key() -> Column:
    """Build a key that sorts by id and distinguishes documents even with null or duplicate ids.

    Rows with the same id and text have the same key.
    """
    return struct(
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def extract_doc_id(key_col: str) -> Column:
    """Extract the document id from a document key column."""
    return nullif(col(key_col)["id"], lit(NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key, as ``doc``, and its full ``text`` as input for Python tasks.

    Also lowers the session's Arrow batch size, since each task holds several copies of a batch.
    """
    docs.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    return docs.select(doc_key().alias("doc"), sanitized_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results`` to ``docs``, matching its ``doc`` column to the document key."""
    join_key = unique_column_name(docs, "doc")
    base_df = docs.drop(*(name for name in results.columns if name != "doc"))
    return base_df.join(
        results.withColumnRenamed("doc", join_key), doc_key() == col(join_key), how
    ).drop(join_key)
