"""Detect license names and notices in documents without Python UDFs.

Each text is split into overlapping *blocks* twice the length of the longest template, so every
notice fits entirely within a block. Blocks and templates are tokenized into word bigrams. A block
matches a template if it contains enough of the template's tokens, which tolerates changed names,
years and line breaks. Words are split on non-alphanumeric ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from forgemart.functions.binding import let
from forgemart.llm.columns import attach, doc_key, extract_doc_id, sanitized_text, words
from forgemart.llm.containment import containment_join
from forgemart.llm.license_texts import NAME_PHRASES, TEMPLATES, LicenseTemplate
from forgemart.operators.joins import LookupTable
from forgemart.sources.scratch import materialize
from forgemart.sources.tables import inline_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_CONTAINMENT = 0.8


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return each (block, template) pair whose token containment is at least ``threshold``.

    The columns are ``doc_id``, ``block_start`` (word offset), ``template`` (index), ``label``,
    ``containment`` and ``has_name``. Rows with the same id and text are reported once.
    """
    notices = _match_notices(docs, templates, threshold)
    return notices.select(
        extract_doc_id("doc").alias("doc_id"), *notices.drop("doc").columns
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = NAME_PHRASES,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``licenses`` and ``containment`` columns.

    ``mentions`` lists the starting ``word`` offset and ``label`` of each match of ``phrases``.
    ``licenses`` holds the sorted, distinct labels of mentions and notices. ``containment`` is the
    score of the best-matching notice, or 0 if there is none. Null text is treated as empty, and
    duplicate rows get identical results.
    """
    notices_by_doc = (
        _match_notices(docs, templates, threshold)
        .filter("has_name")
        .groupBy("doc")
        .agg(
            collect_set("label").alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    with_notices = attach(
        docs.drop("n_words", "mentions"),
        LookupTable(notices_by_doc, 32 * size("licenses")).rows,
    )
    labels = array_union("mentions.label", coalesce("licenses", array()))
    mentions = inline(
        let(_lowercase_words(), lambda doc_words: _find_mentions(doc_words, phrases))
    )
    return with_notices.select("*", mentions).withColumns(
        {
            "licenses": sort_array(labels),
            "containment": coalesce("containment", lit(0.0)),
        }
    )


def _match_notices(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    spark = docs.sparkSession
    text_bigrams = [_word_bigrams(template.text) for template in templates]
    name_bigrams = [_word_bigrams(template.name) for template in templates]
    if not templates or not all(
        name and name <= text for name, text in zip(name_bigrams, text_bigrams)
    ):
        raise ValueError(
            "Each template needs a name of two words or more that is part of its text"
        )
    token_ids = {
        bigram: token for token, bigram in enumerate(sorted(set().union(*text_bigrams)))
    }
    stride = max(len(_split_words(template.text)) for template in templates)

    blocks = materialize(_tokenize_blocks(docs, token_ids, stride))
    matches = containment_join(
        blocks, [[token_ids[b] for b in bigrams] for bigrams in text_bigrams], threshold
    )
    template_metadata = inline_table(
        spark,
        [
            (i, t.label, [token_ids[bigram] for bigram in name_bigrams[i]])
            for i, t in enumerate(templates)
        ],
        "pattern int, label string, name array<int>",
    )
    return matches.join(broadcast(template_metadata), "pattern").select(
        "doc",
        (col("block") * stride).alias("block_start"),
        col("pattern").alias("template"),
        "label",
        "containment",
        (size(array_except("name", "tokens")) == 0).alias("has_name"),
    )


def _tokenize_blocks(
    docs: DataFrame, token_ids: Mapping[str, int], stride: int
) -> DataFrame:
    """Return the template ``tokens`` found in each ``block``, omitting blocks with none."""

    def build_bigrams(doc_words: Column) -> Column:
        return transform(
            doc_words, lambda word, pos: concat(word, lit(" "), get(doc_words, pos + 1))
        )

    vocabulary = inline_table(
        docs.sparkSession, token_ids.items(), "pair string, token int"
    )
    last_block = floor(col("at") / stride)
    return (
        docs.select(doc_key().alias("doc"), "text")
        .select(
            "doc",
            posexplode(let(_lowercase_words(), build_bigrams)).alias("at", "pair"),
        )
        .join(broadcast(vocabulary), "pair")
        .select(
            "doc", "token", explode(array(last_block - 1, last_block)).alias("block")
        )
        .filter(col("block") >= 0)
        .groupBy("doc", "block")
        .agg(collect_set("token").alias("tokens"))
    )


def _find_mentions(doc_words: Column, phrases: Mapping[str, str]) -> Column:
    """Return a single-element array holding a struct of ``n_words`` and ``mentions``."""

    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, pos: Column) -> Column:
            candidate = F.slice(doc_words, pos + 1, len(phrase))
            mention = struct(pos.cast("long").alias("word"), lit(label).alias("label"))
            return when((word == phrase[0]) & (candidate == lit(phrase)), mention)

        has_first_word = array_contains(doc_words, phrase[0])
        return when(
            has_first_word, array_compact(transform(doc_words, match_at))
        ).otherwise(empty)

    empty = array().cast("array<struct<word: bigint, label: string>>")
    mentions = concat(
        empty,
        *(
            find_phrase(_split_words(phrase), label)
            for phrase, label in phrases.items()
        ),
    )
    n_words = size(doc_words).cast("long").alias("n_words")
    return array(struct(n_words, sort_array(mentions).alias("mentions")))


def _lowercase_words() -> Column:
    return words(translate(sanitized_text(), ascii_uppercase, ascii_lowercase), WORD)


def _split_words(text: str) -> list[str]:
    return re.findall(
        WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _word_bigrams(text: str) -> set[str]:
    return {" ".join(pair) for pair in pairwise(_split_words(text))}
