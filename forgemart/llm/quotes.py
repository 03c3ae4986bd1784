"""Column expressions for splitting a message into original and quoted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from forgemart.functions.binding import let

QUOTE_MARKS = r"^[ \t]*>[> \t]*"
ATTRIBUTION = r"(?i)\b(wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$"
CODE_FENCE = r"\r?\n(?=```)"
SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"
# Shorter passages are too ambiguous to match to a source message.
MIN_PASSAGE_CHARS = 8


def parse_quoted_lines(text: Column) -> Column:
    """Parse a message into lines with a quote ``depth`` and a ``body`` without the quote prefix.

    Unquoted lines and lines in fenced code blocks have depth 0. Attribution lines that introduce
    a quote, such as "Kim wrote:", are dropped.
    """

    def parse_segment(segment: Column, index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            prefix = when(
                index % 2 == 0, regexp_extract(line, QUOTE_MARKS, 0)
            ).otherwise("")
            return let(
                prefix,
                lambda prefix: struct(
                    regexp_count(prefix, lit(">")).alias("depth"),
                    substr(line, length(prefix) + 1).alias("body"),
                ),
            )

        return transform(split(segment, r"\r?\n"), parse_line)

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            next_line = when(next_line["body"] == "", get(lines, index + 2)).otherwise(
                next_line
            )
            is_attribution = (next_line["depth"] > line["depth"]) & line["body"].rlike(
                ATTRIBUTION
            )
            return ~coalesce(is_attribution, lit(False))

        return F.filter(lines, is_content)

    segments = split(concat(lit("\n"), text), CODE_FENCE)
    return let(flatten(transform(segments, parse_segment)), drop_attributions)


def strip_quotes(lines: Column) -> Column:
    """Return the message text without quoted lines or leading and trailing empty lines."""
    unquoted_lines = F.filter(lines, lambda line: line["depth"] == 0)
    return btrim(array_join(unquoted_lines["body"], "\n"), lit("\n"))


def extract_passages(lines: Column) -> Column:
    """Return ``depth``, ``hash`` and ``chars`` for each distinct sentence and line in a message.

    Case, punctuation and whitespace are normalized. Sentences match rewrapped quotes, while lines
    match quotes from text with no sentence boundaries.
    """

    def extract_at_depth(depth: Column) -> Column:
        def fingerprint(passage: Column) -> Column:
            passage_hash = xxhash64(passage).alias("hash")
            n_chars = length(passage).alias("chars")
            return struct(depth.alias("depth"), passage_hash, n_chars)

        bodies = transform(
            lines, lambda line: when(line["depth"] == depth, line["body"])
        )
        passages = concat(split(array_join(bodies, "\n", ""), SENTENCE_END), bodies)
        normalized = array_distinct(transform(passages, _normalise_passage))
        return transform(
            F.filter(normalized, lambda p: length(p) >= MIN_PASSAGE_CHARS), fingerprint
        )

    return flatten(transform(array_distinct(lines["depth"]), extract_at_depth))


def _normalise_passage(passage: Column) -> Column:
    return trim(regexp_replace(lower(passage), r"[^\p{L}\p{N}]+", " "))
