"""Text measures used by quality rules. Each is a count computed from the text and its words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from forgemart.functions.binding import let
from forgemart.llm.columns import WORD

REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
LETTERLESS_WORD = r"(?:^|\s)[^\s\p{L}]++(?!\S)"
CAPITALS = r"\p{Lu}{2}\S*+"


def repeated_lines(text: Column) -> Column:
    """Count lines that duplicate an earlier line, ignoring lines without words."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count words covered by an n-gram of length ``window`` that occurs more than once.

    Each n-gram is packed into one integer for sorting, with its hash in the high bits and its
    position in the low bits. Only n-grams that share a hash are then compared as text, so the count
    is exact and most documents need no string comparisons.
    """

    def pack_ngram(_: Column, pos: Column) -> Column:
        ngram_hash = F.hash(*(words[pos + offset] for offset in range(window)))
        return shiftleft(ngram_hash.cast("long"), 32) + pos

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(" ", F.slice(words, pos + 1, window))
        return struct(text.alias("run"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(pos: Column, index: Column) -> Column:
            return least(pos - get(starts, index - 1), lit(window))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    ngrams = transform(
        F.slice(words, 1, greatest(size(words) - window + 1, lit(0))), pack_ngram
    )
    candidates = _filter_shared_prefixes(ngrams, lambda packed: shiftright(packed, 32))
    duplicates = _filter_shared_prefixes(
        transform(candidates, unpack_ngram), lambda ngram: ngram["run"]
    )
    return let(sort_array(duplicates["at"]), count_covered_words)


def _filter_shared_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items that share a sort-key prefix with at least one other item."""

    def filter_adjacent_matches(sorted_items: Column) -> Column:
        def has_adjacent_match(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            prefix = get_prefix(item)
            return (prefix == get_prefix(prev_item)) | (prefix == get_prefix(next_item))

        return F.filter(sorted_items, has_adjacent_match)

    return let(sort_array(items), filter_adjacent_matches)


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit(SYMBOL)),
    "n_dup_lines": lambda text, words: repeated_lines(text),
    "n_repeat_words": lambda text, words: repeated_words(words),
    "n_lines": lambda text, words: size(split(text, "\n")),
    "n_letterless_words": lambda text, words: regexp_count(text, lit(LETTERLESS_WORD)),
    "n_capital_words": lambda text, words: regexp_count(text, lit(CAPITALS)),
}
