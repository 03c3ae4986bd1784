"""Tests that edit-distance line deduplication has no false negatives or false positives."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, levenshtein

from forgemart.llm import edit_distance, line_dedup
from forgemart.sources.tables import inline_table
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "text", "n_lines", "n_exact_lines", "n_near_lines")


def with_typos(rng, text, count):
    for _ in range(count):
        pos = rng.randrange(len(text))
        new_char = rng.choice("abé😀")
        text = (
            text[:pos]
            + rng.choice([new_char, "", new_char + text[pos]])
            + text[pos + 1 :]
        )
    return text


def expected_rows(rows, max_edits=2, min_chars=30):
    def is_near_duplicate(line, other):
        shorter_len, longer_len = sorted([len(line), len(other)])
        is_candidate = (
            shorter_len >= min_chars and longer_len - shorter_len <= max_edits
        )
        return is_candidate and brute_force.edit_distance(line, other) <= max_edits

    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        retained_lines = []
        n_exact = 0
        for line in lines:
            stripped = line.strip(" \t\v\f\r")
            if stripped and stripped in seen:
                n_exact += 1
            elif not any(is_near_duplicate(stripped, other) for other in seen):
                retained_lines.append(line)
            seen.add(stripped)
        yield doc_id, "\n".join(retained_lines), len(lines), n_exact, len(lines) - len(
            retained_lines
        ) - n_exact


@pytest.mark.parametrize("max_edits", range(edit_distance.MAX_EDITS + 1))
def test_segment_keys_prefilter_and_automaton_agree_with_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("abé😀", k=rng.randint(12, 90))) for _ in range(1_500)]
    pairs = [(text, with_typos(rng, text, rng.randint(0, 6))) for text in texts]
    pairs += [
        (generate_text(n, 30), generate_text(f"other{n}", 30)) for n in range(1, 20)
    ]
    a, b = col("a"), col("b")
    keys = [edit_distance.segment_keys(side, max_edits) for side in (a, b)]
    index_a, index_b = (F.slice(side_keys, 1, max_edits + 1) for side_keys in keys)
    parities = [edit_distance.bigram_parities(side) for side in (a, b)]
    results = inline_table(spark, pairs, "a string, b string").select(
        levenshtein(a, b) <= max_edits,
        edit_distance.is_within_edit_distance(a, b, max_edits),
        arrays_overlap(index_a, keys[1]) | arrays_overlap(index_b, keys[0]),
        edit_distance.may_be_within_edit_distance(*parities, max_edits),
    )
    results = set(map(tuple, results.collect()))
    assert {result for result in results if result[0] or result[1]} == {(True,) * 4}
    assert (False,) * 4 in results


def corpus_with_typos():
    rng = random.Random(7)
    base_lines = [generate_text(n, 9)[: 26 + 3 * n] for n in range(8)] + [
        "ok",
        "",
        "  ",
    ]
    base_lines += [base_lines[6]] * 6

    def generate_line():
        text = rng.choice(base_lines)
        indent = rng.choice(["", " ", "\t"])
        return indent + with_typos(rng, text, rng.randint(0, 3) * (len(text) > 9))

    return [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 9))))
        for n in range(50)
    ]


def test_dedup_lines_matches_brute_force(spark):
    rows = corpus_with_typos()
    actual = (
        line_dedup.dedup_lines(make_documents_df(spark, rows))
        .select(*COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected_rows(rows))
    assert sum(row.n_near_lines for row in actual) > 20


def test_sharding_skewed_segment_keys_preserves_results(spark, monkeypatch, at_scale):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 6)
    rows = corpus_with_typos()
    actual = (
        line_dedup.dedup_lines(make_documents_df(spark, rows), max_edits=3)
        .select(*COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected_rows(rows, max_edits=3))


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = generate_text(3, 20_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_line),
        (2, long_line[:-1] + "#"),
        (3, long_line[:-5] + "%%%%%"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "doc", "line", "place", "n_near_lines"
    )
    actual = (
        line_dedup.dedup_lines(docs_df)
        .select("doc_id", "text", "n_near_lines")
        .collect()
    )
    expected = [
        (2, "", 1) if doc_id == 2 else (doc_id, text, 0) for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
