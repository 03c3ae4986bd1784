"""Tests for license detection and the underlying set containment join."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from forgemart.llm import licenses, queries
from forgemart.llm.containment import containment_join
from forgemart.llm.license_texts import NAME_PHRASES, TEMPLATES
from forgemart.sources.tables import inline_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def mentions(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [(phrase.split(), label) for phrase, label in NAME_PHRASES.items()]
    return len(words), [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("tenths", [3, 7, 8, 10])
def test_containment_join_matches_brute_force(spark, tenths):
    rng = random.Random(tenths)
    patterns = [rng.sample(range(24), rng.randint(3, 12)) for _ in range(12)] + [
        list(range(24))
    ]
    token_sets = [(n, rng.sample(range(24), rng.randint(0, 24))) for n in range(300)]
    tokens_df = inline_table(spark, token_sets, "n int, tokens array<int>")
    actual = containment_join(tokens_df, patterns, tenths / 10).drop("tokens").collect()
    assert sort_rows(actual) == sort_rows(
        (n, pattern_id, overlap / len(pattern))
        for n, tokens in token_sets
        for pattern_id, pattern in enumerate(patterns)
        if 10 * (overlap := len(set(tokens) & set(pattern))) >= tenths * len(pattern)
    )


def test_query_matches_python_reference(spark, data_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.license_labels(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(corpus)
    for doc in corpus:
        (n_words, matches), row = mentions(doc["text"]), rows_by_id[doc["doc_id"]]
        first_last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
        mentioned_labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            n_words,
            len(matches),
            *first_last_pos,
            ",".join(mentioned_labels),
        )
        assert (
            set(mentioned_labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )
        if "Licensed under CC BY-NC" in doc["text"]:
            assert "cc-by-nc" in row.labels and row.score == 1
        if not re.search("(?i)licen|reserved|cc.by", doc["text"]):
            assert (row.labels, row.score) == ("", 0)


def test_finds_notices_at_any_offset_without_confusing_related_licenses(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(0, 70, 9)]
    rows = [
        (
            n,
            "\n * ".join(
                [
                    generate_text(n, offset),
                    *template.text.upper().split(),
                    generate_text(n, 50),
                ]
            ),
        )
        for n, (template, offset) in enumerate(cases)
    ]
    actual = (
        licenses.find_notices(make_documents_df(spark, rows))
        .filter("has_name")
        .collect()
    )
    expected = {(n, template.label) for n, (template, _) in enumerate(cases)}
    assert {(row.doc_id, row.label) for row in actual} == expected
    assert {
        (row.doc_id, row.label) for row in actual if row.containment == 1
    } == expected


def test_scans_edge_case_rows_and_reworded_notice(spark):
    reworded = next(t.text for t in TEMPLATES if t.label == "bsd").replace(
        "permitted", "allowed"
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 40_000)} {reworded}"),
        (2, "CC-BY cc_by cc by MIT License; mit\xa0license, MİT license"),
    ]
    conflicting_columns = "doc", "mentions", "licenses", "at", "pair"
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), *conflicting_columns
    )
    actual = licenses.scan_licenses(docs_df).collect()
    assert sort_rows(
        (r.doc_id, r.n_words, list(map(tuple, r.mentions))) for r in actual
    ) == sort_rows((doc_id, *mentions(text)) for doc_id, text in rows)
    assert {r.doc_id: r.licenses for r in actual if r.licenses} == {
        1: ["bsd"],
        2: ["cc-by", "mit"],
    }
    assert [r.containment for r in actual if r.containment] == [0.9]
