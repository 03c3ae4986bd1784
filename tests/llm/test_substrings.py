"""Tests that de Bruijn graph compaction removes exactly the words covered by repeated n-grams."""

import hashlib
import random

import pytest

from forgemart.llm import queries, substrings
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def kept_words(texts, window):
    for text, repeated_positions in zip(
        texts, brute_force.repeated_word_positions(texts, window)
    ):
        words = brute_force.words(text)
        yield [
            word for pos, word in enumerate(words) if pos not in repeated_positions
        ], len(repeated_positions)


def assert_matches_brute_force(docs_df, rows, window):
    actual = substrings.remove_repeated_spans(docs_df, window).collect()
    expected = kept_words([text for _, text in rows], window)
    assert sort_rows(
        (r.doc_id, brute_force.words(r.text), r.n_removed) for r in actual
    ) == sort_rows((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


def test_query_matches_brute_force(spark, data_dir, corpus):
    expected = [
        (
            doc["doc_id"],
            len(retained) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc, (retained, n_removed) in zip(
            corpus, kept_words([doc["text"] for doc in corpus], 35)
        )
    ]
    assert sorted(
        queries.repeated_passage_removal(spark, data_dir).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 70), (7, 3), (12, 2)])
def test_dense_graphs_with_cycles(spark, window, vocabulary):
    rng = random.Random(window)
    words = [f"w{n}" for n in range(vocabulary)]
    rows = [(n, " ".join(rng.choices(words, k=rng.randint(0, 50)))) for n in range(150)]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, window)


def test_edge_case_rows_frequent_passages_and_window_boundaries(spark, at_scale):
    passage = generate_words("hot", 90)
    long_doc_words = generate_words("long", 30_000)
    texts = [
        f"{generate_text(n, n)} {' '.join(apply_random_edits(passage, n, n % 3))} end{n}"
        for n in range(40)
    ]
    texts += [
        f"a{n} {generate_text(size, size)} b{n}"
        for size in (134, 34, 35, 36)
        for n in range(2)
    ]
    texts += [generate_text("whole", 35)] * 2 + [generate_text("short", 34)] * 2
    texts += ["p " * 35, "q " * 36, "r s " * 90]
    texts += [
        " ".join(long_doc_words),
        "\n\t".join(apply_random_edits(long_doc_words, 1, 20)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        *[(None, generate_text("twice", 40))] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "doc", "removed", "start", "marks"
    )
    assert_matches_brute_force(docs_df, rows, 35)


def test_spans_are_maximal_and_whitespace_is_preserved(spark):
    docs_df = make_documents_df(
        spark, [(1, "  keep\tthis a b c d\nand  that\n"), (2, "x a b c y b c d")]
    )
    spans = substrings.find_repeated_spans(docs_df, window=3).collect()
    assert sorted(spans) == [(1, 2, 6), (2, 1, 4), (2, 5, 8)]
    cleaned = (
        substrings.remove_repeated_spans(docs_df, window=3)
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(cleaned) == [(1, "  keep\tthis and  that\n"), (2, "x y ")]
