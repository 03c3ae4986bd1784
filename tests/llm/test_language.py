"""Tests for rank-order language profiles against a Python reference and held-out documents."""

import re
import zlib
from collections import Counter

import pytest

from forgemart.llm import language, queries
from forgemart.sources.tables import inline_table
from tests.llm.brute_force import windows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED = [
    ("en", "The weather is nice, and the children think that they will go out."),
    ("en", "What is the thing over there?"),
    ("de", "Das Wetter ist schön, und die Kinder wollen nach draußen gehen."),
    ("ru", "Погода хорошая, и дети хотят пойти гулять."),
    ("none", "123 ..."),
    ("none", None),
    (None, "zzz zzz zzz"),
]


def ngram_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        "".join(ngram)
        for word in words
        for n in (1, 2, 3)
        for ngram in windows(word, n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def closest(text, size):
    doc_profile = ngram_profile([text or ""], size)
    if not doc_profile:
        return "und", 0

    def rank_distance(lang):
        lang_profile = ngram_profile(
            [text for label, text in LABELLED if label == lang], size
        )
        return sum(
            abs(rank - lang_profile.index(g)) if g in lang_profile else size
            for rank, g in enumerate(doc_profile)
        )

    best_lang = min(["de", "en", "ru"], key=rank_distance)
    return best_lang, pytest.approx(
        1 - rank_distance(best_lang) / (size * len(doc_profile))
    )


def test_predictions_match_python_reference(spark):
    texts = [
        "DIE KINDER",
        "дети",
        "they think",
        "42 😀 \u0301",
        "語",
        generate_text(1, 40_000),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    labelled_df = inline_table(spark, LABELLED, "lang string, text string")
    profiles = language.learn_profiles(labelled_df, 60)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "verdict", "lang"
    )
    actual = language.identify_languages(docs_df, profiles, 60).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.lang_pred, row.score) == closest(row.text, 60)
        assert row.verdict == {"mine": 1}


def test_language_is_undetermined_without_usable_training_data(spark):
    labelled_df = inline_table(spark, LABELLED[-3:], "lang string, text string")
    profiles = language.learn_profiles(labelled_df)
    predictions_df = language.identify_languages(
        make_documents_df(spark, [(1, "some text")]), profiles
    )
    assert predictions_df.collect() == [(1, "some text", "und", 0)]


def test_held_out_accuracy(spark, data_dir, corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus}
    actual = queries.predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)
