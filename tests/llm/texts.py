"""Helpers for building small synthetic test corpora."""

import random

from forgemart.sources.tables import inline_table

SYLLABLES = "ka lo mi ren tu sa vel od pé ür ni gra".split()

# Null, empty, blank and single-word texts, a null ID, a duplicate ID and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "x" * 5_000),
    (None, "a text that has no id at all"),
    (9005, "one of two texts under a single id"),
    (9005, "the other of them, which is not like it"),
    (9006, "a row that was delivered twice 😀"),
    (9006, "a row that was delivered twice 😀"),
]


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(words, seed, n_edits):
    """Return a copy of the words with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        new_words = [f"new{seed}x{i}"]
        words[pos : pos + 1] = rng.choice([new_words, [], new_words + [words[pos]]])
    return words


def make_documents_df(spark, rows, n_partitions=3):
    return inline_table(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df, *names):
    """Add columns of an unexpected type whose names collide with those the operators use."""
    return df.selectExpr("*", *(f"map('mine', 1) AS `{name}`" for name in names))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
