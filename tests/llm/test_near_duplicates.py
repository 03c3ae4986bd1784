"""Tests for Order MinHash near-duplicate clustering against brute-force pairwise comparison."""

import pyarrow as pa

from forgemart.llm import near_duplicates
from forgemart.llm.order_minhash import OrderMinHash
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


def make_near_duplicates(seed, n_docs, n_words, max_edits):
    words = generate_words(seed, n_words)
    return [
        " ".join(apply_random_edits(words, seed * 1000 + n, n % (max_edits + 1)))
        for n in range(n_docs)
    ]


def assert_clusters_are_complete(spark, texts):
    texts = dict(enumerate(texts))
    actual = near_duplicates.cluster_near_duplicates(
        make_documents_df(spark, texts.items())
    ).collect()
    cluster_by_doc = brute_force.copy_classes(texts)
    cluster_ids = list(cluster_by_doc.values())
    assert sort_rows(actual) == sort_rows(
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id != cluster_id)
        for doc_id, cluster_id in cluster_by_doc.items()
    )
    return cluster_by_doc


def test_clusters_match_brute_force_near_threshold(spark):
    words = generate_words(0, 400)
    chain = [" ".join(words[start : start + 200]) for start in range(0, 200, 20)]
    swapped = " ".join(words[100:200] + words[:100])
    repetitive = [
        "ab cd ef " * 60,
        "ab cd ef " * 30 + "gh " + "ab cd ef " * 30,
        "ab cd ef " * 5,
    ]
    short = ["Hello, World!", "hello world", "world hello", "?!", "?!", "!?", "", None]
    variants = [
        text
        for seed in range(1, 9)
        for text in make_near_duplicates(seed, 8, 30 * seed, 7)
    ]
    cluster_by_doc = assert_clusters_are_complete(
        spark, [*chain, swapped, *repetitive, *short, *variants]
    )
    assert [cluster_by_doc[n] for n in range(14)] == [0] * 10 + [10, 11, 11, 13]


def test_splits_large_cluster_into_blocks_without_losing_matches(
    spark, monkeypatch, at_scale
):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 5 * near_duplicates.MIN_TEXT_WEIGHT
    )
    monkeypatch.setattr(near_duplicates, "MAX_UNSORTED_BLOCKS", 8)
    texts = (
        make_near_duplicates(1, 90, 100, 5)
        + [generate_text(2, 50)] * 40
        + [generate_text(n, 50) for n in range(3, 20)]
    )
    assert len(set(assert_clusters_are_complete(spark, texts).values())) > 20


def test_keeps_one_row_per_cluster(spark):
    long_doc_words = generate_words(5, 40_000)
    original = " ".join(long_doc_words)
    near_duplicate = " ".join(apply_random_edits(long_doc_words, 1, 300))
    rows = [*EDGE_CASE_ROWS, (2, original), (3, near_duplicate), (None, original)]
    conflicting_columns = ("doc", "first", "count", "digest")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), *conflicting_columns
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == ["doc_id", "text", *conflicting_columns]
    expected = set(rows[:-2]) - {(9002, "")}
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_sketches_are_sensitive_to_order_and_multiplicity():
    minhash = OrderMinHash(shingle_words=1, sketches=300)
    words = [f"w{n}" for n in range(200)]
    word_lists = [words, words[:190], words[::-1], words * 3]
    shingles = minhash.shingles(
        pa.array([" ".join(word_list) for word_list in word_lists])
    )
    original, *others = map(minhash.sketch, shingles)
    truncated_sim, reversed_sim, tripled_sim = (
        (original == other).mean() for other in others
    )
    assert truncated_sim > 0.75 and reversed_sim == 0 and tripled_sim < 0.1
