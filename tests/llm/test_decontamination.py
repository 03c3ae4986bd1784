"""Tests for benchmark decontamination, comparing latent retrieval with brute-force search."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from forgemart.llm import decontamination, latent, queries
from forgemart.llm.arrays import WordBatch
from forgemart.sources.tables import inline_table
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

ITEM_COLUMNS = "item_id bigint, text string, answer string"


def lowercase_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_recall_and_precision_on_sample_corpus(spark, data_dir, corpus):
    benchmark = pq.read_table(f"{data_dir}/benchmark.parquet")
    items = [lowercase_words(text) for text in benchmark["text"].to_pylist()]
    item_ngrams = {ngram for item in items for ngram in brute_force.windows(item, 6)}
    doc_words = {doc["doc_id"]: lowercase_words(doc["text"]) for doc in corpus}
    normalized = {doc_id: " ".join(words) for doc_id, words in doc_words.items()}
    full_match_ids = {
        doc_id
        for item in items
        for doc_id in normalized
        if " ".join(item) in normalized[doc_id]
    }
    ngram_match_ids = {
        doc_id
        for doc_id in doc_words
        if item_ngrams & set(brute_force.windows(doc_words[doc_id], 6))
    }

    rows = queries.benchmark_contamination(spark, data_dir).collect()
    assert len(rows) == len(corpus) and full_match_ids
    assert (
        full_match_ids
        <= {row.doc_id for row in rows if row.contaminated}
        <= ngram_match_ids
    )


def test_finds_items_at_any_offset_with_far_fewer_dimensions_than_items(spark):
    items = [(n, generate_text(f"item{n}", 10 + n % 90), None) for n in range(600)]
    rows = [
        (
            n,
            f"{generate_text(n + 0.5, n % 40)} {text.upper()}, {generate_text(n, n % 70)}",
        )
        for n, text, _ in items
    ]
    benchmark_df = inline_table(spark, items, ITEM_COLUMNS)
    leaks_df = decontamination.find_leaks(make_documents_df(spark, rows), benchmark_df)
    actual = leaks_df.collect()
    assert all(row.doc_id == row.item_id and row.overlap == 1 for row in actual)
    assert len(actual) >= 0.99 * len(items)


def test_flags_paraphrase_only_when_answer_is_present(spark, monkeypatch, at_scale):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PORTION", 300)
    question = generate_words("question", 30)
    paraphrase = " ".join(
        "other" if n % 5 in (1, 3) else word for n, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "Forty-two"),
        (None, generate_text("b", 20), None),
        (3, None, None),
    ]
    items += [items[0], (4, "too short", "")]
    rows = [
        (
            1,
            f"{generate_text(1, 50)} {paraphrase} so it is forty two {generate_text(2, 50)}",
        ),
        (2, f"{generate_text(3, 50)} {paraphrase} {generate_text(4, 50)}"),
        (3, f"{generate_text(5, 50)} forty two, too short"),
        (4, f"{generate_text(6, 60_000)} {' '.join(question)}"),
        (5, generate_text("b", 20)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "doc", "item_id", "overlap"
    )
    benchmark_df = inline_table(spark, items, ITEM_COLUMNS)
    actual = decontamination.flag_contaminated(docs_df, benchmark_df).collect()
    assert len(actual) == len(rows)
    assert {
        row.doc_id: (row.item_ids, row.overlap) for row in actual if row.contaminated
    } == {
        1: ([1], 0.6),
        4: ([1], 1.0),
        5: ([], 1.0),
    }


def test_drops_all_documents_containing_high_frequency_item(spark):
    item = generate_text("hot", 14)
    rows = [
        (
            n,
            f"{generate_text(n, n % 50)} {item * (n % 3 == 0)} {generate_text(n + 0.5, 30)}",
        )
        for n in range(1, 600)
    ]
    benchmark_df = inline_table(spark, [(1, item)], "item_id bigint, text string")
    clean_rows = decontamination.drop_contaminated(
        make_documents_df(spark, rows), benchmark_df
    ).collect()
    assert sorted(clean_rows) == [row for row in rows if row[0] % 3]


def test_randomized_svd_spans_leading_subspace_of_exact_svd(spark):
    topics = [[f"t{topic}w{n % 9}" for n in range(70)] for topic in range(4)]
    texts = [" ".join(topics[n % 4][n % 7 :] + generate_words(n, 3)) for n in range(40)]
    docs_df = make_documents_df(spark, enumerate(texts))
    words = WordBatch(pa.array(texts), folded=True)
    query = words.hashes[:12]
    index = latent.fit_latent_index(
        docs_df, latent.count_block_frequencies(docs_df), [query], 4, passes=3
    )
    idf, column_by_term, projection_matrix = vars(index.projection).values()

    def to_unit_vector(hashes):
        blocks = np.split(latent.hashes_to_terms(hashes), [latent.BLOCK_WORDS])
        terms = np.concatenate([np.unique(block) for block in blocks])
        vector = np.bincount(column_by_term[terms], idf[terms], len(projection_matrix))
        return vector / np.linalg.norm(vector)

    doc_hashes = np.split(words.hashes, words.bounds[1:-1])
    matrix = np.array(
        [
            to_unit_vector(hashes[i : i + 32])
            for hashes in doc_hashes
            for i in range(0, len(hashes), 16)
        ]
    )
    weighted = np.vstack([matrix / len(matrix) ** 0.5, to_unit_vector(query)])
    expected = matrix @ np.linalg.svd(weighted, full_matrices=False)[2][:4].T
    actual = index.projection.apply(latent.Passages(words.hashes, words.counts))
    assert np.allclose(actual @ actual.T, expected @ expected.T, atol=0.01)
