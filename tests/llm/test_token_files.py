"""Tests that token files round-trip the exact token IDs from tokenizing each full text."""

import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from forgemart.llm import queries, tokenizing
from forgemart.llm.token_files import read_token_files, write_token_files
from forgemart.llm.tokenizing import TextEncoder
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids + [1] for encoding in encodings]


def encode_and_unpack(encoder, texts):
    packed = encoder.encode(texts).to_pylist()
    return [np.frombuffer(ids, encoder.id_type).tolist() + [1] for ids in packed]


def test_query_matches_reference_tokenizer(spark, data_dir, corpus, tokenizer_dir):
    docs = sorted(corpus, key=lambda doc: doc["doc_id"])
    token_ids = reference_token_ids(
        tokenizer_dir / queries.TOKENIZER_FILE, [doc["text"] for doc in docs]
    )
    expected = [
        (doc["doc_id"], start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for doc, doc_tokens, start in zip(
            docs, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert sorted(queries.token_file_contents(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trips_edge_case_rows_across_shards(spark, tmp_path, tokenizer_dir, name):
    rows = (
        [(n - 20, generate_text(n, n)) for n in range(60)]
        + [(50, generate_text(0, 50_000))]
        + EDGE_CASE_ROWS
    )
    rows += [(70, "one row in many copies <|endoftext|>")] * 30
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "ids", "doc")
    output_dir = tmp_path / "a folder"
    write_token_files(
        docs_df, str(output_dir), str(tokenizer_dir / name), end_id=1, shard_bytes=1_000
    )
    (output_dir / "shards" / "left-by-a-lost-task.svb").write_bytes(b"SVB1")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    token_ids = reference_token_ids(
        tokenizer_dir / name, [text or "" for _, text in rows]
    )
    assert sort_rows((r.doc_id, r.ids) for r in actual) == sort_rows(
        zip((r[0] for r in rows), token_ids)
    )
    assert [r.doc_id for r in actual] == [
        *sorted(r[0] for r in rows if r[0] is not None),
        None,
    ]
    assert [r.start for r in actual] == [
        0,
        *accumulate(r.n_tokens for r in actual[:-1]),
    ]
    assert len(list((output_dir / "shards").iterdir())) > 5
    occurrences = (
        pq.read_table(output_dir / "ranks").sort_by("rank")["occurrences"].to_pylist()
    )
    assert occurrences == sorted(occurrences, reverse=True)
    assert sum(occurrences) == sum(map(len, token_ids))


def test_rejects_overwrite_and_detects_corrupt_shard(spark, tmp_path, tokenizer_dir):
    args = make_documents_df(spark, [(1, "some words")]), str(tmp_path)
    tokenizer_path = str(tokenizer_dir / queries.TOKENIZER_FILE)
    write_token_files(*args, tokenizer_path, end_id=1)
    with pytest.raises(FileExistsError):
        write_token_files(*args, tokenizer_path, end_id=1)
    (shard,) = (tmp_path / "shards").iterdir()
    # Truncate the shard to simulate corruption.
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir):
    tokenizer_path = str(tokenizer_dir / queries.TOKENIZER_FILE)
    encoder = TextEncoder(tokenizer_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert (
        encoder.by_word
        and not TextEncoder(str(tokenizer_dir / "byte_bpe_50k.json")).by_word
    )
    edge_cases = st.sampled_from(
        [*" \n\t\x0b\x1c\x85\xa0\u0301'sΣİe1", "<|endoftext|>", "'ll"]
    )
    latin_words = st.from_regex(
        r" [A-Za-z\xaa-\u017f]{1,9}[.,!#$]{0,3} ", fullmatch=True
    )
    fragments = st.lists(
        edge_cases | latin_words | st.characters(codec="utf-8"), max_size=30
    )

    @given(st.lists(fragments.map("".join), min_size=1, max_size=4))
    @settings(deadline=None, max_examples=300)
    def assert_token_ids_match(texts):
        packed = encoder.encode(pa.array(texts)).to_pylist()
        actual = [np.frombuffer(ids, encoder.id_type) for ids in packed]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected

    assert_token_ids_match()


@pytest.mark.parametrize("copies", [2, 200])
def test_encodes_each_word_once_per_batch_when_cache_is_full(
    monkeypatch, tokenizer_dir, copies
):
    tokenizer_path = tokenizer_dir / queries.TOKENIZER_FILE
    encoder = TextEncoder(str(tokenizer_path))
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 0)
    encoder._model, encoder._tokenizer = Mock(wraps=encoder._model), Mock(
        wraps=encoder._tokenizer
    )
    texts = ["late words, late (3.5) words"] * copies

    assert encode_and_unpack(encoder, pa.array(texts)) == reference_token_ids(
        tokenizer_path, texts
    )
    model_inputs = [call.args[0] for call in encoder._model.method_calls]
    tokenizer_inputs = [
        word for call in encoder._tokenizer.method_calls for word in call.args[0]
    ]
    assert (sorted(model_inputs), sorted(tokenizer_inputs)) == (
        ["late", "words"],
        ["(3.5)", ","],
    )


def test_cache_is_bounded_and_preserves_token_ids(monkeypatch, tokenizer_dir):
    tokenizer_path = tokenizer_dir / queries.TOKENIZER_FILE
    encoder = TextEncoder(str(tokenizer_path))
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        f" {generate_text(n, 40)}!! a.b, ?\n" for n in range(9)
    ]

    batches = [
        pa.array(texts)[start : start + 3] for start in range(0, len(texts) + 1, 3)
    ]
    assert [
        ids for batch in batches for ids in encode_and_unpack(encoder, batch)
    ] == reference_token_ids(tokenizer_path, texts)
    assert len(encoder._remembered) == 50
    assert max(map(len, encoder._remembered)) <= tokenizing.MAX_CACHED_WORD_BYTES


@pytest.mark.parametrize("normalizer", [None, normalizers.Lowercase()])
def test_whitespace_is_not_encoded_as_unknown_token(tmp_path, normalizer):
    tokenizer = Tokenizer(
        models.WordLevel({"[UNK]": 0, "[END]": 1, "the": 2, ".": 3}, "[UNK]")
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizer,
        pre_tokenizers.Whitespace(),
    )
    tokenizer_path = str(tmp_path / "words.json")
    tokenizer.save(tokenizer_path)
    encoder = TextEncoder(tokenizer_path)
    texts = ["", " \n", " The end.  the. . "]
    assert encoder.by_word
    assert encode_and_unpack(encoder, pa.array(texts)) == reference_token_ids(
        tokenizer_path, texts
    )
