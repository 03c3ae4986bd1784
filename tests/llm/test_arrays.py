"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forgemart.llm import alignment, vbyte
from forgemart.llm.arrays import WordBatch, chunks
from tests.llm import brute_force

TEXTS = st.lists(st.text("ab\0é \n\x1c\xa0", max_size=40), min_size=1, max_size=6)
SEQUENCES = st.lists(st.integers(0, 3), max_size=30)


@given(TEXTS)
@settings(deadline=None)
def test_word_and_span_hashes_match_iff_contents_match(texts):
    batch = WordBatch(pa.array(texts))
    expected = [brute_force.words(text) for text in texts]
    assert batch.counts.tolist() == [len(words) for words in expected]
    for size in (1, 3):
        spans = brute_force.windows(sum(expected, []), size)
        hashes = batch.span_hashes(np.arange(len(spans)), size).tolist()
        assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


def test_folded_words_ignore_case_and_punctuation():
    batch = WordBatch(pa.array(["«ÜBER-all», 3.5!", "über all 3 5"]), folded=True)
    assert batch.hashes[:4].tolist() == batch.hashes[4:].tolist()


def test_chunks_preserve_all_rows_in_order():
    texts = ["", None, "x" * 50, "y", "z" * 9, ""]
    batches = list(chunks([pa.record_batch({"text": texts})], limit=10))
    assert len(batches) > 1
    assert sum((batch["text"].to_pylist() for batch in batches), []) == texts


def test_banded_alignment_is_exact_within_band(monkeypatch):
    monkeypatch.setattr(alignment, "STRIPE_WIDTH", 4)

    @given(SEQUENCES, SEQUENCES, st.integers(0, 20))
    @settings(deadline=None, max_examples=300)
    def check_lcs_length(first, second, band):
        exact = brute_force.longest_common_subsequence(first, second)
        assert alignment.lcs_length(first, second) == exact
        banded = alignment.lcs_length(first, second, band)
        assert (
            banded == exact
            if len(first) + len(second) - 2 * exact <= band
            else banded <= exact
        )

    check_lcs_length()


def test_stream_vbyte_layout_matches_spec():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tolist() == list(range(1, 11))


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
@settings(deadline=None)
def test_stream_vbyte_round_trip(groups):
    values = np.array(groups, np.uint32).ravel()
    assert vbyte.decode(*vbyte.encode(values)).tolist() == values.tolist()
