"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

# A full word cache uses about 80 MB per worker.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32

# Varied sample words for detecting whether a tokenizer is sensitive to whitespace.
_PROBE_WORDS = (
    "It",
    "'s",
    "of",
    "the",
    "12",
    "3.5",
    "naïve,",
    "\u0301a",
    "ΟΔΟΣ",
    "語",
    "--",
    "(x)",
)
# A plain word consists of Latin letters with optional trailing punctuation.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_PUNCTUATION = ".,!?;:#$%&*"


class TextEncoder:
    """A serializable tokenizer for use in Spark tasks. The tokenizer file is read on the driver.

    If the tokenizer drops whitespace and never merges across it, Arrow splits the texts into words
    and concatenates their ids. Python processes each distinct word once per batch and caches ids
    until the cache is full. This produces the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = self._load()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self.by_word = _ignores_whitespace(tokenizer)
        self._letters = (
            _build_letter_translation_table(tokenizer) if self.by_word else {}
        )
        self._alphabet = "".join(map(chr, self._letters))
        # Splitting can produce empty strings, which some models would encode as the unknown token.
        self._remembered = {b"": b""}
        self.id_type = np.dtype(
            np.uint16 if self.vocabulary_size <= 1 << 16 else np.uint32
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as the raw bytes of an ``id_type`` array. No special tokens are added."""
        texts = texts.cast(pa.string())
        if not self.by_word:
            return pa.array(map(self._encode_whole, _as_list(texts)), pa.binary())
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_with_dedup(self._encode_words, words.values)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting punctuation off plain words so variants share a cache entry."""
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, self._alphabet)
        is_plain = pc.equal(
            pc.binary_join_element_wise(letters, punctuation, ""), words
        )
        parts = pc.if_else(is_plain, letters, words), pc.if_else(
            is_plain, punctuation, ""
        )
        ids = (_encode_with_dedup(self._look_up, part) for part in parts)
        return pc.binary_join_element_wise(*ids, b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        keys = words.cast(pa.binary())
        cached_ids = pa.array(map(self._remembered.get, _as_list(keys)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        ids = self._encode_new_words(words.filter(is_cache_miss))
        if (free_slots := REMEMBERED_WORDS - len(self._remembered)) > 0:
            entries = zip(_as_list(keys.filter(is_cache_miss)), ids)
            cacheable = (
                entry for entry in entries if len(entry[0]) <= MAX_CACHED_WORD_BYTES
            )
            self._remembered.update(islice(cacheable, free_slots))
        return pc.replace_with_mask(
            cached_ids, is_cache_miss, pa.array(ids, pa.binary())
        )

    def _encode_new_words(self, words: pa.Array) -> list[bytes]:
        """Encode uncached words.

        Words with only Latin letters bypass the tokenizer's regexes, which cost more than its model.
        """
        letters_mask = pc.equal(pc.utf8_ltrim(words, self._alphabet), "")
        return [
            self._encode_letters(word) if is_letters else self._encode_whole(word)
            for word, is_letters in zip(_as_list(words), _as_list(letters_mask))
        ]

    def _encode_letters(self, letters: str) -> bytes:
        ids = _model_ids(self._model, letters.translate(self._letters))
        return array(self.id_type.char, ids).tobytes()

    def _encode_whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array(self.id_type.char, encoding.ids).tobytes()

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_with_dedup(
    encode: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    """Compute ``encode(words)``, encoding each distinct word only once."""
    dict_encoded = words.dictionary_encode()
    return encode(dict_encoded.dictionary).take(dict_encoded.indices)


def _as_list(values: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, but without creating an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    expected_ids = [
        token_id for word in _PROBE_WORDS for token_id in _encode_ids(tokenizer, word)
    ]
    texts = (sep.join(["", *_PROBE_WORDS, ""]) for sep in [*" \t\n\v\f\r", " \n "])
    return all(_encode_ids(tokenizer, text) == expected_ids for text in texts)


def _build_letter_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters to their normalized, pre-tokenized form.

    The table is empty unless the tokenizer preprocesses plain words one character at a time and
    encodes their trailing punctuation separately.
    """
    plain_chars = {*_LATIN_LETTERS, *_PUNCTUATION}
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(map(plain_chars.issuperset, added_tokens))
    ):
        return {}
    pre_tokenized = {
        c: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(c))
        for c in _LATIN_LETTERS
    }
    table = {
        ord(letter): pieces[0][0]
        for letter, pieces in pre_tokenized.items()
        if len(pieces) == 1
    }
    matches_tokenizer = all(
        _encode_ids(tokenizer, letters + punctuation)
        == _model_ids(tokenizer.model, letters.translate(table))
        + _encode_ids(tokenizer, punctuation)
        for letters in ("the", "Its", "".join(map(chr, table)))
        for punctuation in ("", *_PUNCTUATION, _PUNCTUATION)
    )
    return table if matches_tokenizer else {}


def _encode_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _model_ids(model: Model, piece: str) -> list[int]:
    return [token.id for token in model.tokenize(piece)]
