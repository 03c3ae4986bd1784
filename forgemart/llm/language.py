"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A *profile* lists the most frequent character n-grams of a text or a language, most frequent first.
A text is assigned the language whose profile has the smallest out-of-place distance from its own.
N-grams have one to three characters and are taken from lowercase words padded with spaces. Each is
packed into one integer, so counts are exact, and ties go to the smaller value.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from forgemart.llm.arrays import chunks, offsets, concat_ranges, run_starts
from forgemart.llm.columns import unique_column_name, sanitized_text
from forgemart.operators.relational import top_per_group

PROFILE_SIZE = 400
MAX_PROFILE_ROWS = 2_000_000
UNDETERMINED = "und"

_CHAR_BITS = 21
_SPACE = ord(" ")


def learn_profiles(
    labelled_docs: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Build each language's profile from all its texts: ``lang``, ``gram`` and 1-based ``place``.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are counted each time.
    """

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for lang in pc.unique(chunk["lang"]):
                texts = _letters(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
                grams, counts = _count_ngrams(np.concatenate(texts))
                langs = pa.repeat(lang, len(grams))
                yield pa.record_batch({"lang": langs, "gram": grams, "n": counts})

    texts = labelled_docs.filter(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    counts = texts.mapInArrow(
        count_partition_ngrams, "lang string, gram bigint, n bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return top_per_group(totals, ["lang"], [desc("n"), "gram"], profile_size).drop("n")


def identify_languages(
    docs: DataFrame, profiles: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted only from each row's full text.

    An n-gram's out-of-place distance is the difference between its two ranks, or ``profile_size``
    if the language lacks it. The score is ``1 - mean distance / profile_size``. Ties go to the
    first language by name. Texts that are null or have no letters get ``und`` and 0, as do all
    texts if there are no profiles.
    """
    table = (
        profiles.filter(col("place") <= profile_size)
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
    )
    if len(table) > MAX_PROFILE_ROWS:
        raise ValueError("Too many languages; is the label column free text?")
    model = _ProfileIndex.of(table, profile_size)

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = [
            model.closest(text)
            for chunk in chunks([pa.record_batch({"text": texts})])
            for text in _letters(chunk["text"])
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    prediction_col = unique_column_name(docs, "verdict")
    scored = docs.drop("lang_pred", "score").withColumn(
        prediction_col, identify(sanitized_text())
    )
    return scored.select("*", f"{prediction_col}.*").drop(prediction_col)


@dataclass(frozen=True)
class _ProfileIndex:
    """Inverted index of all profiles, sorted by n-gram, with each entry's language and rank."""

    size: int
    names: list[str]
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, profile_size: int) -> _ProfileIndex:
        table = table.sort_by("gram")
        names, languages = np.unique(table["lang"].to_numpy(), return_inverse=True)
        grams = table["gram"].to_numpy()
        ranks = table["place"].to_numpy()
        return cls(profile_size, names.tolist(), grams, languages, ranks - 1)

    def closest(self, code_points: np.ndarray) -> tuple[str, float]:
        if not len(code_points) or not self.names:
            return UNDETERMINED, 0.0
        grams, counts = _count_ngrams(code_points)
        profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, side="right") - starts
        entries = concat_ranges(starts, match_counts)
        text_ranks = np.repeat(np.arange(len(profile)), match_counts)
        similarity = self.size - np.abs(self.ranks[entries] - text_ranks)
        totals = np.bincount(self.languages[entries], similarity, len(self.names))
        return self.names[totals.argmax()], totals.max() / (self.size * len(profile))


def _letters(texts: pa.Array) -> list[np.ndarray]:
    """Convert each text to lowercase code points, replacing all but letters and marks with spaces.

    Each result is padded with a space at both ends. A text with no letters gives an empty array.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    categories = np.zeros(code_points.max() + 1, "S1")
    for code_point in np.flatnonzero(np.bincount(code_points)):
        categories[code_point] = unicodedata.category(chr(code_point))[0]
    char_map = np.where(
        (categories == b"L") | (categories == b"M"), np.arange(len(categories)), _SPACE
    )
    bounds = offsets([len(text) for text in padded])
    has_letter = np.logical_or.reduceat(
        (categories == b"L").take(code_points), bounds[:-1]
    )
    normalized = np.split(char_map.take(code_points), bounds[1:-1])
    return [
        text if is_valid else text[:0] for text, is_valid in zip(normalized, has_letter)
    ]


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, and their counts."""
    in_word = code_points != _SPACE
    bigrams = code_points[:-1] << _CHAR_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CHAR_BITS | code_points[2:]
    grams = np.concatenate(
        [
            code_points[in_word],
            bigrams[in_word[:-1] | in_word[1:]],
            trigrams[in_word[1:-1]],
        ]
    )
    grams.sort()
    starts = run_starts(grams)
    return grams[starts], np.diff(starts, append=len(grams))
