"""Latent semantic indexing by randomised SVD of the TF-IDF vectors of all passages in a corpus.

Texts are split into blocks of 16 words, and a passage is two adjacent blocks, so passages overlap
by half. Words are hashed to a fixed number of terms, and each term counts once per block to limit
the weight of repeats. Tasks return only partial sums, whose size depends on the number of terms and
the rank, never on the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from forgemart.llm.arrays import WordBatch, chunks, offsets, concat_ranges

BLOCK_WORDS = 16
TERMS = 1 << 18
# Number of most frequent terms included in the vocabulary alongside the query terms.
FREQUENT_TERMS = 2_048
# Cap the IDF so that a few very rare words can't outweigh a whole quoted query next to them.
MAX_IDF = 7.0
# L2 norm of a passage made up of distinct rare words.
FULL_NORM = MAX_IDF * (2 * BLOCK_WORDS) ** 0.5
# The candidate threshold is capped at this fraction of the cosine guaranteed for an exact copy.
COPY_MARGIN = 0.6
OVERSAMPLING = 8
# Tree aggregation: partial sums are shuffled in SUM_PARTS slices and first merged in groups of
# SUM_FAN_IN tasks.
SUM_PARTS = 64
SUM_FAN_IN = 1_024
_ROWS_PER_BATCH = 256


class Passages:
    """The passages of a batch of texts. Passage ``i`` starts with block ``i``.

    A text's last block is a passage by itself. ``TERMS`` is the padding value for missing words.
    """

    def __init__(self, word_hashes: np.ndarray, word_counts: np.ndarray):
        self.blocks, block_counts = _to_padded_rows(
            hashes_to_terms(word_hashes), word_counts, TERMS
        )
        self.blocks.sort()
        self.blocks[np.diff(self.blocks, prepend=np.int32(-1)) == 0] = TERMS
        self.text = np.repeat(np.arange(len(block_counts)), block_counts)
        self.first_word = BLOCK_WORDS * concat_ranges(
            np.zeros_like(block_counts), block_counts
        )
        self._continued = np.flatnonzero(self.text[1:] == self.text[:-1])

    def from_blocks(self, block_values: np.ndarray) -> np.ndarray:
        """Sum the values of the blocks in each passage."""
        sums = block_values.copy()
        sums[self._continued] += block_values[self._continued + 1]
        return sums

    def to_blocks(self, passage_values: np.ndarray) -> np.ndarray:
        """Sum the values of the passages that contain each block."""
        sums = passage_values.copy()
        sums[self._continued + 1] += passage_values[self._continued]
        return sums

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, as a column vector."""
        terms = np.full((len(self.blocks), 2 * BLOCK_WORDS), TERMS, np.int32)
        terms[:, :BLOCK_WORDS] = self.blocks
        terms[self._continued, BLOCK_WORDS:] = self.blocks[self._continued + 1]
        terms.sort()
        squares = (idf**2).take(terms)
        # A term in both blocks has a frequency of 2, so its two squares must sum to 4 * idf**2.
        squares[:, 1:][terms[:, 1:] == terms[:, :-1]] *= 3
        return np.sqrt(squares.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Projection:
    """A linear map of TF-IDF vectors. ``table`` has a row per vocabulary term, then a zero row."""

    idf: np.ndarray
    column_of_term: np.ndarray
    table: np.ndarray

    def apply(self, passages: Passages) -> np.ndarray:
        """Project each passage's unit-length TF-IDF vector."""
        return self._images(passages) / passages.norms(self.idf)

    def apply_and_return(self, passages: Passages) -> np.ndarray:
        """Project the passages' unit vectors, then map the results back to term space.

        For each vocabulary term, sums the projections weighted by term count / passage norm.
        """
        block_sums = passages.to_blocks(
            self._images(passages) / passages.norms(self.idf) ** 2
        )
        columns = self.column_of_term.take(passages.blocks).ravel()
        counts = np.bincount(columns, minlength=len(self.table))[:-1]
        block_indices = (
            np.argsort(columns, kind="stable")[: counts.sum()] // BLOCK_WORDS
        )
        rows, row_counts = _to_padded_rows(block_indices, counts, len(block_sums))
        partial_sums = _row_sums(np.pad(block_sums, ((0, 1), (0, 0))), rows)
        sums = np.zeros_like(self.table[:-1])
        if len(rows):
            sums[counts > 0] = np.add.reduceat(
                partial_sums, offsets(row_counts)[:-1][counts > 0]
            )
        return sums

    def _images(self, passages: Passages) -> np.ndarray:
        columns = self.column_of_term.take(passages.blocks)
        return passages.from_blocks(_row_sums(self.table, columns))


@dataclass(frozen=True)
class LatentIndex:
    """Query embeddings, and the projection that maps passages into the same latent space.

    ``copy_cosines`` holds the score of an exact copy of each query surrounded by rare words.
    """

    projection: Projection
    queries: np.ndarray
    copy_cosines: np.ndarray

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int]]:
        """Yield (passage, query) index pairs whose estimated cosine similarity meets the threshold.

        The threshold is lower for a query that is short or has only common words, as happens when
        it is repeated across much of the corpus.
        """
        embeddings = self.projection.apply(passages)
        thresholds = np.minimum(min_cosine, COPY_MARGIN * self.copy_cosines).astype(
            np.float32
        )
        for start in range(0, len(embeddings), _ROWS_PER_BATCH):
            cosines = embeddings[start : start + _ROWS_PER_BATCH] @ self.queries
            for flat_idx in np.flatnonzero(cosines >= thresholds).tolist():
                passage_idx, query_idx = divmod(flat_idx, cosines.shape[1])
                yield start + passage_idx, query_idx


def count_block_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the blocks that contain each term. The last element is the total number of blocks."""

    def count_terms(passages: Passages) -> np.ndarray:
        counts = np.bincount(passages.blocks.ravel(), minlength=TERMS + 1)
        counts[TERMS] = len(passages.blocks)
        return counts

    return _sum_over_passages(texts, count_terms, (TERMS + 1,))


def fit_latent_index(
    texts: DataFrame,
    frequencies: np.ndarray,
    queries: list[np.ndarray],
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> LatentIndex:
    """Fit a latent index on all passages and ``queries``, each given as an array of word hashes.

    The queries together have the same weight as the whole corpus; otherwise the space would capture
    only frequent words, not the rare ones that distinguish a query. Each of the ``passes`` is a
    power iteration that multiplies an initially random basis by the matrix and its transpose. The
    singular vectors are then recovered from the last product by the Nystrom method (Halko,
    Martinsson and Tropp, 2011).
    """
    passage_count = frequencies[TERMS]
    block_frequencies = frequencies[:TERMS]
    idf = np.minimum(np.log1p((passage_count + 1) / (block_frequencies + 1)), MAX_IDF)
    idf = np.append(idf, 0).astype(np.float32)
    query_terms = [hashes_to_terms(query) for query in queries]
    frequent_terms = np.argsort(-block_frequencies, kind="stable")[:FREQUENT_TERMS]
    vocabulary = np.union1d(np.concatenate(query_terms), frequent_terms)
    column_of_term = np.full(
        TERMS + 1, len(vocabulary), np.min_scalar_type(len(vocabulary))
    )
    column_of_term[vocabulary] = np.arange(len(vocabulary))
    query_vectors = [
        _unit_vector(column_of_term[terms], idf[vocabulary]) for terms in query_terms
    ]

    def build_projection(basis: np.ndarray) -> Projection:
        table = np.pad(basis * idf[vocabulary, None], ((0, 1), (0, 0)))
        return Projection(idf, column_of_term, np.ascontiguousarray(table, np.float32))

    product = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), rank + OVERSAMPLING)
    )
    for _ in range(passes):
        basis = np.linalg.qr(product)[0]
        product = (
            _corpus_product(texts, build_projection(basis)) * idf[vocabulary, None]
        )
        product /= max(passage_count, 1)
        for columns, weights in query_vectors:
            product[columns] += np.outer(weights, weights @ basis[columns]) / len(
                query_vectors
            )

    singular_vectors = _leading_eigenvectors(basis, product, rank)
    embeddings = np.array(
        [weights @ singular_vectors[columns] for columns, weights in query_vectors]
    )
    # Rescale so that each query scores 1 against itself, regardless of truncation loss.
    embeddings /= np.maximum((embeddings**2).sum(axis=1, keepdims=True), 1e-12)
    copy_cosines = np.array([_copy_cosine(terms, idf) for terms in query_terms])
    return LatentIndex(
        build_projection(singular_vectors),
        np.ascontiguousarray(embeddings.T, np.float32),
        copy_cosines,
    )


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids (feature hashing)."""
    return (word_hashes & (TERMS - 1)).astype(np.int32)


def _unit_vector(columns: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    columns = np.unique(columns)
    return columns, idf[columns] / np.linalg.norm(idf[columns])


def _copy_cosine(terms: np.ndarray, idf: np.ndarray) -> float:
    """Estimate the cosine similarity of an exact copy under worst-case block alignment."""
    covered_words = min(len(terms), (len(terms) + BLOCK_WORDS) / 2, 2 * BLOCK_WORDS)
    return (
        covered_words / len(terms) * np.linalg.norm(idf[np.unique(terms)]) / FULL_NORM
    )


def _leading_eigenvectors(
    basis: np.ndarray, product: np.ndarray, rank: int
) -> np.ndarray:
    """Approximate the leading eigenvectors of a Gram matrix from its ``product`` with ``basis``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        (basis.T @ product + product.T @ basis) / 2
    )
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[0][:, :rank]


def _corpus_product(texts: DataFrame, projection: Projection) -> np.ndarray:
    return _sum_over_passages(
        texts, projection.apply_and_return, projection.table[:-1].shape
    )


def _sum_over_passages(
    texts: DataFrame, map_fn: Callable[[Passages], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``map_fn`` over the corpus: per partition, then by a two-level tree aggregation."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in chunks(batches):
            words = WordBatch(chunk["text"], folded=True)
            total += map_fn(Passages(words.hashes, words.counts))
        yield _to_record_batch(
            dict(enumerate(np.array_split(total.ravel(), SUM_PARTS)))
        )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["part"]] = totals.get(row["part"], 0) + np.frombuffer(
                row["total"]
            )
        if totals:
            yield _to_record_batch(totals)

    schema = "part bigint, total binary"
    parts = (
        texts.select("text")
        .mapInArrow(sum_partition, schema)
        .withColumn("neighbours", floor(spark_partition_id() / SUM_FAN_IN))
        .repartition("part", "neighbours")
        .mapInArrow(merge_partial_sums, schema)
        .repartition("part")
        .mapInArrow(merge_partial_sums, schema)
    )
    total = b"".join(row.total for row in sorted(parts.collect()))
    return np.frombuffer(total).reshape(shape) if total else np.zeros(shape)


def _to_record_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [*parts], "total": [part.tobytes() for part in parts.values()]}
    )


def _to_padded_rows(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split concatenated lists into padded rows of ``BLOCK_WORDS``; also return the rows per list."""
    row_counts = -(-lengths // BLOCK_WORDS)
    rows = np.full(row_counts.sum() * BLOCK_WORDS, fill_value, np.int32)
    rows[concat_ranges(offsets(row_counts)[:-1] * BLOCK_WORDS, lengths)] = values
    return rows.reshape(-1, BLOCK_WORDS), row_counts


def _row_sums(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(axis=1)`` in batches that fit in the CPU cache."""
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        batch_sums = sums[start : start + _ROWS_PER_BATCH]
        for column in indices[start : start + _ROWS_PER_BATCH].T:
            batch_sums += table.take(column, axis=0)
    return sums
