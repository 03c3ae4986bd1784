"""Order MinHash (Marçais et al., 2019): sketch texts and verify small candidate sets.

Each text is represented as a sequence of word shingles. Two texts are aligned to maximize in-order
shingle matches; their similarity is matches / (matches + unmatched shingles of both). This equals
the Jaccard similarity of the shingles when their order is preserved, and is lower otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from forgemart.llm.alignment import lcs_length
from forgemart.llm.arrays import (
    GOLDEN_GAMMA,
    WordBatch,
    mix64,
    offsets,
    concat_ranges,
    run_starts,
)

RANKS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class OrderMinHash:
    """Order-sensitive MinHash for near-duplicate detection.

    Two texts are candidates if at least ``min_agreeing`` of their ``sketches`` match. Each sketch
    matches with a probability of about ``similarity ** picks``. With the defaults, the false
    negative rate is one in 100,000 at a similarity of 0.8, and under one in a billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 3
    sketches: int = 24
    min_agreeing: int = 3
    seed: int = 0

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes in order. A text with too few words is one shingle."""
        words = WordBatch(texts, folded=True)
        width = np.clip(words.counts, 1, self.shingle_words)
        counts = words.counts - width + 1
        hashes = words.span_hashes(
            concat_ranges(words.bounds[:-1], counts), np.repeat(width, counts)
        )
        return np.split(hashes, offsets(counts)[1:-1])

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Hash the lowest-ranked shingles, in text order, for each random permutation."""
        if not len(shingles):
            return np.empty(0, np.int64)
        occurrence_hashes = (label_occurrences(shingles) >> 32).astype(np.uint32)
        n_picks = min(self.picks, len(shingles))
        batch_size = max(1, RANKS_PER_BATCH // len(shingles))
        multipliers, weights = self._random_numbers
        min_positions = np.empty((self.sketches, n_picks), np.int64)
        for start in range(0, self.sketches, batch_size):
            ranks = multipliers[start : start + batch_size] * occurrence_hashes
            min_positions[start : start + batch_size] = np.argpartition(
                ranks, n_picks - 1
            )[:, :n_picks]
        min_positions.sort()
        return (
            (shingles[min_positions] * weights[:, :n_picks]).sum(axis=1).view(np.int64)
        )

    def spanning_links(
        self, texts: pa.Array, sketches: np.ndarray, sides: np.ndarray | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield verified index pairs that form a spanning forest of the similarity graph.

        If ``sides`` is given, only texts on different sides are compared. A candidate pair is
        aligned only if it is not already connected and its unordered shingle overlap is large
        enough to reach the threshold.
        """
        shingles = self.shingles(texts)
        sizes = np.array([len(sequence) for sequence in shingles])
        bounds = offsets(sizes)
        occurrence_hashes = pa.array(
            np.concatenate([label_occurrences(sequence) for sequence in shingles])
        )
        codes = occurrence_hashes.dictionary_encode().indices.to_numpy()
        component = np.arange(len(shingles))

        for i in range(len(shingles) - 1):
            later_indices = np.arange(i + 1, len(shingles))
            is_candidate = (sketches[later_indices] == sketches[i]).sum(
                axis=1
            ) >= self.min_agreeing
            is_candidate &= component[later_indices] != component[i]
            if sides is not None:
                is_candidate &= sides[later_indices] != sides[i]
            candidates = later_indices[is_candidate]
            if not len(candidates):
                continue
            in_current_text = np.zeros(len(codes), bool)
            in_current_text[codes[bounds[i] : bounds[i + 1]]] = True
            hits = in_current_text[
                codes[concat_ranges(bounds[candidates], sizes[candidates])]
            ]
            overlaps = np.add.reduceat(
                hits, offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            for j in candidates[
                overlaps >= self._matches_needed(sizes[i] + sizes[candidates])
            ]:
                is_disconnected = component[j] != component[i]
                if is_disconnected and self.align(shingles[i], shingles[j]):
                    component[component == component[j]] = component[i]
                    yield i, int(j)

    def align(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the threshold, using banded alignment."""
        total_shingles = len(left) + len(right)
        min_matches = int(self._matches_needed(total_shingles))
        return (
            lcs_length(left.tolist(), right.tolist(), total_shingles - 2 * min_matches)
            >= min_matches
        )

    def _matches_needed(self, total_shingles: np.ndarray | int) -> np.ndarray:
        return np.ceil(total_shingles * self.threshold / (1 + self.threshold) - 1e-9)

    @cached_property
    def _random_numbers(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(2**32, size=(self.sketches, 1), dtype=np.uint32)
        weights = rng.integers(2**64, size=(self.sketches, self.picks), dtype=np.uint64)
        return multipliers | 1, weights | 1


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Rehash repeated shingles with their occurrence index so that frequency affects similarity."""
    starts = run_starts(np.sort(shingles))
    if len(starts) == len(shingles):
        return shingles
    occurrence_index = np.empty(len(shingles), np.uint64)
    counts = np.diff(starts, append=len(shingles))
    occurrence_index[np.argsort(shingles, kind="stable")] = concat_ranges(
        np.zeros_like(starts), counts
    )
    return np.where(
        occurrence_index == 0,
        shingles,
        mix64(shingles + occurrence_index * GOLDEN_GAMMA),
    )
