"""Partition-local steps of de Bruijn graph construction.

A *node* is a sequence of ``node_words`` words, and an *edge* is a node plus the next word. A node's
*minimizer* is the lowest hash among its shorter word n-grams. Adjacent nodes usually share a
minimizer and form a *run*. Identical nodes always belong to runs with the same minimizer.
"""

from __future__ import annotations

import numpy as np

from forgemart.llm.arrays import WordBatch, concat_ranges, run_starts

# Sentinel hash for positions before the start or past the end of a text.
TEXT_BOUNDARY = 0

_POSITION_BITS = np.uint64(0xFFFFFFFF)


def find_minimizer_runs(words: WordBatch, node_words: int) -> dict[str, np.ndarray]:
    """Find the minimizer runs of every text that has at least one edge.

    Returns ``row``, ``start``, ``nodes`` and the ``minimizer`` and ``context`` hashes. ``context``
    covers the run's words and one more on either side.
    """
    seed_words = (node_words + 1) // 2
    node_counts = np.where(words.counts > node_words, words.counts - node_words + 1, 0)
    node_starts = concat_ranges(words.bounds[:-1], node_counts)
    positions = np.arange(max(0, len(words.hashes) - seed_words + 1))
    seed_hashes = words.span_hashes(positions, seed_words)
    # Pack each seed's position into the low bits so the minimum also gives its location. Runs end
    # where that position changes, so no run contains duplicate nodes.
    packed_seeds = seed_hashes & ~_POSITION_BITS | positions.astype(np.uint64)
    minimizer_positions = (
        _sliding_minimum(packed_seeds, node_words - seed_words + 1)[node_starts]
        & _POSITION_BITS
    )

    run_offsets = run_starts(minimizer_positions)
    starts = node_starts[run_offsets]
    lengths = np.diff(run_offsets, append=len(node_starts))
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    text_starts = words.bounds[rows]
    text_ends = words.bounds[rows + 1]
    is_interior = (starts > text_starts) & (starts + lengths + node_words <= text_ends)
    contexts = np.full(len(starts), TEXT_BOUNDARY, np.uint64)
    contexts[is_interior] = words.span_hashes(
        starts[is_interior] - 1, lengths[is_interior] + node_words + 1
    )
    return {
        "row": rows,
        "start": (starts - text_starts).astype(np.int32),
        "nodes": lengths.astype(np.int32),
        "minimizer": seed_hashes[minimizer_positions[run_offsets]].view(np.int64),
        "context": contexts.view(np.int64),
    }


def expand_runs_to_nodes(
    words: WordBatch,
    node_words: int,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> dict[str, np.ndarray]:
    """Expand runs into one entry per node.

    Returns ``row``, ``start`` and hashes of the ``node`` and the words ``before`` and ``after`` it.
    """
    rows = np.repeat(rows, lengths)
    starts = concat_ranges(starts, lengths)
    positions = words.bounds[rows] + starts
    has_next = positions + node_words < words.bounds[rows + 1]
    before = np.where(starts > 0, words.hashes[positions - 1], TEXT_BOUNDARY)
    after = np.where(
        has_next, words.hashes.take(positions + node_words, mode="clip"), TEXT_BOUNDARY
    )
    return {
        "row": rows,
        "start": starts.astype(np.int32),
        "node": words.span_hashes(positions, node_words).view(np.int64),
        "before": before.view(np.int64),
        "after": after.view(np.int64),
    }


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
