"""Sequence alignment: longest common subsequence (LCS) length."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

STRIPE_WIDTH = 1024


def lcs_length(
    first: Sequence[Hashable], second: Sequence[Hashable], band: int | None = None
) -> int:
    """Return the length of the longest common subsequence of two sequences.

    With a ``band``, only cells near the diagonal are computed. The result is then a lower bound,
    and is exact whenever the optimal alignment skips at most ``band`` items.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). Each row of the alignment table is
    a bit vector, split into stripes of bounded width with carries propagated between them.
    """
    band = len(first) + len(second) if band is None else band
    carries, match_count = [0] * len(second), 0
    for start in range(0, len(first), STRIPE_WIDTH):
        stripe = first[start : start + STRIPE_WIDTH]
        match_masks: dict[Hashable, int] = {}
        for bit, item in enumerate(stripe):
            match_masks[item] = match_masks.get(item, 0) | 1 << bit
        width = len(stripe)
        unmatched = full_mask = (1 << width) - 1
        for row in range(max(0, start - band), min(len(second), start + width + band)):
            matches = unmatched & match_masks.get(second[row], 0)
            total = unmatched + matches + carries[row]
            carries[row] = total >> width
            unmatched = (total | (unmatched - matches)) & full_mask
        match_count += width - unmatched.bit_count()
    return match_count
