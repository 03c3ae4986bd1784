"""Allocate a token budget across a weighted tree, subject to capacity limits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction

Path = tuple[str | None, ...]


def allocate_budget(
    total: int, capacities: Mapping[Path, int], weight_fn: Callable[[Path], float]
) -> dict[Path, int]:
    """Allocate ``total`` to the leaves. ``weight_fn`` returns a node's weight among its siblings.

    Each node is capped at the total capacity of its leaves. Excess budget is redistributed to a
    leaf's siblings first, and to its parent's siblings only once those are full. Subtrees with
    weight 0 get nothing. Allocations sum to ``total`` or the usable capacity, whichever is smaller.
    """
    budgets = dict.fromkeys(capacities, 0)

    def allocate_subtree(budget: int, leaves: list[Path], depth: int) -> None:
        if depth == len(leaves[0]):
            budgets[leaves[0]] = budget
            return
        subtrees: dict[Path, list[Path]] = defaultdict(list)
        for leaf in leaves:
            subtrees[leaf[: depth + 1]].append(leaf)
        caps = {
            child: sum(capacities[leaf] for leaf in paths)
            for child, paths in subtrees.items()
        }
        for child, share in _allocate_among_siblings(budget, caps, weight_fn).items():
            allocate_subtree(share, subtrees[child], depth + 1)

    eligible_leaves = [
        leaf
        for leaf in sorted(capacities, key=repr)
        if all(weight_fn(leaf[: depth + 1]) > 0 for depth in range(len(leaf)))
    ]
    if eligible_leaves:
        allocate_subtree(total, eligible_leaves, 0)
    return budgets


def _allocate_among_siblings(
    budget: int, capacities: Mapping[Path, int], weight_fn: Callable[[Path], float]
) -> dict[Path, int]:
    """Allocate in ascending capacity-to-weight order, rounding by the largest remainder method."""
    weights = {child: Fraction(weight_fn(child)) for child in capacities}
    quotas = {}
    budget_left = Fraction(budget)
    weight_left = sum(weights.values())
    for child in sorted(
        capacities, key=lambda child: capacities[child] / weights[child]
    ):
        quotas[child] = min(
            Fraction(capacities[child]), budget_left * weights[child] / weight_left
        )
        budget_left -= quotas[child]
        weight_left -= weights[child]
    shares = {child: int(quota) for child, quota in quotas.items()}
    remainder = int(sum(quotas.values())) - sum(shares.values())
    for child in sorted(capacities, key=lambda child: shares[child] - quotas[child])[
        :remainder
    ]:
        shares[child] += 1
    return shares
