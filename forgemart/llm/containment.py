"""An exact set-containment join of many sets with a few patterns (Xiao et al., "PPJoin", 2008)."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    broadcast,
    col,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
)

from forgemart.sources.tables import inline_table


def containment_join(
    sets: DataFrame, patterns: Sequence[Collection[int]], threshold: float
) -> DataFrame:
    """Join each row of ``sets`` to every pattern with a containment of at least ``threshold``.

    Adds the ``pattern`` index and ``containment``, the fraction of the pattern found in the set.
    Tokens are zero-based integer ids. The ``tokens`` column must have no duplicates and only tokens
    that occur in some pattern, since no others add to an overlap. Materialize ``sets`` first.

    Uses prefix filtering: tokens are sorted by set frequency, rarest first. A matching set and
    pattern must share a token early in both lists, so only those prefixes are joined.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    token_counts = (
        sets.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    tokens = range(max(map(max, patterns)) + 1)
    sorted_tokens = sorted(tokens, key=lambda token: frequency.get(token, 0))
    token_ranks = {token: rank for rank, token in enumerate(sorted_tokens)}

    min_overlaps = [
        max(1, ceil(threshold * len(pattern) - 1e-9)) for pattern in patterns
    ]
    pattern_ranks = [
        sorted(token_ranks[token] for token in pattern) for pattern in patterns
    ]
    pattern_prefixes = inline_table(
        sets.sparkSession,
        [
            (
                ranks[pos],
                pattern_idx,
                ranks,
                min_overlaps[pattern_idx],
                len(ranks) - pos,
            )
            for pattern_idx, ranks in enumerate(pattern_ranks)
            for pos in range(len(ranks) - min_overlaps[pattern_idx] + 1)
        ],
        "rank int, pattern int, pattern_ranks array<int>, needed int, pattern_rest int",
    )

    rank_lookup = lit([token_ranks[token] for token in tokens])
    set_size = size("tokens")
    set_prefix = F.slice("ranks", 1, set_size - min(min_overlaps) + 1)
    length_filter = set_size >= col("needed")
    positional_filter = least(set_size - col("at"), col("pattern_rest")) >= col(
        "needed"
    )
    intersection = array_intersect("ranks", "pattern_ranks")
    # A pair may join on several tokens; keeping only the first deduplicates without a shuffle.
    is_match = (array_min(intersection) == col("rank")) & (
        size(intersection) >= col("needed")
    )
    return (
        sets.filter(set_size >= min(min_overlaps))
        .withColumn(
            "ranks", sort_array(transform("tokens", lambda token: rank_lookup[token]))
        )
        .select("*", posexplode(set_prefix).alias("at", "rank"))
        .join(broadcast(pattern_prefixes), "rank")
        .filter(length_filter & positional_filter & is_match)
        .withColumn("containment", size(intersection) / size("pattern_ranks"))
        .select(*sets.columns, "pattern", "containment")
    )
