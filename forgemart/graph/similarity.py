"""Repository similarity based on contributor overlap."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from forgemart.graph.contraction import build_contributor_edges
from forgemart.operators.joins import adaptive_grid_join, salted_join
from forgemart.operators.relational import with_running_sum
from forgemart.sources.scratch import materialize

BANDS_PER_RARITY = 256


def similar_repos(
    events: DataFrame, threshold: Fraction = Fraction(1, 2), min_contributors: int = 3
) -> DataFrame:
    """Return repository pairs whose contributor sets have Jaccard similarity >= ``threshold``.

    This is an exact similarity join using prefix and positional filtering (Xiao, Wang, Lin and Yu,
    WWW 2008). Each repository's contributors are sorted by ascending frequency. Two repositories
    can only reach the required overlap if their prefixes share a contributor, so only prefixes
    generate candidate pairs. A contributor in many prefixes generates many candidates, which are
    distributed across tasks.
    """
    contributors = materialize(
        _rank_contributors(events).filter(col("size") >= min_contributors)
    )

    # The overlap must be at least threshold / (1 + threshold) times the sum of the set sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    suffix_size, size = col("rest"), col("size")
    probe_prefixes = contributors.filter(_meets_min_ratio(suffix_size, threshold, size))
    index_prefixes = contributors.filter(
        _meets_min_ratio(suffix_size, 2 * min_overlap_ratio, size)
    )

    x, y = (struct(f"{side}.size", f"{side}.repo_name") for side in ("left", "right"))
    size_sum = x["size"] + y["size"]
    overlap = col("shared_count")
    is_candidate = (x > y) & _meets_min_ratio(
        least("left.rest", "right.rest"), min_overlap_ratio, size_sum
    )
    candidates = materialize(
        adaptive_grid_join(
            probe_prefixes, index_prefixes, ["login"], "repo_name", is_candidate
        )
        .select(
            x["repo_name"].alias("x"),
            y["repo_name"].alias("y"),
            size_sum.alias("sizes"),
        )
        .distinct()
    )
    x_logins, y_logins = (
        contributors.select(col("repo_name").alias(side), "login") for side in "xy"
    )
    return (
        salted_join(candidates, y_logins, ["y"], spread="x")
        .join(x_logins, ["x", "login"])
        .groupBy(
            least("x", "y").alias("repo_a"), greatest("x", "y").alias("repo_b"), "sizes"
        )
        .agg(F.count("*").alias("shared_count"))
        .filter(_meets_min_ratio(overlap, min_overlap_ratio, col("sizes")))
        .withColumn("similarity", overlap / (col("sizes") - overlap))
        .drop("sizes")
    )


def _rank_contributors(events: DataFrame) -> DataFrame:
    """Rank contributors per repository, with set ``size`` and inclusive suffix length ``rest``."""
    edges = build_contributor_edges(events)
    frequencies = edges.groupBy("login").agg(floor(log2(F.count("*"))).alias("rarity"))
    band = col("rarity") * BANDS_PER_RARITY + pmod(xxhash64("login"), BANDS_PER_RARITY)
    with_frequency = salted_join(edges, frequencies, ["login"], spread="repo_name")
    ranked = with_running_sum(with_frequency, ["repo_name"], band, ["login"], lit(1))
    suffix_size = col("total") - col("running_sum") + 1
    return ranked.select(
        "repo_name", "login", col("total").alias("size"), suffix_size.alias("rest")
    )


def _meets_min_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator
