"""Connected components of repositories linked by shared contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from forgemart.graph.blocks import label_block_components
from forgemart.graph.contraction import (
    build_contributor_edges,
    apply_label_mappings,
    relabel,
    materialize_label_mapping,
)
from forgemart.operators.joins import LookupTable, salted_join
from forgemart.sources.scratch import materialize, materialize_and_measure

EDGES_PER_BLOCK = 1_000_000


def collaboration_components(events: DataFrame) -> DataFrame:
    """Return each repository's ``component`` (its minimum repo name) with repo and user counts.

    Each contributor's repositories are linked to one of them, the anchor. This gives the same
    components as linking every pair, with only one edge per contributor and repository.
    """
    edges = build_contributor_edges(events)
    anchors = edges.groupBy("login").agg(F.min("repo_name").alias("anchor"))
    anchored = salted_join(edges, anchors, ["login"], spread="repo_name")
    repo_edges = materialize(anchored.groupBy("repo_name", "anchor").count())
    mappings = find_connected_components(
        repo_edges.select(col("repo_name").alias("a"), col("anchor").alias("b"))
    )

    anchor_user_count = when(col("repo_name") == col("anchor"), col("count")).otherwise(
        0
    )
    repos = repo_edges.groupBy("repo_name").agg(F.sum(anchor_user_count).alias("users"))
    repos = repos.withColumn("label", col("repo_name"))
    labelled = materialize(apply_label_mappings(repos, mappings, "label"))
    components = labelled.groupBy("label").agg(
        F.min("repo_name").alias("component"),
        count("*").alias("repo_count"),
        F.sum("users").alias("user_count"),
    )
    return salted_join(labelled, components, ["label"], spread="repo_name").drop(
        "label", "users"
    )


def find_connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> list[LookupTable]:
    """Return mappings that, applied in order, give all nodes in a component the same label.

    Each task finds the components of its local edges, and the graph is then contracted. Ranks are
    rehashed at every level to pick new representatives, so even a long chain shrinks by a constant
    factor per level. Edges can be partitioned arbitrarily, so high-degree nodes cause no skew.
    """
    mappings: list[LookupTable] = []
    remaining = edges.filter(col("a") != col("b"))
    while True:
        ranked = remaining.withColumns(
            {
                f"{endpoint}_rank": xxhash64(endpoint, lit(len(mappings)))
                for endpoint in "ab"
            }
        )
        mapping = (
            label_block_components(ranked, edges_per_block)
            .groupBy("node")
            .agg(min_by("target", "rank").alias("target"))
        )
        mappings.append(materialize_label_mapping(mapping))
        contracted = (
            relabel(remaining, mappings[-1], "a", "b")
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        remaining, metrics = materialize_and_measure(contracted, edges=count("*"))
        if not metrics["edges"]:
            return mappings
