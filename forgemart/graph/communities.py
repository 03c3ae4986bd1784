"""Community detection for repositories using greedy modularity maximization.

The graph links contributors to repositories, and the objective is Barber's bipartite modularity
(Physical Review E 76, 066102, 2007): the fraction of edges within communities minus the fraction
expected at random. Repositories are never paired with each other, so a high-degree contributor
adds only one edge per repository and has little effect on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from forgemart.graph.contraction import (
    build_contributor_edges,
    apply_label_mappings,
    relabel,
    materialize_label_mapping,
)
from forgemart.operators.joins import LookupTable, salted_join
from forgemart.operators.relational import first_per_group
from forgemart.sources.scratch import materialize, materialize_and_measure

MIN_MODULARITY_GAIN = 0.005


def repo_communities(
    events: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Assign each repository a ``community``, named after the member with the most contributors.

    ``repo_count`` is the community's size. ``cohesion`` is the fraction of its repositories' edges
    that are internal. Merging stops once a level improves modularity by ``min_gain`` or less.
    """
    edges = build_contributor_edges(events)
    edge_count = edges.count()
    repo_node = concat(lit("repo "), "repo_name")
    graph = edges.select(
        concat(lit("user "), "login").alias("a"),
        repo_node.alias("b"),
        lit(1).alias("weight"),
    )

    mappings: list[LookupTable] = []
    improving = edge_count > 0
    while improving:
        merges, metrics = materialize_and_measure(
            _merges(graph, edge_count), gain=F.sum("gain")
        )
        mappings.append(materialize_label_mapping(merges))
        merged = relabel(graph, mappings[-1], "a", "b").groupBy("a", "b")
        graph = materialize(merged.agg(F.sum("weight").alias("weight")))
        improving = (metrics["gain"] or 0) / edge_count > min_gain

    repos = edges.groupBy("repo_name").agg(count("*").alias("contributor_count"))
    labelled = materialize(
        apply_label_mappings(repos.withColumn("b", repo_node), mappings, "b")
    )
    top_repo = min_by("repo_name", struct(-col("contributor_count"), "repo_name"))
    communities = labelled.groupBy("b").agg(
        top_repo.alias("community"), count("*").alias("repo_count")
    )
    internal_weight = F.sum(when(col("a") == col("b"), col("weight")).otherwise(0))
    cohesion = graph.groupBy("b").agg(
        (internal_weight / F.sum("weight")).alias("cohesion")
    )
    community_stats = communities.join(cohesion.hint("merge"), "b")
    return salted_join(labelled, community_stats, ["b"], spread="repo_name").select(
        "repo_name", "community", "contributor_count", "repo_count", "cohesion"
    )


def _merges(graph: DataFrame, edge_count: int) -> DataFrame:
    """Map each community to its highest-gain neighbour, if that is larger and proposes no merge.

    An edge links the contributors of community ``a`` to the repositories of community ``b``.
    """
    both_directions = stack(lit(2), "a", "b", lit(True), "b", "a", lit(False))
    endpoints = graph.select(
        both_directions.alias("node", "target", "is_user_end"), "weight"
    )
    user_weight = when(col("is_user_end"), col("weight")).otherwise(0.0)
    degrees = materialize(
        endpoints.groupBy("node").agg(
            F.sum(user_weight).alias("users"),
            F.sum(col("weight") - user_weight).alias("repos"),
        )
    )
    users, repos = col("users"), col("repos")
    target_users = col("their_users")
    target_repos = col("their_repos")
    expected_weight = (users * target_repos + repos * target_users) / edge_count
    edges = (
        endpoints.filter(col("node") != col("target"))
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    target_degrees = degrees.toDF("target", "their_users", "their_repos")
    edges = salted_join(edges, degrees, ["node"], spread="target", counted_on=endpoints)
    edges = salted_join(
        edges, target_degrees, ["target"], spread="node", counted_on=endpoints
    )
    candidates = edges.withColumn("gain", col("weight") - expected_weight).filter(
        col("gain") > 0
    )
    # The tiebreaker is symmetric, so both endpoints always select the globally best edge.
    tiebreaker = xxhash64("node").bitwiseXOR(xxhash64("target"))
    is_smaller = struct(
        (users + repos).alias("size"), xxhash64("node").alias("lot")
    ) < struct(
        (target_users + target_repos).alias("size"), xxhash64("target").alias("lot")
    )
    proposals = first_per_group(
        candidates, ["node"], [desc("gain"), tiebreaker]
    ).filter(is_smaller)
    merge_sources = proposals.select(col("node").alias("target")).hint("merge")
    return proposals.join(merge_sources, "target", "left_anti").select(
        "node", "target", "gain"
    )
