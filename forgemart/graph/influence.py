"""PageRank on the bipartite graph of users and the repositories they have interacted with."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from forgemart.operators.events import complete_events
from forgemart.operators.joins import salted_join
from forgemart.sources.scratch import materialize, materialize_and_measure

DAMPING = 0.85
ITERATIONS = 20

EDGES_PER_SHARD = 100_000
EDGES_PER_PARTITION = 2_000_000
STEPS_PER_CHECKPOINT = 5


def repo_influence(
    events: DataFrame,
    iterations: int = ITERATIONS,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each repository's PageRank ``score`` and user count over deduplicated edges.

    Repository scores depend only on user scores and vice versa. Each iteration therefore updates
    just one side, alternating between the two, which skips the half of the computation that
    doesn't affect the final repository scores.

    Nodes get numeric IDs and edges are partitioned once per direction, so iterations shuffle only
    numbers. The edges of a high-degree node are split into shards of about ``edges_per_shard``,
    and its score is replicated to each shard.
    """
    nodes, edges, counts = _build_indexed_graph(events)
    node_count = max(counts["nodes"], 1)
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(counts["edges"] / EDGES_PER_PARTITION),
        min(parallelism, counts["edges"] // edges_per_shard + 1),
    )

    def count_shards(degree_col: str) -> Column:
        return ceil(col(degree_col) / edges_per_shard)

    def build_directed_edges(source: str, target: str) -> DataFrame:
        directed_edges = edges.select(
            col(source).alias("source"),
            pmod(xxhash64(target), count_shards(f"{source}_degree")).alias("shard"),
            col(target).alias("node"),
            col(f"{target}_degree").alias("degree"),
        )
        return directed_edges.repartition(num_partitions, "source", "shard").persist()

    def propagate_scores(scores: DataFrame, directed_edges: DataFrame) -> DataFrame:
        contributions = scores.select(
            col("node").alias("source"),
            explode(sequence(lit(0), count_shards("degree") - 1)).alias("shard"),
            (col("score") / col("degree")).alias("share"),
        ).repartition(num_partitions, "source", "shard")
        return (
            directed_edges.join(contributions.hint("shuffle_hash"), ["source", "shard"])
            .groupBy("node", "degree")
            .agg(((1 - DAMPING) / node_count + DAMPING * F.sum("share")).alias("score"))
        )

    to_users = build_directed_edges("repo", "user")
    to_repos = build_directed_edges("user", "repo")
    start_nodes = nodes.filter(col("side") == ("user" if iterations % 2 else "repo"))
    scores = start_nodes.select("node", "degree", lit(1 / node_count).alias("score"))
    try:
        for steps_left in reversed(range(iterations)):
            scores = propagate_scores(scores, to_users if steps_left % 2 else to_repos)
            if steps_left % STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
    finally:
        to_users.unpersist()
        to_repos.unpersist()
    return nodes.join(scores.drop("degree"), "node").select(
        col("name").alias("repo_name"), col("degree").alias("user_count"), "score"
    )


def _build_indexed_graph(
    events: DataFrame,
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return materialized nodes and edges with their counts. Edges include endpoint degrees."""
    pairs = (
        complete_events(events).select("actor_login", "repo_name").toDF("user", "repo")
    )
    pairs, edge_metrics = materialize_and_measure(pairs.distinct(), edges=count("*"))
    nodes, node_metrics = materialize_and_measure(
        pairs.unpivot([], None, "side", "name")
        .groupBy("side", "name")
        .agg(count("*").alias("degree"))
        .withColumn("node", monotonically_increasing_id()),
        nodes=count("*"),
    )
    edges = name_pairs = pairs.toDF("user_name", "repo_name")
    for side, other in (("user", "repo"), ("repo", "user")):
        lookup = nodes.filter(col("side") == side).select("name", "node", "degree")
        lookup = lookup.toDF(f"{side}_name", side, f"{side}_degree")
        edges = salted_join(
            edges, lookup, [f"{side}_name"], f"{other}_name", counted_on=name_pairs
        )
    return (
        nodes,
        materialize(edges.drop("user_name", "repo_name")),
        node_metrics | edge_metrics,
    )
