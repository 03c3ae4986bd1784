"""Detect near-duplicate documents with Order MinHash and verify them by banded alignment.

Exact duplicates collapse into one *node*, and nodes with a matching sketch share an LSH *bucket*.
Candidate pairs are never materialized. Instead, each node is assigned to one *group*, keyed by the
highest-weight bucket within two hops, and groups are hash-partitioned into *blocks* of bounded
size. A task verifies one *tile* (a block paired with itself or with another block that shares
buckets with it) and returns fewer edges than the tile has texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from forgemart.graph.components import find_connected_components
from forgemart.graph.contraction import apply_label_mappings
from forgemart.llm.arrays import chunks
from forgemart.llm.columns import (
    DOC_KEY_TYPE,
    attach,
    extract_doc_id,
    select_keyed_texts,
)
from forgemart.llm.order_minhash import OrderMinHash
from forgemart.operators.joins import LookupTable
from forgemart.operators.relational import union_all
from forgemart.session import SHUFFLE_PARTITIONS
from forgemart.sources.scratch import materialize

# Target shingles per block. A minimum weight per text bounds the number of short texts in a block.
BLOCK_WEIGHT = 500_000
MIN_TEXT_WEIGHT = 2_000
# Larger groups get a pre-pass to find connected components that can skip all-pairs comparison.
MAX_UNSORTED_BLOCKS = 16


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row.

    A cluster is a connected component of similar texts. Its ``class_id`` is its smallest
    ``doc_id``, and all its other documents are duplicates. Case and punctuation are ignored. Texts
    without words match only exact copies, and null text is treated as empty. Null ids sort last.
    Rows with the same id and text are treated as one document, but each is returned and counts
    towards the cluster size.
    """
    return _assign_clusters(docs, minhash).select(
        extract_doc_id("doc").alias("doc_id"),
        extract_doc_id("first").alias("class_id"),
        "class_size",
        (col("doc") != col("first")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest id, unchanged."""
    members = materialize(_assign_clusters(docs, minhash).filter(col("class_size") > 1))
    doc_counts = members.groupBy("doc", "first").count()
    is_first = col("doc") == col("first")
    is_repeated = col("count") > 1
    excluded_docs = LookupTable(
        doc_counts.filter(~is_first | is_repeated).select("doc")
    )
    repeated_docs = LookupTable(doc_counts.filter(is_first & is_repeated).select("doc"))
    unique_docs = attach(docs, excluded_docs.rows, "left_anti")
    if repeated_docs.is_empty:
        return unique_docs
    return unique_docs.union(
        attach(docs, repeated_docs.rows, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _assign_clusters(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each row's ``doc`` key, its cluster's smallest key (``first``) and ``class_size``."""
    texts = select_keyed_texts(docs)
    sketches = materialize(_compute_sketches(texts, minhash))
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(
            F.min(struct("doc", "weight", "sketch")).alias("one"),
            count("*").alias("copies"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "one.*"
        )
    )
    edges = _find_similarity_edges(texts, _group_candidates(nodes, minhash), minhash)
    labelled = materialize(
        _with_component(nodes.select("node", "digest", "doc", "copies"), edges)
    )
    cluster_aggs = F.min("doc").alias("first"), F.sum("copies").alias("class_size")
    clusters = LookupTable(
        labelled.groupBy("component").agg(*cluster_aggs).filter(col("class_size") > 1)
    )
    clusters_by_digest = clusters.join_to(labelled, ["component"], spread="node")
    clusters_by_digest = LookupTable(
        clusters_by_digest.select("digest", "first", "class_size")
    )
    return clusters_by_digest.join_to(
        sketches.select("doc", "digest"), ["digest"], "doc", "left"
    ).select(
        "doc",
        coalesce("first", "doc").alias("first"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def _compute_sketches(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles = minhash.shingles(chunk["text"])
            weights = pa.array(
                [max(len(sequence), MIN_TEXT_WEIGHT) for sequence in shingles]
            )
            sketches = pa.array(
                [minhash.sketch(sequence) for sequence in shingles],
                pa.list_(pa.int64()),
            )
            keys = chunk.select(["doc", "digest"])
            yield keys.append_column("weight", weights).append_column(
                "sketch", sketches
            )

    schema = f"doc {DOC_KEY_TYPE}, digest binary, weight bigint, sketch array<bigint>"
    return texts.withColumn("digest", unhex(md5("text"))).mapInArrow(
        sketch_texts, schema
    )


def _group_candidates(nodes: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return nodes with enough shared ``buckets`` to be candidates, each assigned to a ``group``.

    The grouping does not affect the final clusters. Searching buckets within two hops co-locates
    near duplicates in one group, so most texts are shuffled to a single tile.
    """
    node_buckets = nodes.select("node", "weight", explode("sketch").alias("bucket"))
    size_aggs = count("*").alias("nodes"), F.sum("weight").alias("load")
    bucket_sizes = node_buckets.groupBy("bucket").agg(*size_aggs)
    shared_buckets = LookupTable(
        bucket_sizes.filter(col("nodes") > 1).select("bucket", "load")
    )
    first_hop = materialize(
        shared_buckets.join_to(node_buckets, ["bucket"], spread="node")
        .groupBy("node")
        .agg(
            F.max(struct("load", "bucket")).alias("best"),
            collect_list("bucket").alias("all"),
        )
        .filter(size("all") >= minhash.min_agreeing)
    ).select("node", "best", explode("all").alias("bucket"))
    second_hop = LookupTable(
        first_hop.groupBy("bucket").agg(F.max("best").alias("best"))
    )
    return (
        second_hop.join_to(first_hop.drop("best"), ["bucket"], spread="node")
        .groupBy("node")
        .agg(
            F.max("best")["bucket"].alias("group"),
            collect_list("bucket").alias("buckets"),
        )
        .join(nodes.select("node", "doc", "weight", "sketch"), "node")
    )


def _find_similarity_edges(
    texts: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar candidates.

    Each oversized group is first partitioned into blocks with two different salts, and each block
    is verified independently. This connects a large component with linear work. The component then
    becomes a ``settled`` group, whose members are compared only with texts outside the group.
    """
    members = materialize(candidates.withColumn("settled", lit(False)))
    block_counts = _block_counts(members, "group")
    edge_dfs = []
    oversized_groups = block_counts.stored.filter(col("blocks") > MAX_UNSORTED_BLOCKS)
    if not oversized_groups.isEmpty():
        blocks = (
            _block_id("group", xxhash64("node", lit(salt)), salt) for salt in (1, 2)
        )
        tiles = array(*(_tile_assignment(block, block) for block in blocks))
        prepass_members = LookupTable(oversized_groups).join_to(
            members, ["group"], spread="node"
        )
        edge_dfs.append(
            _verify_candidates(
                texts, prepass_members.withColumn("tiles", tiles), minhash
            )
        )
        members = _settle_large_components(members, edge_dfs[0])
        block_counts = _block_counts(members, "group")
    with_block_counts = block_counts.join_to(members, ["group"], "node", "left").fillna(
        {"blocks": 1}
    )
    edge_dfs.append(
        _verify_candidates(
            texts,
            members.join(_assign_tiles(with_block_counts, minhash), "node"),
            minhash,
        )
    )
    return union_all(edge_dfs)


def _block_counts(members: DataFrame, group: str) -> LookupTable:
    """Return the number of ``blocks`` for each group that needs more than one."""
    n_blocks = ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks")
    return LookupTable(members.groupBy(group).agg(n_blocks).filter(col("blocks") > 1))


def _settle_large_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Move each connected component larger than one block into its own ``settled`` group."""
    labelled = materialize(_with_component(members, edges))
    with_block_counts = _block_counts(labelled, "component").join_to(
        labelled, ["component"], "node", "left"
    )
    is_settled = col("blocks").isNotNull()
    group = when(is_settled, xxhash64("component")).otherwise(col("group"))
    return materialize(
        with_block_counts.withColumns({"settled": is_settled, "group": group})[
            members.columns
        ]
    )


def _assign_tiles(members: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each node's ``tiles``, pairing its block with every block of each candidate group."""
    node_buckets = members.withColumn("bucket", explode("buckets"))
    bucket_groups = node_buckets.select(
        "bucket", col("group").alias("other"), col("blocks").alias("other_blocks")
    )
    return (
        LookupTable(bucket_groups.distinct())
        .join_to(node_buckets, ["bucket"], spread="node")
        .filter(~col("settled") | (col("other") != col("group")))
        .groupBy("node", _block_id("group", xxhash64("node")).alias("own"), "other")
        .agg(count("*").alias("shared"), F.max("other_blocks").alias("blocks"))
        .filter(col("shared") >= minhash.min_agreeing)
        .withColumn("number", explode(F.sequence(lit(0), col("blocks") - 1)))
        .groupBy("node")
        .agg(
            collect_list(
                _tile_assignment(col("own"), _block_id("other", col("number")))
            ).alias("tiles")
        )
    )


def _block_id(group: str, number: Column, salt: int = 0) -> Column:
    return xxhash64(group, pmod(number, "blocks"), lit(salt))


def _tile_assignment(node_block: Column, other_block: Column) -> Column:
    """Return a struct of the tile's two block ids and the ``side`` that contains the node."""
    low = least(node_block, other_block).alias("low")
    high = greatest(node_block, other_block).alias("high")
    return struct(low, high, (node_block > other_block).alias("side"))


def _verify_candidates(
    texts: DataFrame, members: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Shuffle each member's text to its ``tiles`` and materialize the verified edges."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sketches = np.stack(tile["sketch"].to_numpy())
        sides = None if tile["low"][0] == tile["high"][0] else tile["side"].to_numpy()
        pairs = np.array(
            [*minhash.spanning_links(tile["text"], sketches, sides)], np.int64
        )
        a, b = tile["node"].to_numpy()[pairs.reshape(-1, 2)].T
        return pa.table({"a": a, "b": b})

    row_bytes = 8 * minhash.sketches + 48 * size("tiles")
    member_lookup = LookupTable(
        members.select("doc", "node", "sketch", "tiles"), row_bytes
    )
    # Tile sizes are skewed. Range partitioning balances texts across tasks; hashing would not.
    n_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    edges = (
        texts.join(member_lookup.rows, "doc")
        .dropDuplicates(["doc"])
        .select("node", "sketch", "text", inline("tiles"))
        .repartitionByRange(n_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )
    return materialize(edges.select(col("a").cast("string"), col("b").cast("string")))


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.withColumn("component", col("node").cast("string"))
    return apply_label_mappings(labelled, find_connected_components(edges), "component")
