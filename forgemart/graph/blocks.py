"""The map-side step of connected components: label the components within each block of edges."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_block_components(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Within each block, map each ``node`` to the lowest-``rank`` ``target`` in its component.

    ``edges`` has endpoint columns ``a`` and ``b`` and their ranks ``a_rank`` and ``b_rank``.
    """

    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield _label_components(pa.Table.from_batches(block))
                block = []
        if block:
            yield _label_components(pa.Table.from_batches(block))

    return edges.mapInArrow(label_partition, "node string, target string, rank bigint")


def _label_components(edges: pa.Table) -> pa.RecordBatch:
    """Run a vectorized union-find that makes each component's lowest-ranked node its root."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])

    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[codes].reshape(2, -1)
    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]

    names = endpoints.dictionary.take(rank_order)
    target_ranks = ranks[rank_order][root]
    return pa.record_batch(
        {"node": names, "target": names.take(root), "rank": target_ranks}
    )
