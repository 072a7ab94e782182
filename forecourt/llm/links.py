"""Partition-local graph contraction, so that connected components converges in fewer iterations."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The approximate number of edges that one task holds in memory.
EDGES_PER_TASK = 2_000_000


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving connectivity.

    ``edges`` has two node id columns and must be materialized. Its files are not split across
    tasks, so edges that were written together, such as all those of one node, stay co-located.
    """
    n_tasks = edges.count() // EDGES_PER_TASK + 1
    return edges.coalesce(n_tasks).mapInArrow(
        _emit_star_edges, "node bigint, root bigint"
    )


def _emit_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [np.column_stack(batch.columns) for batch in batches]
    nodes, edges = np.unique(
        np.vstack([np.zeros((0, 2), np.int64), *pairs]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
