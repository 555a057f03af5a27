"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hashing import mix64
from larder.llm.storage import materialize

EDGES_PER_BATCH = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` of its component.

    Edges are range-partitioned to spread high-degree nodes across tasks. Each task contracts its
    edges to local roots, and roots that share a node form the edges of the next, smaller graph.
    Roots are chosen in hash order, so even a long chain shrinks by a constant factor per iteration.
    """
    parent_dfs = []
    edges = materialize(edges.filter(F.col("a") != F.col("b")), "edges")
    while True:
        symmetric_edges = edges.union(edges.select("b", "a")).repartitionByRange(
            "a", "b"
        )
        local_roots = symmetric_edges.sortWithinPartitions("a").mapInArrow(
            _contract_edges, "node long, root long"
        )
        local_roots = materialize(local_roots, "stars")
        parent_df = local_roots.groupBy("node").agg(F.min("root").alias("parent"))
        parent_dfs.append(parent_df)
        root_edges = local_roots.join(parent_df, "node").filter(
            F.col("root") != F.col("parent")
        )
        edges = materialize(
            root_edges.selectExpr("root AS a", "parent AS b").distinct(), "edges"
        )
        if edges.isEmpty():
            break
    roots = parent_dfs.pop().selectExpr("node", "parent AS root")
    for parent_df in reversed(parent_dfs):
        parent_roots = roots.withColumnRenamed("node", "parent")
        roots = parent_df.join(parent_roots, "parent", "left").select(
            "node", F.coalesce("root", "parent").alias("root")
        )
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, EDGES_PER_BATCH):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = mix64(endpoints.view(np.uint64))
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        labels = merge_labels(np.arange(len(nodes)), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[labels]})


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches, yielding a table whenever ``min_rows`` is reached, then flush the remainder."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]`` (union-find), labelling each by its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (grandparents := labels[labels])).any():
            labels = grandparents
    return labels
