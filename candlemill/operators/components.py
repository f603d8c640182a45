"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.joins import skew_join
from candlemill.scratch import Materializer, freeze, staging

EDGES_PER_TASK = 500_000


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to ``size - 1`` in an in-memory graph."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def connected_components(
    edge_list: DataFrame, keep: Materializer = freeze
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges as two columns of the same type.

    The root is the component's smallest node and has no row of its own. Each task first compresses paths locally,
    `EDGES_PER_TASK` edges at a time. The large-star/small-star algorithm of Kiveris et al. (2014) then converges in a
    few iterations, even for long chains, without collecting a component in one task. Intermediate data is released on
    return; only the result is retained, materialized by ``keep``.
    """
    with staging() as stage:
        edges = stage(edge_list.toDF("node", "root"))
        num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
        edges = stage(
            edges.coalesce(num_partitions).mapInArrow(_compress_paths, edges.schema)
        )
        while not _is_star_forest(edges):
            edges = stage(_small_star(stage(_large_star(edges))))
        return keep(edges)


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_TASK:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["node"], edges["root"]])
    node_ids, node_indices = np.unique(
        endpoints.to_numpy(zero_copy_only=False), return_inverse=True
    )
    roots = find_component_roots(len(node_ids), *node_indices.reshape(2, -1))
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    nodes = pa.array(node_ids, endpoints.type)
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node to the smallest node that its current root points to."""
    min_roots = edges.groupBy(F.expr("node AS root")).agg(F.expr("min(root) AS least"))
    joined = skew_join(edges, min_roots, ["root"])
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Relink each node and all of its roots to the smallest of those roots."""
    min_roots = edges.groupBy("node").agg(F.expr("min(root) AS least"))
    joined = skew_join(edges, min_roots, ["node"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    not_converged = F.expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()
