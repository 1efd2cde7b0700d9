"""Distributed connected components for graphs too large for a single machine.

Each iteration has two steps, as in Kiveris et al. (2014), "Connected Components in MapReduce and
Beyond": each partition contracts its edges into stars, then pointer jumping replaces each edge's
lower endpoint with that endpoint's lowest neighbour. Every iteration is materialized, so losing an
executor recomputes only one iteration.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    pairs: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Compute connected components from edges given as ``left`` and ``right`` id pairs.

    Returns each ``id`` with its ``component``, the lowest reachable id. The root of each component
    (its lowest id) is omitted.
    """
    edges = pairs.selectExpr(
        "greatest(left, right) AS id", "least(left, right) AS component"
    )
    while True:
        star_edges = edges.mapInArrow(
            lambda batches: _contract_edges(batches, edges_in_memory), edges.schema
        )
        star_edges = materialize(star_edges, "stars")
        endpoints = star_edges.selectExpr(
            "stack(2, id, component, component, NULL) AS (node, lower)"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.coalesce(F.min("lower"), F.col("node")).alias("lowest"),
            F.count("lower").alias("n_lower"),
            F.count("*").alias("n_edges"),
        )
        internal_nodes = materialize(
            node_stats.filter("n_edges > 1 OR n_lower = 0"), "inner-nodes"
        )
        if internal_nodes.filter("n_lower > 0").isEmpty():
            return star_edges
        parents = internal_nodes.selectExpr("node AS component", "lowest")
        edges = salted_join(star_edges, parents, ["component"]).selectExpr(
            "id", "lowest AS component"
        )
        edges = edges.repartition("id").sortWithinPartitions("id")


def _contract_edges(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        edge_count += len(batch)
        if edge_count >= max_edges:
            star_edges = _to_star_edges(np.concatenate(buffer))
            # The last node may have more edges in later batches, so carry over its star edge.
            carryover_mask = star_edges[:, 0] == buffer[-1][-1, 0]
            yield _edges_to_batch(star_edges[~carryover_mask])
            buffer = [star_edges[carryover_mask]]
            edge_count = 0
    if buffer:
        yield _edges_to_batch(_to_star_edges(np.concatenate(buffer)))


def _edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": edges[:, 0], "component": edges[:, 1]})


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to the lowest node in its local connected component."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    left = node_indices[0::2]
    right = node_indices[1::2]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return np.column_stack([nodes, nodes[roots]])[roots != np.arange(len(nodes))]
