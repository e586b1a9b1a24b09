"""Distributed connected components for graphs too large for a single machine.

Edges point from a ``node`` to a smaller ``parent``. In each iteration, tasks first merge components
locally within their partition. Then every node hooks onto its minimum parent's parent, and its
other edges are redirected to the parents of both endpoints (based on Liu and Tarjan, 2019). The
edge count never grows, and each component converges to a star rooted at its minimum node in a
logarithmic number of iterations. Every iteration is materialized, so losing an executor only
requires recomputing part of one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from feedwharf.operators.joins import lookup_join
from feedwharf.sinks.files import materialize_intermediate
from feedwharf.workers import ship_library

EDGE_SCHEMA = "node bigint, parent bigint"


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, batch_size: int = 10**6
) -> DataFrame:
    """Label each non-isolated node with its component's minimum ``first_id`` as ``component_id``.

    Args:
        nodes: One row per ``node``, with its ``first_id``.
        edges: Undirected ``node`` and ``parent`` pairs. Duplicates are allowed.
        batch_size: Number of edges that a task merges at a time.
    """
    leaves = _contract_to_stars(edges, batch_size)
    roots = leaves.select(col("parent").alias("node"), "parent").distinct()
    first_ids = nodes.select("node", "first_id")
    members = materialize_intermediate(
        leaves.unionByName(roots).join(first_ids, "node")
    )
    component_ids = materialize_intermediate(
        members.groupBy("parent").agg(F.min("first_id").alias("component_id"))
    )
    return lookup_join(members, component_ids, ["parent"]).select(
        "node", "component_id"
    )


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component. Nodes are indexed from 0."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _build_spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Build a forest with the same components as the input and at most one parent per node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parents = nodes[find_component_roots(*np.split(node_indices, 2), len(nodes))]
    is_leaf = parents != nodes
    return pa.record_batch({"node": nodes[is_leaf], "parent": parents[is_leaf]})


def _contract_to_stars(edges: DataFrame, batch_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, batch_size):
            yield _build_spanning_edges(
                batch["node"].to_numpy(), batch["parent"].to_numpy()
            )

    ship_library(edges.sparkSession)
    edges = edges.select("node", "parent")
    while True:
        edges = materialize_intermediate(
            edges.distinct().mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        unconverged_nodes = materialize_intermediate(_find_unconverged_nodes(edges))
        if unconverged_nodes.isEmpty():
            return edges
        edges = _hook_to_min_parent(edges, unconverged_nodes)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and degree > 1, with their minimum parent as ``smallest``."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    return (
        endpoints.groupBy("node")
        .agg(F.min("parent").alias("smallest"), count("*").alias("n_edges"))
        .filter("smallest IS NOT NULL AND n_edges > 1")
        .select("node", "smallest")
    )


def _hook_to_min_parent(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    edges = lookup_join(edges, unconverged_nodes, ["node"], "left")
    edges = lookup_join(
        edges, unconverged_nodes.toDF("parent", "grandparent"), ["parent"], "left"
    )
    min_parent = coalesce("smallest", "parent")
    src = when(col("parent") == min_parent, col("node")).otherwise(min_parent)
    dst = coalesce("grandparent", "parent")
    return edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            combined = pa.concat_batches(buffer)
            yield combined[:batch_size]
            buffer = [combined[batch_size:]]
    if buffer:
        yield pa.concat_batches(buffer)
