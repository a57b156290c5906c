"""Distributed connected components using partition-local graph contraction."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostpulse.llm.arrays import Batches
from hostpulse.llm.tables import salted_join, materialize

EDGES_PER_TASK = 500_000


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with their component's smallest node, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_edges(batches: Batches, level: int) -> Batches:
    """Map every node in a partition's edges to the root of its partition-local component."""
    edges = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    endpoints = np.concatenate(edges, axis=1).ravel()
    # All tasks choose roots by the same node ordering, which changes per level so that no chain stays sorted.
    odd_factor = np.random.default_rng(level).integers(1 << 62) * 2 + 1
    _, first_indices, inverse = np.unique(
        endpoints * odd_factor, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[_label_components(len(nodes), *inverse.reshape(2, -1))],
        }
    )


def _find_roots(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    edges = materialize(edges)
    num_tasks = math.ceil(edges.count() / edges_per_task)
    partitioned = (
        edges.repartitionByRange(num_tasks, "left", "right")
        if num_tasks > 1
        else edges.coalesce(1)
    )
    local_roots = materialize(
        partitioned.mapInArrow(
            partial(_contract_edges, level=level), "node long, root long"
        )
    )
    if num_tasks <= 1:
        return local_roots
    # A node has at most one row per task here, regardless of its degree.
    with_parent = materialize(
        local_roots.withColumn(
            "parent", F.min("root").over(Window.partitionBy("node"))
        ).distinct()
    )
    root_edges = (
        with_parent.filter("root != parent")
        .selectExpr("parent AS left", "root AS right")
        .distinct()
    )
    parent_roots = _find_roots(root_edges, edges_per_task, level + 1).withColumnRenamed(
        "node", "parent"
    )
    children = with_parent.filter("root = parent").drop("root")
    parent_stats = materialize(
        children.groupBy("parent").count().join(parent_roots, "parent")
    )
    resolved = salted_join(
        children, parent_stats, ["parent"], "count", salt=["node"], how="left"
    )
    return materialize(
        resolved.select("node", F.coalesce("root", "parent").alias("root"))
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the long columns ``left`` and ``right`` with a ``root`` identifying its component.

    Each task contracts about ``edges_per_task`` edges; a high-degree node's edges are split across tasks like any
    others. Roots that share a node form the next, smaller graph, until it fits in a single task.
    """
    return _find_roots(edges.select("left", "right"), edges_per_task, level=0)
