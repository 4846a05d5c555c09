"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint
from rankmeans.operators.skew import salt_hot_keys

MAX_BROADCAST_NODES = 500_000


def connected_components(
    edges: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Compute ``(node, component_id)`` from ``(node, other)`` edges, omitting the minimum node of each component.

    In each iteration, a node takes its minimum neighbour as its parent. The parent edge is redirected to the
    grandparent and every other edge to the parents of its endpoints, until only stars remain (Liu and Tarjan, 2019).
    The edge count never grows, long paths are halved, and each iteration is checkpointed.
    """
    edges = checkpoint(
        _canonicalize_edges(edges.select("node", "other", F.lit(True).alias("moved")))
    )
    while not edges.filter("moved").isEmpty():
        parents = checkpoint(edges.groupBy("node").agg(F.min("other")))
        use_broadcast = parents.count() <= max_broadcast_nodes
        with_parents = _join_parents(
            _join_parents(edges, parents, "node", use_broadcast),
            parents,
            "other",
            use_broadcast,
        )
        is_parent_edge = F.col("other") == F.col("node_parent")
        next_edges = with_parents.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("node_parent"))
            .alias("node"),
            F.coalesce("other_parent", "other").alias("other"),
            (~is_parent_edge | F.col("other_parent").isNotNull()).alias("moved"),
        )
        edges = checkpoint(_canonicalize_edges(next_edges))
    return edges.select("node", F.col("other").alias("component_id"))


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component within a task, reducing many edges to one per node."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller endpoint, and deduplicate."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return (
        edges.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


def _join_parents(
    edges: DataFrame, parents: DataFrame, endpoint_col: str, use_broadcast: bool
) -> DataFrame:
    parents = parents.toDF(endpoint_col, f"{endpoint_col}_parent")
    if use_broadcast:
        return edges.join(F.broadcast(parents), endpoint_col, "left")
    edges, parents = salt_hot_keys(edges, parents, [endpoint_col])
    return edges.join(parents, [endpoint_col, "_salt"], "left").drop("_salt")
