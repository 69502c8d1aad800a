"""Connected components for distributed graphs and for small in-memory graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.corpus import look_up, checkpoint_to_storage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, ``least``.

    Each edge points from a ``node`` to a ``lower`` one. The smallest node of a component has no
    row of its own in the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014, which take about log n iterations and never increase the edge
    count. A node's neighbours are only aggregated or salted, so the edges of a high-degree node
    are never collected in a single task.
    """
    edges = checkpoint_to_storage(edges.select("node", "lower").distinct(), "links")
    while not _is_star_forest(edges):
        min_neighbours = _min_neighbours(edges).toDF("lower", "lowest")
        large_star = look_up(edges, min_neighbours, ["lower"], "left")
        large_star = checkpoint_to_storage(
            large_star.selectExpr("node", "coalesce(lowest, lower) AS lower"), "links"
        )
        small_star = look_up(
            large_star, _min_neighbours(large_star), ["node"]
        ).selectExpr("if(lower = lowest, node, lower) AS node", "lowest AS lower")
        edges = checkpoint_to_storage(small_star.distinct(), "links")
    return edges.toDF("node", "least")


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` pair in ``roots``; return each item's smallest set member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edges."""
    return (
        edges.selectExpr("stack(2, node, true, lower, false) AS (node, downwards)")
        .groupBy("node")
        .agg(F.expr("bool_or(downwards) AND count(*) > 1 AS unsettled"))
        .agg(F.count_if("unsettled"))
        .first()[0]
        == 0
    )
