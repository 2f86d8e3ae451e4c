"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import Store, workspace


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a task-local union-find forest, in place.

    Before and after the call, ``roots[i]`` is the smallest node connected to ``i``.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_connected_components(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each edge must point from a ``node`` to a smaller ``other``. In each iteration, a node takes its smallest neighbour
    as its parent. The edge to that parent is redirected to the grandparent, and every other edge to the parents of its
    endpoints (Liu and Tarjan, 2019). This halves path lengths and never increases the edge count. The parents are
    materialized so that Spark can split the skewed join partition of a root with many children.
    """
    edges = checkpoint(edges.distinct())
    while True:
        with workspace() as store_temp:
            parents = store_temp(
                edges.groupBy("node").agg(F.min("other").alias("parent"))
            )
            joined = edges.join(parents, "node").join(
                parents.toDF("other", "other_parent"), "other", "left"
            )
            is_parent_edge = F.col("other") == F.col("parent")
            endpoints = F.when(is_parent_edge, F.col("node")).otherwise(
                F.col("parent")
            ), F.coalesce("other_parent", "other")
            updated_edges = joined.select(
                F.greatest(*endpoints).alias("node"),
                F.least(*endpoints).alias("other"),
                (~is_parent_edge | F.col("other_parent").isNotNull()).alias("moved"),
            )
            edges = checkpoint(
                updated_edges.groupBy("node", "other").agg(
                    F.max("moved").alias("moved")
                )
            )
        converged = edges.filter("moved").isEmpty()
        edges = edges.filter("node != other").drop("moved")
        if converged:
            return edges.withColumnRenamed("other", "root")
