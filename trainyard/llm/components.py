"""Compute connected components of a graph of any size by iterative hooking and shortcutting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from trainyard.scratch import materialize, materialize_with_totals


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its component's minimum, ``root``.

    Roots have no row of their own. In each iteration, a node takes its smallest neighbour as its
    parent, shortcuts to its grandparent, and moves its other edges to the parent (Liu and Tarjan,
    2019). The edge count never grows, and the iteration count is logarithmic in the longest path.
    Aggregations only collect minima and joins use materialized tables, so Spark can split a very
    large component across tasks.
    """
    src, dst = (edge_list[name] for name in edge_list.columns)
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    edges = materialize(edge_list.filter(src != dst).select(*endpoints).distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        new_dst = coalesce("above", "root")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        updated_edges = joined.filter(new_src != new_dst).select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        distinct_edges = updated_edges.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges, totals = materialize_with_totals(distinct_edges, moved=count_if("moved"))
        edges = edges.drop("moved")
        if not totals["moved"]:
            return edges


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place within a task. ``roots`` maps nodes to their component minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
