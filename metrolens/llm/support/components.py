"""Connected components of an edge list, computed by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation with a
map-side combine and a join that adaptive query execution can split, so no task has to hold an entire component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.frames import settle
from metrolens.operators.skew import prepare_skew_lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each id to the smallest id in its component, given ``pairs``, an edge list with two id columns.

    The result has an id column named after the first input column, and ``component_id``. The smallest id of each
    component is omitted. The number of iterations is logarithmic in the length of the longest chain.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("parent")
    )
    edges = settle(edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges.toDF(id_cols[0], "component_id")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component_id``, defaulting to its own id if it has no match in ``components``."""
    join_key = components.columns[0]
    return df.join(components, join_key, "left").withColumn(
        "component_id", F.coalesce("component_id", join_key)
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` with ``right`` within a task, updating ``labels`` in place to each component's smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels[:] = grandparents


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return node_stats.filter("is_child = 1 AND edges > 1").isEmpty()


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_skew_lookup(
        edges.groupBy("node").agg(F.min("parent")).toDF(join_key, "lowest"), join_key
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = edges.join(_min_parents(edges, "parent"), "parent", "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    joined = edges.join(_min_parents(edges, "node"), "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()
