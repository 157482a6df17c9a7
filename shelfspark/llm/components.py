"""Group near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shelfspark.operators.frames import skew_join
from shelfspark.operators.graphs import connected_components


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component, preserving connectivity.

    Running this in the task that finds the edges reduces the pairs in a dense cluster to one edge per member.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `least_id` in each connected component. `node` must be unique in `nodes_df`."""
    roots_df = nodes_df.join(connected_components(edges_df), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids_df = roots_df.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return skew_join(roots_df, component_ids_df, "root").drop("root")
