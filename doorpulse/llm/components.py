"""Connected components of a graph with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import store
from doorpulse.operators.spread.joins import skew_aware_join


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's edges (an array of pairs) to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.column_stack([nodes, nodes[root]])[nodes != nodes[root]]


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum reachable node id. Component roots are omitted.

    ``graph_df`` is an edge list with columns ``node`` and ``other``. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., 2014). This converges in few iterations even on long chains, and no
    step increases the edge count.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("least")
    oriented_df = graph_df.select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    edges_df = store(oriented_df.filter(node != other).distinct())
    while True:
        adjacency = edges_df.union(edges_df.select(other, node)).groupBy(node)
        nodes_df = store(
            adjacency.agg(
                F.least(F.min(other), node).alias("least"), F.count("*").alias("degree")
            )
        )
        n_nodes, n_active = nodes_df.agg(
            F.count("*"), F.count_if((min_node < node) & (F.col("degree") > 1))
        ).first()
        if not n_active:
            return edges_df.withColumnRenamed("other", "component")
        neighbours_df = nodes_df.withColumnRenamed("node", "other")
        large_star_df = skew_aware_join(
            edges_df, neighbours_df, ["other"], "degree", n_keys=n_nodes, row_bytes=48
        )
        large_star_df = large_star_df.select(node, min_node.alias("other"))
        with_min_df = large_star_df.join(
            large_star_df.groupBy(node).agg(F.min(other).alias("least")), "node"
        )
        small_star_node = F.when(other == min_node, node).otherwise(other)
        edges_df = store(
            with_min_df.select(
                small_star_node.alias("node"), min_node.alias("other")
            ).distinct()
        )
