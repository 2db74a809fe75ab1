"""Compute connected components by alternating large-star and small-star rounds.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each round runs two aggregations and two
joins on staged tables, so no task collects a node's neighbours and adaptive query execution can split the skewed
partitions of high-degree nodes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from millpond.llm.staging import Staging


def connected_components(
    nodes: DataFrame, edges: DataFrame, staging: Staging
) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the minimum ``first_id`` in each node's connected component.

    ``nodes`` has a unique ``node`` and its ``first_id``. ``edges`` holds undirected ``(node, root)`` pairs.
    """
    with_roots = nodes.join(
        _find_component_roots(edges, staging), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    with_roots = staging.save(with_roots)
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    component_ids = staging.save(components.filter("size > 1").drop("size"))
    labelled = with_roots.join(component_ids, "root", "left")
    return labelled.select(
        *nodes.columns, coalesce("component_id", "first_id").alias("component_id")
    )


def local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index reachable from each node. Tasks emit these roots instead of all their edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _find_component_roots(raw_edges: DataFrame, staging: Staging) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own."""
    edges = raw_edges.filter("node <> root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        edges = staging.save(edges.distinct())
        endpoints = edges.selectExpr("explode(array(node, root)) AS centre", "root")
        stats = endpoints.groupBy("centre").agg(
            F.min("root").alias("lowest"), count("*").alias("degree")
        )
        # At convergence the graph is a star forest: any node with a smaller neighbour has degree 1.
        unconverged = staging.save(
            stats.filter("lowest < centre AND degree > 1").selectExpr(
                "centre AS root", "lowest"
            )
        )
        if not unconverged.count():
            return edges
        large_star = edges.join(unconverged, "root", "left").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        root_bounds = large_star.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        multi_root_nodes = staging.save(
            root_bounds.filter("lowest < highest").drop("highest")
        )
        edges = large_star.join(multi_root_nodes, "node", "left").selectExpr(
            "IF(root > lowest, root, node) AS node", "coalesce(lowest, root) AS root"
        )
