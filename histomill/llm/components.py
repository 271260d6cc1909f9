"""Connected components of an edge list, computed locally in one task or across the cluster."""

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame

from histomill.functions.sql import named_columns
from histomill.operators.joins import ROW_OVERHEAD_BYTES, Lookup
from histomill.workspace import materialise, observe_metrics, temporary_table

_EDGE_BYTES = ROW_OVERHEAD_BYTES + 16


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to `n_nodes` - 1.

    Emitting roots instead of edges limits a task to one row per node, however dense the graph.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def connected_components(edges_df: DataFrame) -> Lookup:
    """Given edges (``node``, ``other``), map each ``node`` to its ``component``'s smallest node.

    That smallest node has no row of its own. Alternating small-star and large-star steps (Kiveris
    et al. 2014) flatten every component into a star, in a number of iterations logarithmic in its
    size. Each step is a partial aggregation and a lookup join, so no task collects all neighbours
    of a high-degree node, and the edge count never grows.
    """
    edges = edges_df.where("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low", "true AS moved"
    )
    # Write each iteration to a table. A checkpoint would keep the plan's size estimate, which each
    # iteration raises to the fourth power, until the planner spends minutes multiplying it.
    with ExitStack() as temp_tables:
        while True:
            deduplicated = edges.groupBy("high", "low").agg(
                *named_columns(moved="bool_or(moved)")
            )
            deduplicated, metrics = observe_metrics(
                deduplicated, n_edges="count(*)", n_moved="count_if(moved)"
            )
            with temp_tables.pop_all():
                edges = temp_tables.enter_context(temporary_table(deduplicated))
            max_bytes = metrics.get["n_edges"] * _EDGE_BYTES
            if not metrics.get["n_moved"]:
                components = materialise(
                    edges.selectExpr("high AS node", "low AS component")
                )
                return Lookup(components, ["node"], max_bytes)
            edges = _with_min_neighbour(edges, "high", max_bytes).selectExpr(
                "if(low = lowest, high, low) AS high",
                "lowest AS low",
                "low != lowest AS moved",
            )
            edges = _with_min_neighbour(edges, "low", max_bytes).selectExpr(
                "high",
                "coalesce(lowest, low) AS low",
                "moved OR lowest IS NOT NULL AS moved",
            )


def _with_min_neighbour(edges: DataFrame, join_key: str, max_bytes: int) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of the `join_key` node, or null if none is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*named_columns(lowest="min(low)"))
        .toDF(join_key, "lowest")
    )
    return Lookup.at_most(max_bytes, min_neighbours, join_key).attach(edges, "left")
