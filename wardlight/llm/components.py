"""Find the connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from wardlight.operators.joins import fits_broadcast, join_dimension
from wardlight.sources.scratch import materialize


def contract(edges: np.ndarray) -> np.ndarray:
    """Reduce an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.column_stack([nodes, nodes[roots]])[roots != np.arange(len(nodes))]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration assigns every node its smallest neighbour as parent and relinks every edge to the
    parents of its endpoints. Paths halve and trees merge until only star graphs remain, so the iteration
    count is logarithmic in the size of the largest component. The edge count never grows, and each
    iteration is materialised. Join skew from high-degree nodes is handled by broadcasting or salting.
    """
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    edges = materialize(edges.select(*endpoints).where("high > low").distinct())
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low")).toDF("node", "root")
        )
        can_broadcast = fits_broadcast(parents)
        joined_df = join_dimension(
            edges, parents.toDF("high", "above_high"), "high", small=can_broadcast
        )
        joined_df = join_dimension(
            joined_df, parents.toDF("low", "above_low"), "low", small=can_broadcast
        )
        if joined_df.where("above_high < low OR above_low IS NOT NULL").isEmpty():
            return parents
        new_endpoints = expr("if(above_high = low, high, above_high)"), coalesce(
            "above_low", "low"
        )
        new_edges = joined_df.select(
            greatest(*new_endpoints).alias("high"), least(*new_endpoints).alias("low")
        )
        edges = materialize(new_edges.where("high > low").distinct())
