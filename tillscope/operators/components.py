"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a ``min`` per node and a join, and neither adds edges, so a long chain shrinks geometrically. The minimum
is aggregated map-side and the join splits hot keys, so no task receives all the edges of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.joins import lookup, with_group_totals
from tillscope.operators.layout import fits_broadcast
from tillscope.sources.scratch import discard, materialize, stage_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of ``edges`` (two columns of the same type) with its component's lowest node as ``root``."""
    edges = materialize(
        edges.select(
            F.greatest(*edges.columns).alias("high"),
            F.least(*edges.columns).alias("low"),
        )
    )
    while True:
        # If the edges are small enough to broadcast, run the same steps in one partition to avoid all shuffles.
        partitioned_edges = edges.coalesce(1) if fits_broadcast(edges) else edges
        neighbours = partitioned_edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        root = F.least("node", F.min("other")).alias("root")
        max_neighbour = F.max("other").alias("highest")
        nodes = materialize(neighbours.groupBy("node").agg(root, max_neighbour))
        # Converged: all components are stars once every node with a lower neighbour has no other neighbour.
        if nodes.filter("root < node AND root < highest").isEmpty():
            discard(edges)
            return nodes.drop("highest")
        with stage_scope() as retain:
            contracted = retain(
                materialize(
                    _small_star(_large_star(partitioned_edges, nodes)).distinct()
                )
            )
        discard(edges, nodes)
        edges = contracted


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood, itself included."""
    roots = nodes.select(F.col("node").alias("low"), "root")
    return lookup(edges, roots, "low", spread_by="high").select(
        "high", F.col("root").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    edges_with_root = with_group_totals(
        edges, ["high"], {"root": F.min("low")}, spread_by="low"
    )
    return edges_with_root.selectExpr(
        "if(low = root, high, low) AS high", "root AS low"
    )
