"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.functions.columns import aggregate_by_key
from courtledger.operators.skew import lookup_join
from courtledger.sources.scratch import materialize


def with_min_per_key(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Add each key's minimum as ``lowest``. Unlike a window, the join can split a hot key."""
    return lookup_join(
        df, aggregate_by_key(df, [key], {"lowest": f"min({value_column})"}), [key]
    )


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_min_per_key(
        _to_bidirectional_edges(edges), "node", "neighbour"
    ).filter("neighbour > node")
    return neighbours.selectExpr("neighbour AS high", "least(node, lowest) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    edges_with_min = with_min_per_key(edges, "high", "low")
    return edges_with_min.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degree_aggs = {"links": "count(1)", "downward": "count_if(neighbour < node)"}
    nodes = aggregate_by_key(_to_bidirectional_edges(edges), ["node"], degree_aggs)
    return nodes.filter("downward > 0 AND links > 1").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``high``-``low`` edges to one edge from each node to its component's minimum node.

    Alternating large-star and small-star steps shorten a path geometrically (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def update_connected_components(
    components: DataFrame, new_edges: DataFrame
) -> DataFrame:
    """Merge edges into a ``find_connected_components`` result, iterating only over the new ones."""
    for endpoint in ("high", "low"):
        roots = components.selectExpr(f"high AS {endpoint}", f"low AS {endpoint}_root")
        new_edges = lookup_join(new_edges, roots, [endpoint])
    endpoints_sql = "coalesce(high_root, high), coalesce(low_root, low)"
    contracted = new_edges.selectExpr(
        f"greatest({endpoints_sql}) AS high", f"least({endpoints_sql}) AS low"
    )
    merged = find_connected_components(contracted.filter("high > low"))
    remapped = lookup_join(
        components, merged.selectExpr("high AS low", "low AS root"), ["low"]
    )
    return materialize(
        remapped.selectExpr("high", "coalesce(root, low) AS low").union(merged)
    )
