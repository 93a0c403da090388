"""Connected components of ids that are linked through shared records.

This uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in path length, and the edge count never increases. Each
iteration is materialised to shared storage, so losing an executor only reruns tasks from the current iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.joins import salted_join
from kerbside.workspace import materialize

# Maximum edges per node to sort in a single window task. Above this, use an aggregation and a salted join instead.
_MAX_WINDOW_EDGES = 100_000


def find_connected_components(df: DataFrame, node: str, via: str) -> DataFrame:
    """Return the ``component`` (its minimum node id) and ``component_size`` for each distinct non-null ``node``.

    Nodes are connected if they share a non-null value of ``via``.
    """
    links = df.selectExpr(f"{node} AS node", f"{via} AS via").dropna().distinct()
    shared = (
        links.groupBy("via")
        .agg(F.min("node").alias("least"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    edges = (
        salted_join(links, shared, ["via"])
        .filter("node > least")
        .select("node", "least")
        .distinct()
    )
    stars, max_degree = contract_to_stars(edges.toDF("high", "low"))

    leaves = _with_node_aggregate(
        stars, "low", "leaves", F.count("*"), max_degree > _MAX_WINDOW_EDGES
    )
    roots = (
        stars.groupBy("low").count().selectExpr("low AS high", "low", "count AS leaves")
    )
    members = leaves.unionByName(roots).withColumnRenamed("high", node)
    return (
        df.select(node)
        .dropna()
        .distinct()
        .join(members, node, "left")
        .selectExpr(
            node,
            f"coalesce(low, {node}) AS component",
            "coalesce(leaves, 0) + 1 AS component_size",
        )
    )


def contract_to_stars(
    edges: DataFrame, max_window_edges: int = _MAX_WINDOW_EDGES
) -> tuple[DataFrame, int]:
    """Point every edge (``high``, ``low``) at its component's minimum node. Return the edges and maximum degree."""
    while True:
        edges = materialize(edges, "links")
        degrees = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
        )
        unconverged, max_degree = degrees.selectExpr(
            "count_if(least < node AND degree > 1)", "max(degree)"
        ).first()
        if not unconverged:
            return edges, max_degree or 0
        # Large-star never increases a node's count of smaller neighbours, so max_degree bounds groups in both steps.
        is_skewed = max_degree > max_window_edges
        edges = _small_star(_large_star(edges, is_skewed), is_skewed)


def _large_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = _with_node_aggregate(
        _symmetrize_edges(edges), "node", "least", F.min("other"), is_skewed
    )
    return with_min.filter("other > node").selectExpr(
        "other AS high", "least(node, least) AS low"
    )


def _small_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min = _with_node_aggregate(edges, "high", "least", F.min("low"), is_skewed)
    return with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _with_node_aggregate(
    edges: DataFrame, node: str, output_col: str, aggregate: Column, is_skewed: bool
) -> DataFrame:
    if not is_skewed:
        return edges.withColumn(output_col, aggregate.over(Window.partitionBy(node)))
    return salted_join(
        edges, edges.groupBy(node).agg(aggregate.alias(output_col)), [node]
    )
