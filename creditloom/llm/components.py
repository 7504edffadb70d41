"""Distributed connected components using join-based hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.tables import prepare_join_side, materialise_compacted


def _orient_edge(src_col: str, dst_col: str) -> list:
    return [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Redirect each edge toward the smallest node in its component, flagging changed edges in ``moved``.

    A node's parent is its smallest neighbour with a lower id. The edge to the parent is redirected to the
    grandparent; any other edge is replaced by one between its endpoints' parents. Connectivity is preserved.
    """
    parents = prepare_join_side(edges.groupBy("high").agg(F.min("low").alias("parent")))
    high_parents = parents.toDF("high", "high_parent")
    low_parents = parents.toDF("low", "low_parent")
    edges_with_parents = edges.join(high_parents, "high").join(
        low_parents, "low", "left"
    )
    updated_edges = edges_with_parents.selectExpr(
        "IF(low = high_parent, high, high_parent) AS one",
        "coalesce(low_parent, low) AS other",
        "low != high_parent OR low_parent IS NOT NULL AS moved",
    )
    return (
        updated_edges.filter("one != other")
        .groupBy(*_orient_edge("one", "other"))
        .agg(F.bool_or("moved").alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two node columns; self-loops, duplicates and direction are ignored. The edge count never
    grows, no adjacency lists are collected, and each iteration starts from a materialised table.
    """
    current_edges = materialise_compacted(
        edges.select(*_orient_edge(*edges.columns)).filter("high > low").distinct()
    )
    changed_edges = current_edges
    while not changed_edges.isEmpty():
        current_edges = materialise_compacted(_hook_and_jump(current_edges))
        changed_edges = current_edges.filter("moved")
    return current_edges.selectExpr("high AS node", "low AS root")
