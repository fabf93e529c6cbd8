"""Connected components of a graph with 64-bit node ids.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node merges into the node with the lowest hash among itself and its
neighbours. On average this removes at least a quarter of the nodes regardless of topology, so the
total work is proportional to the first iteration and long chains converge in few iterations.

The first iteration compares raw ids instead of hashes. Input edges often form stars around a
group's minimum id, and these then contract in a single iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from beatbook.workspace import materialize_lookup, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint (``a``, ``b``), ignoring self-loops.

    Each component is labelled with the id of one of its nodes.
    """
    mappings = []
    remaining_edges = _normalize_edges(edges)
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(
            materialize_lookup(_merge_targets(remaining_edges, number=len(mappings)))
        )
        for endpoint in ("a", "b"):
            remaining_edges = relabel(remaining_edges, endpoint, mappings[-1])
        remaining_edges = _normalize_edges(remaining_edges)
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize_lookup(relabel(mapping, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with component labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    labelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return labelled.select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    ordered = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return store(ordered.distinct())


def _merge_targets(edges: DataFrame, number: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return xxhash64(lit(number), node_col) if number else col(node_col)

    target = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), target.alias("target")
    )
    return endpoints.groupBy("node").agg(
        min_by("target", priority("target")).alias("component")
    )
