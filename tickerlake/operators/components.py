"""Connected components of a graph given as links, found across the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for linked nodes.

    ``links`` has two columns of node ids, in either order; repeated links and
    links from a node to itself do no harm, links with a null are ignored.

    Alternates the two star operations of Kiveris et al. (2014): every node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. The number of links never grows and the graph ends as one star
    around the smallest node of each component. Both operations aggregate
    before they join, so a hub with very many links is never held in one place.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .filter(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.withColumnRenamed("low", "component").unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(
        edges.agg(
            F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.bit_xor(F.xxhash64("low", "node"))
        ).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node next to it or itself."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
    return (
        both.join(smallest, "node")
        .filter(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return (
        moved.unionByName(smallest.withColumnRenamed("least", "low"))
        .filter(F.col("node") != F.col("low"))
        .distinct()
    )
