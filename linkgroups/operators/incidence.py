"""Edge and vertex views: incidence list, vertex set, seed labels, degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edge_endpoints(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per non-null endpoint of each edge row: ``(src, dst, node)``.

    A self-loop gives two rows, a row with one null endpoint one, both null none.
    """
    return (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .withColumn("node", F.explode(F.array("src", "dst")))
        .where(F.col("node").isNotNull())
    )


def vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct non-null endpoints as ``nodes(node)``."""
    return edge_endpoints(edges, src, dst).select("node").distinct()


def initial_labels(nodes: DataFrame, node: str = "node") -> DataFrame:
    """Every vertex in a component of its own: ``(component, node)``."""
    return nodes.select(F.col(node).alias("component"), F.col(node).alias("node"))


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected links, stored once as ``(big, small)``.

    Rows with a null endpoint and self-loops are dropped.
    """
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.greatest(src, dst).alias("big"), F.least(src, dst).alias("small"))
        .distinct()
    )


def neighbour_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, n_neighbours)``: distinct other ids linked to each vertex.

    Only vertices with at least one link to another id appear.
    """
    links = canonical_edges(edges, src, dst)
    both_ways = links.select(F.col("big").alias("node")).unionAll(links.select(F.col("small").alias("node")))
    return both_ways.groupBy("node").agg(F.count("*").alias("n_neighbours"))
