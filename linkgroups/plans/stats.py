"""Reports over a labels table ``(component, node)``.

All of them are grouped aggregates (combined on the map side before the
shuffle) and joins on unique keys; none brings a component's members together
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgroups.operators.incidence import canonical_edges


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(component, n_vertices)``."""
    return labels.groupBy("component").agg(F.count("*").cast("long").alias("n_vertices"))


def size_histogram(labels: DataFrame) -> DataFrame:
    """``(size, n_components)`` for every size that occurs."""
    return (
        component_sizes(labels)
        .groupBy(F.col("n_vertices").alias("size"))
        .agg(F.count("*").cast("long").alias("n_components"))
    )


def internal_link_counts(edges: DataFrame, labels: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(component, n_edges)``: distinct unordered pairs of two different ids per component."""
    by_node = labels.select(F.col("node").alias("big"), "component")
    return (
        canonical_edges(edges, src, dst)
        .select("big")
        .join(by_node, "big")
        .groupBy("component")
        .agg(F.count("*").cast("long").alias("n_edges"))
    )


def largest_components(edges: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest components by vertex count (ties by label), with link counts.

    The top ``k`` is picked with a distributed take-ordered before the link
    counts are joined, so only ``k`` rows reach the final window.
    """
    top = component_sizes(labels).orderBy(F.desc("n_vertices"), F.asc("component")).limit(k)
    counted = top.join(internal_link_counts(edges, labels), "component", "left").select(
        "component", "n_vertices", F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges")
    )
    order = Window.orderBy(F.desc("n_vertices"), F.asc("component"))
    return counted.select(F.row_number().over(order).alias("rank"), "component", "n_vertices", "n_edges")


def size_quantiles(labels: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact component count and largest size; approximate median, p90 and p99 sizes.

    ``percentile_approx`` keeps a bounded sketch per task; its rank error is at
    most ``n / accuracy``.
    """
    sizes = component_sizes(labels)
    return sizes.agg(
        F.count("*").cast("long").alias("n_components"),
        F.max("n_vertices").cast("long").alias("max_size"),
        F.percentile_approx("n_vertices", [0.5, 0.9, 0.99], accuracy).alias("p"),
    ).select(
        "n_components",
        "max_size",
        F.col("p")[0].cast("long").alias("p50"),
        F.col("p")[1].cast("long").alias("p90"),
        F.col("p")[2].cast("long").alias("p99"),
    )


def components_summary(labels: DataFrame) -> DataFrame:
    """One row: vertices, components, largest size, singletons, smallest id of the largest.

    Labels are each component's smallest id, so the smallest id of the largest
    component (ties: the numerically smallest) is the least label among the
    components of maximal size.
    """
    sizes = component_sizes(labels)
    return sizes.agg(
        F.sum("n_vertices").cast("long").alias("n_vertices"),
        F.count("*").cast("long").alias("n_components"),
        F.max("n_vertices").cast("long").alias("largest"),
        F.count(F.when(F.col("n_vertices") == 1, True)).cast("long").alias("n_singletons"),
        F.min_by("component", F.struct(-F.col("n_vertices"), F.col("component"))).alias("smallest_of_largest"),
    )
