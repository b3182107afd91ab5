"""Hop distances from each component's label vertex (multi-source BFS).

Every component is searched at once from its smallest vertex. Level ``d + 1``
is the set of neighbours of level ``d`` that are in neither level ``d`` nor
level ``d - 1`` (in breadth-first search no neighbour of level ``d`` lies
further back), so each step joins only the frontier with the adjacency list
instead of everything visited so far. Levels are written to the run folder,
so the loop's lineage stays one level long. The number of steps is the
greatest depth over all components.

Vertices are searched by number, so long ids are read only before and after
the loop. Links to vertices already reached are of no more use; they are
dropped after 1, 2, 4, 8 and so on steps, so that later steps read less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgroups.operators.incidence import canonical_edges
from linkgroups.sources import storage
from linkgroups.sources.rounds import read_rounds, write_round


class DistanceLimitExceeded(RuntimeError):
    """The search went deeper than the given ``max_depth``."""


def hop_distances(
    edges: DataFrame,
    labels: DataFrame,
    *,
    src: str = "src",
    dst: str = "dst",
    work_dir: str | None = None,
    max_depth: int | None = None,
) -> DataFrame:
    """``(node, component, distance)`` for every labelled vertex.

    ``labels`` must be the components of ``edges`` labelled by a member vertex
    (as :func:`connected_components` gives); ``distance`` counts edges on a
    shortest path from that vertex.
    """
    spark = edges.sparkSession
    store = storage.new_run_dir(spark, "distances", work_dir)
    numbered = labels.select("node", "component").withColumn("vid", F.monotonically_increasing_id())
    numbered = write_round(numbered, store, "vertices", 0)
    number = lambda end: numbered.select(F.col("node").alias(end), F.col("vid").alias(f"{end}_vid"))
    links = canonical_edges(edges, src, dst).join(number("big"), "big").join(number("small"), "small")
    both_ways = F.array(
        F.struct(F.col("big_vid").alias("vid"), F.col("small_vid").alias("next")),
        F.struct(F.col("small_vid").alias("vid"), F.col("big_vid").alias("next")),
    )
    adjacency = write_round(links.select(F.inline(both_ways)), store, "adjacency", 0)
    recent = None
    current = write_round(numbered.where(F.col("component") == F.col("node")).select("vid"), store, "level", 0)
    depth = 0
    while True:
        recent = current.unionByName(recent) if recent else current
        fresh = adjacency.join(current, "vid").select(F.col("next").alias("vid")).join(recent, "vid", "left_anti")
        nxt = write_round(fresh.distinct(), store, "level", depth + 1)
        if nxt.isEmpty():
            break
        depth += 1
        if max_depth is not None and depth > max_depth:
            raise DistanceLimitExceeded(f"search deeper than {max_depth} hops")
        recent, current = current, nxt
        if depth & (depth - 1) == 0:
            reached = read_rounds(spark, store, "level").select(F.col("vid").alias("next"))
            adjacency = write_round(adjacency.join(reached, "next", "left_anti"), store, "adjacency", depth)
    levels = read_rounds(spark, store, "level").withColumnRenamed("round", "distance")
    distances = write_round(numbered.join(levels, "vid").select("node", "component", "distance"), store, "distances", 0)
    for name in ("vertices", "adjacency", "level"):
        storage.remove_own_dir(spark, f"{store}/{name}")
    return distances


def component_depths(distances: DataFrame) -> DataFrame:
    """``(component, n_vertices, depth)`` from :func:`hop_distances`."""
    return distances.groupBy("component").agg(
        F.count("*").cast("long").alias("n_vertices"), F.max("distance").cast("long").alias("depth")
    )
