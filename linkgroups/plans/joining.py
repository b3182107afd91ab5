"""Which edges joined two groups that were separate when they arrived?

These edges are the minimum spanning forest of the graph, with each edge
weighted by its place in the order of arrival. Boruvka's algorithm finds it
in few passes over all groups at once: the first edge that leaves a group must
be one that joined it to another, so every group picks that edge, and groups
joined by picked edges become one. Each pass at least halves the number of
groups that still have edges between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgroups.plans.pointers import follow
from linkgroups.sources import storage
from linkgroups.sources.rounds import read_rounds, write_round


def _picked_roots(picks: DataFrame, store: str, name: str) -> DataFrame:
    """``(node, up)``: for each group one group of the tree that ``picks(group, next)`` put it in.

    Following the picks always ends at two groups that picked the same edge; the
    smaller one stands for the tree.
    """
    back = picks.select(F.col("group").alias("next"), F.col("next").alias("back"))
    is_root = (F.col("back") == F.col("group")) & (F.col("group") < F.col("next"))
    up = F.when(is_root, F.col("group")).otherwise(F.col("next"))
    return follow(picks.join(back, "next").select(F.col("group").alias("node"), up.alias("up")), store, name)


def joining_edges(
    edges: DataFrame, order: tuple[str, ...], *, src: str = "src", dst: str = "dst", work_dir: str | None = None
) -> DataFrame:
    """The ``order`` columns of the edges that joined two groups.

    Edges arrive in ascending order of these columns, which must tell any two
    edges apart. Self-loops and edges with a null endpoint join nothing.
    """
    spark = edges.sparkSession
    store = storage.new_run_dir(spark, "joining", work_dir)
    links = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"), F.struct(*order).alias("place"))
    # Spark's greatest and least skip nulls, so an edge with one endpoint looks like a self-loop.
    passes = 0
    while True:
        # Of all edges between the same two groups, only the first can have joined them.
        between = links.where("a != b").groupBy("a", "b").agg(F.min("place").alias("place"))
        between = write_round(between, store, "between", passes)
        if between.isEmpty():
            break
        ends = between.select(F.explode(F.array("a", "b")).alias("group"), F.struct("place", "a", "b").alias("edge"))
        picked = write_round(ends.groupBy("group").agg(F.min("edge").alias("edge")), store, "picked", passes)
        other = F.when(F.col("edge.a") == F.col("group"), F.col("edge.b")).otherwise(F.col("edge.a"))
        groups = _picked_roots(picked.select("group", other.alias("next")), store, f"roots-{passes}")
        now = lambda end, groups=groups: groups.select(F.col("node").alias(end), F.col("up").alias(f"{end}_group"))
        links = between.join(now("a"), "a").join(now("b"), "b").select(
            F.greatest("a_group", "b_group").alias("a"), F.least("a_group", "b_group").alias("b"), "place"
        )
        passes += 1
    # Two groups can pick the same edge, but not in different passes.
    found = read_rounds(spark, store, "picked").select("edge.place").distinct() if passes else between
    return found.select("place.*")
