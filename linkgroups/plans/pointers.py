"""Follow pointers to their end, in steps that double the distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgroups.sources.rounds import write_round


def follow(pointers: DataFrame, store: str, name: str) -> DataFrame:
    """``(node, up)`` with ``up`` led on to the end: a node that points to itself or has no row.

    Every node has at most one row. Chains of ``n`` pointers take ``log2(n)`` steps,
    each stored as a round of the table ``name`` under ``store``.
    """
    found = write_round(pointers.select("node", "up"), store, name, 0)
    steps = 0
    while True:
        ahead = found.select(F.col("node").alias("up"), F.col("up").alias("next"))
        led = found.join(ahead, "up", "left").select("node", F.coalesce("next", "up").alias("up"), (F.col("next") != F.col("up")).alias("moved"))
        steps += 1
        found = write_round(led, store, name, steps)
        if found.where("moved").isEmpty():
            return found.drop("moved")
        found = found.drop("moved")


def subtree_totals(tree: DataFrame, store: str, name: str) -> DataFrame:
    """``(node, n)``: the sum of ``n`` over each node of ``tree(node, up, n)`` and all below it.

    A node that ``up`` names but that has no row gets no total. Each step adds what lies
    twice as far below, so trees of depth ``d`` take ``log2(d)`` steps.
    """
    found = write_round(tree.select("node", "up", F.col("n").cast("long").alias("n")), store, name, 0)
    steps = 0
    while not found.where("up is not null").isEmpty():
        below = found.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("n").alias("below"))
        ahead = found.select(F.col("node").alias("up"), F.col("up").alias("next"))
        summed = found.join(below, "node", "left").join(ahead, "up", "left")
        summed = summed.select("node", F.col("next").alias("up"), (F.col("n") + F.coalesce("below", F.lit(0))).alias("n"))
        steps += 1
        found = write_round(summed, store, name, steps)
    return found.select("node", "n")
