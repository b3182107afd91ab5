"""A shortest chain of links between the two ends of each of many pairs.

All pairs are searched at once, in turns from either end, one hop at a time. The
searches of a pair meet after half its distance each, which keeps them far smaller
than a search from one end. Every vertex that a search has reached holds the chain
that led to it, so no way has to be traced back afterwards. A pair leaves the search
as soon as its ends meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgroups.operators.incidence import canonical_edges
from linkgroups.sources import storage
from linkgroups.sources.rounds import read_rounds, write_round

PAIR = ["left", "right"]


def shortest_chains(
    edges: DataFrame, pairs: DataFrame, *, src: str = "src", dst: str = "dst", work_dir: str | None = None
) -> DataFrame:
    """``(left, right, chain)`` for the distinct pairs of ``pairs(left, right)`` that some chain connects.

    ``chain`` is an array of the vertices on one shortest way from ``left`` to ``right``, both
    included. Links are undirected. Pairs with a null or with twice the same vertex have no row.
    """
    spark = edges.sparkSession
    store = storage.new_run_dir(spark, "chains", work_dir)
    links = canonical_edges(edges, src, dst)
    both_ways = F.array(F.struct(F.col("big").alias("at"), F.col("small").alias("next")), F.struct(F.col("small").alias("at"), F.col("big").alias("next")))
    near = write_round(links.select(F.inline(both_ways)), store, "near", 0)
    pairs = write_round(pairs.select(*PAIR).where("left <> right").distinct(), store, "pairs", 0)

    # The last level of each side, and the one before it: no neighbour lies further back.
    start = lambda end: pairs.select(*PAIR, F.col(end).alias("at"), F.array(end).alias("chain"))
    last = {"left": start("left"), "right": start("right")}
    before = {"left": last["left"].limit(0), "right": last["right"].limit(0)}
    step = 0
    while True:
        side, other = ("left", "right") if step % 2 == 0 else ("right", "left")
        seen = last[side].unionByName(before[side]).select(*PAIR, F.col("at").alias("next"))
        found = last[side].join(near, "at").join(seen, [*PAIR, "next"], "left_anti")
        found = found.groupBy(*PAIR, F.col("next").alias("at")).agg(F.min(F.array_append("chain", F.col("next"))).alias("chain"))
        reached = write_round(found, store, "reached", step)
        if reached.isEmpty():
            break
        met = reached.join(last[other].withColumnRenamed("chain", "rest"), [*PAIR, "at"])
        whole = F.concat("chain", F.slice(F.reverse("rest"), F.lit(2), F.size("rest")))
        met = met.groupBy(*PAIR).agg(F.min(whole).alias("chain"))
        met = write_round(met.withColumn("chain", F.col("chain") if side == "left" else F.reverse("chain")), store, "met", step)
        still_open = lambda level, met=met: level.join(met, PAIR, "left_anti")
        before[side], last[side] = last[side], still_open(reached)
        last[other] = still_open(last[other])
        step += 1
    found = read_rounds(spark, store, "met").drop("round") if step else pairs.select(*PAIR, F.array("left").alias("chain")).limit(0)
    chains = write_round(found, store, "chains", 0)
    for name in ("near", "pairs", "reached", "met"):
        storage.remove_own_dir(spark, f"{store}/{name}")
    return chains
