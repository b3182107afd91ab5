"""How many vertices are linked to both ends of each link?

Every link is directed from the end with fewer links to the one with more. A vertex then
points to at most ``sqrt(2m)`` others in a graph of ``m`` links, however many links it has,
so the lists of them stay short even for hubs. The two lists of a link's ends
have one common entry for each triangle that the link's third corner closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgroups.operators.incidence import canonical_edges
from linkgroups.sources import storage
from linkgroups.sources.rounds import write_round


def shared_neighbours(edges: DataFrame, *, src: str = "src", dst: str = "dst", work_dir: str | None = None) -> DataFrame:
    """``(big, small, n_shared)`` for each link, also those whose ends share no neighbour.

    Repeated and reversed rows are one link; self-loops and rows with a null endpoint none.
    """
    spark = edges.sparkSession
    store = storage.new_run_dir(spark, "triangles", work_dir)
    links = write_round(canonical_edges(edges, src, dst), store, "links", 0)
    degrees = links.select(F.explode(F.array("big", "small")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    # Numbered from few links to many, so that the larger number has more.
    numbered = degrees.orderBy("degree", "node").select("node", F.monotonically_increasing_id().alias("vid"))
    numbered = write_round(numbered, store, "nodes", 0)
    number = lambda end: numbered.select(F.col("node").alias(end), F.col("vid").alias(f"{end}_vid"))
    coded = links.join(number("big"), "big").join(number("small"), "small")
    coded = write_round(coded.select("big", "small", F.least("big_vid", "small_vid").alias("a"), F.greatest("big_vid", "small_vid").alias("b")), store, "coded", 0)

    lists = write_round(coded.groupBy("a").agg(F.collect_set("b").alias("up")), store, "lists", 0)
    of = lambda end: lists.select(F.col("a").alias(end), F.col("up").alias(f"{end}_up"))
    third = F.explode(F.array_intersect("a_up", "b_up")).alias("c")
    corners = coded.select("a", "b").join(of("a"), "a").join(of("b"), "b").select("a", "b", third)
    pair = lambda x, y: F.struct(F.col(x).alias("a"), F.col(y).alias("b"))
    counts = corners.select(F.inline(F.array(pair("a", "b"), pair("a", "c"), pair("b", "c")))).groupBy("a", "b").agg(F.count("*").alias("n"))
    found = coded.join(counts, ["a", "b"], "left").select("big", "small", F.coalesce("n", F.lit(0)).cast("long").alias("n_shared"))
    found = write_round(found, store, "shared", 0)
    for name in ("links", "nodes", "coded", "lists"):
        storage.remove_own_dir(spark, f"{store}/{name}")
    return found
