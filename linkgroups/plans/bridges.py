"""Links whose loss splits their component, and how much each cuts off.

Only links of a spanning forest can be bridges, since all others close a cycle with
it. A forest link is one exactly if no other link leads around it:

1. The forest is walked once around, so that every forest link is passed once in
   each direction. What lies between the two passes is one side of the link.
2. Places on the walk are found by pointer jumping: each step doubles how far every
   place can see, so a walk of ``n`` places takes ``log2(n)`` steps.
3. Every link outside the forest has a 128-bit hash, and hands it to both of its
   ends. On the way the hashes are combined by exclusive or. Links with both ends
   on one side cancel out, so the rest is zero only if no link crosses over.

A hash of zero by chance has a probability of 2**-128 per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgroups.operators.incidence import canonical_edges
from linkgroups.plans.components import connected_components
from linkgroups.plans.joining import joining_edges
from linkgroups.sources import storage
from linkgroups.sources.rounds import write_round

# A vertex's links are put in order in runs that hold at most 2**RUN_BITS of them.
RUN_BITS = 16


def walk_around(arcs: DataFrame) -> DataFrame:
    """``(arc, next)``: the order in which a walk around each tree of a forest passes its links.

    ``arcs(arc, v, root)`` holds each link twice, under the numbers ``2t`` and ``2t + 1``,
    leaving one of its ends ``v``. A walk that enters a vertex leaves it by the link after
    the one it came by. It ends where it would leave the ``root`` by its first link again.
    """
    run = F.shiftright("arc", RUN_BITS)
    runs = arcs.groupBy("v", run.alias("run")).agg(F.min("arc").alias("first"), F.max("arc").alias("last"))
    # The first link of the run after this one, and of the vertex's first run after its last one.
    vertex = Window.partitionBy("v")
    following = F.coalesce(F.lead("first").over(vertex.orderBy("run")), F.min("first").over(vertex))
    across = runs.select(F.col("last").alias("arc"), following.alias("across"), (following <= F.col("first")).alias("wraps"))
    within = arcs.withColumn("after", F.lead("arc").over(Window.partitionBy("v", run).orderBy("arc")))
    joined = within.join(across, "arc", "left")
    ends = F.coalesce("wraps", F.lit(False)) & (F.col("v") == F.col("root"))
    # The walk comes in by the opposite direction of a leaving link.
    return joined.select(F.col("arc").bitwiseXOR(1).alias("arc"), F.when(~ends, F.coalesce("after", "across")).alias("next"))


def places_on_walk(walk: DataFrame, store: str) -> DataFrame:
    """``(arc, n, x, y)``: how many places come after each one of ``walk``, and their combined hashes."""
    steps = 0
    walk = write_round(walk, store, "walk", steps)
    while True:
        ahead = walk.select(F.col("arc").alias("next"), F.col("next").alias("then"), *[F.col(c).alias(f"{c}2") for c in "nxy"])
        zero = F.lit(0).cast("long")
        further = walk.join(ahead, "next", "left").select(
            "arc",
            F.col("then").alias("next"),
            (F.col("n") + F.coalesce("n2", zero)).alias("n"),
            *[F.col(c).bitwiseXOR(F.coalesce(f"{c}2", zero)).alias(c) for c in "xy"],
        )
        steps += 1
        done = walk
        walk = write_round(further, store, "walk", steps)
        storage.remove_own_dir(done.sparkSession, f"{store}/walk/round={steps - 1}")
        if walk.where("next is not null").isEmpty():
            return walk.drop("next")


def bridges(edges: DataFrame, *, src: str = "src", dst: str = "dst", work_dir: str | None = None) -> DataFrame:
    """``(big, small, component, n_cut_off)`` for every link whose loss splits its component.

    Links are undirected; repeated and reversed rows are one link, and self-loops and rows
    with a null endpoint none. ``big`` and ``small`` are the link's larger and smaller id,
    ``component`` the smallest id of its component, and ``n_cut_off`` the number of vertices
    in the smaller part that its loss leaves.
    """
    spark = edges.sparkSession
    store = storage.new_run_dir(spark, "bridges", work_dir)
    links = write_round(canonical_edges(edges, src, dst), store, "links", 0)
    nodes = links.select(F.explode(F.array("big", "small")).alias("node")).distinct()
    nodes = write_round(nodes.orderBy("node").withColumn("vid", F.monotonically_increasing_id()), store, "nodes", 0)
    number = lambda end: nodes.select(F.col("node").alias(end), F.col("vid").alias(f"{end}_vid"))
    links = links.join(number("big"), "big").join(number("small"), "small")
    links = write_round(links.select(F.col("big_vid").alias("hi"), F.col("small_vid").alias("lo")), store, "numbered", 0)

    labels = connected_components(links, "hi", "lo", work_dir=store)
    forest = joining_edges(links, ("hi", "lo"), src="hi", dst="lo", work_dir=store)
    forest = forest.join(labels.select(F.col("node").alias("hi"), F.col("component").alias("root")), "hi")
    forest = write_round(forest.withColumn("link", F.monotonically_increasing_id()), store, "forest", 0)

    both = lambda first, second: F.inline(F.array(first, second))
    arc = lambda way, end: F.struct((F.col("link") * 2 + way).alias("arc"), F.col(end).alias("v"), "root")
    arcs = write_round(forest.select(both(arc(0, "hi"), arc(1, "lo"))), store, "arcs", 0)
    around = links.join(forest.select("hi", "lo"), ["hi", "lo"], "left_anti")
    hashed = lambda end: F.struct(F.col(end).alias("v"), F.xxhash64("hi", "lo").alias("x"), F.xxhash64("lo", "hi", F.lit(1)).alias("y"))
    hashes = around.select(both(hashed("hi"), hashed("lo"))).groupBy("v").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    # A vertex hands in its hashes where the walk first leaves it.
    handed = arcs.groupBy("v").agg(F.min("arc").alias("next")).join(hashes, "v").select("next", "x", "y")
    walk = walk_around(arcs).join(handed, "next", "left").select(
        "arc", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("n"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in "xy"],
    )
    places = places_on_walk(walk, store)

    passes = places.groupBy(F.shiftright("arc", 1).alias("link")).agg(
        ((F.max("n") - F.min("n") + 1) / 2).cast("long").alias("side"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")
    )
    sizes = labels.groupBy(F.col("component").alias("root")).agg(F.count("*").alias("size"))
    cut = passes.where("x = 0 and y = 0").join(forest, "link").join(sizes, "root")
    name = lambda vid, alias: nodes.select(F.col("vid").alias(vid), F.col("node").alias(alias))
    named = cut.join(name("hi", "big"), "hi").join(name("lo", "small"), "lo").join(name("root", "component"), "root")
    found = named.select("big", "small", "component", F.least("side", F.col("size") - F.col("side")).alias("n_cut_off"))
    found = write_round(found, store, "bridges", 0)
    for table in ("links", "numbered", "nodes", "forest", "arcs", "walk"):
        storage.remove_own_dir(spark, f"{store}/{table}")
    return found
