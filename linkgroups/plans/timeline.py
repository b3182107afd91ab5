"""Component labels of a growing graph, as of the start of every load day.

A graph that only grows, one batch of rows per day, gives each vertex a label
(its component's smallest id) that can only fall over time. Reports such as
"how many components merged on day D" need, for every vertex touched on D, its
label in the graph of all earlier days. Folding the days in one at a time
costs one components run per day; here the days are split in halves
recursively instead, so the whole history costs one components run per level,
``ceil(log2(days))`` in all:

* at level ``k`` the days fall into ``2**k`` blocks; each edge carries the labels
  that its ends have at the start of its block;
* a left half starts where its parent starts, so its edges stay as they are;
* a right half starts after its left sibling, so its edges' ends are moved by the
  components of the left sibling's edges. The blocks of a level are separate
  groups of one ``connected_components`` call. An edge whose ends get the same
  label joins nothing any more and is dropped.

Ids are numbered once, in their order, so that all levels work on numbers. Only the
first day of an edge matters. Each level is a few joins and one grouped components
run over at most the distinct edges; every level is written to the run folder, so
lineage stays one level deep. No block is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgroups.plans.components import connected_components
from linkgroups.sources import storage


class DayTimeline:
    """Per-day labels of the graph of ``rows(day, src, dst)``, growing day by day.

    A row with one null endpoint makes the other a vertex with no edge; a row
    with none adds nothing. After construction:

    ``known(node)`` are vertices of an earlier graph; their ``first`` is -1.

    * ``days``: ``(day, i)``, the distinct days numbered from 0;
    * ``vertices``: ``(node, first, vid)``, each vertex with the first day index it
      occurs at all, and its number in the order of ids;
    * ``moves``: ``(i, label, moved, old)``, in numbers, for every label or new vertex
      that an edge of day ``i`` joins to another: its label after that day, and
      whether it is a label of the earlier graph.
    """

    def __init__(self, rows: DataFrame, work_dir: str | None = None, known: DataFrame | None = None):
        spark = rows.sparkSession
        self.spark = spark
        self.dir = storage.new_run_dir(spark, "timeline", work_dir)

        # The distinct days of a feed are bounded by its calendar span, so they
        # are numbered in one small window.
        days = rows.select("day").where(F.col("day").isNotNull()).distinct()
        days = days.withColumn("i", (F.row_number().over(Window.orderBy("day")) - 1).cast("int"))
        self.days = self._write(days, "days")
        self.n_days = self.days.count()
        self.levels = max(0, (self.n_days - 1).bit_length())

        indexed = self._write(rows.join(F.broadcast(self.days), "day").select("i", "src", "dst"), "rows")
        self._indexed = indexed
        seen = indexed.select("i", F.explode(F.array("src", "dst")).alias("node")).where(F.col("node").isNotNull())
        first = seen.groupBy("node").agg(F.min("i").alias("first"))
        if known is not None:
            earlier = known.select("node", F.lit(-1).alias("earlier"))
            first = first.join(earlier, "node", "left").select("node", F.coalesce("earlier", "first").alias("first"))
        self.vertices = self._write(first.orderBy("node").withColumn("vid", F.monotonically_increasing_id()), "vertices")
        self._bits = (self.vertices.agg(F.max("vid")).first()[0] or 0).bit_length()

        edges = indexed.where(F.col("src") != F.col("dst"))
        for end, number in (("src", "a"), ("dst", "b")):
            edges = edges.join(self.vertices.select(F.col("node").alias(end), F.col("vid").alias(number)), end).drop(end)
        edges = edges.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("i").alias("i"))
        edges = self._before_each_day(self._write(edges, "level=0"))
        # A number is new on the day its vertex is; before that it is no label.
        first = self.vertices.select(F.col("vid").alias("label"), "first")
        moves = self._moved(edges.withColumnRenamed("i", "g")).withColumnRenamed("g", "i").join(first, "label")
        self.moves = self._write(moves.select("i", "label", "moved", (F.col("first") < F.col("i")).alias("old")), "moves")

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _moved(self, edges: DataFrame) -> DataFrame:
        """``(g, label, moved)``: each end's component in the graph ``g`` of ``edges(g, a, b)``."""
        edges = edges.select("g", "a", "b")
        if self.n_days.bit_length() + self._bits > 63:
            found = connected_components(edges, "a", "b", by=("g",), work_dir=self.dir)
            return found.select("g", F.col("node").alias("label"), F.col("component").alias("moved"))
        # Graph and vertex fit into one number, which spares the numbering of pairs.
        at = lambda end: F.shiftleft(F.col("g").cast("long"), self._bits).bitwiseOR(F.col(end)).alias(end)
        found = connected_components(edges.select(at("a"), at("b")), "a", "b", work_dir=self.dir)
        vertex = lambda c: F.col(c).bitwiseAND(F.lit((1 << self._bits) - 1))
        graph = F.shiftright("node", self._bits).cast("int")
        return found.select(graph.alias("g"), vertex("node").alias("label"), vertex("component").alias("moved"))

    def _before_each_day(self, edges: DataFrame) -> DataFrame:
        """``edges(i, a, b)`` between the labels before day ``i``, without those that join nothing."""
        for k in range(1, self.levels + 1):
            shift = self.levels - k
            parent = F.shiftright("i", shift + 1)
            is_left = F.shiftright("i", shift).bitwiseAND(1) == 0
            moves = self._moved(edges.where(is_left).withColumn("g", parent)).where("label <> moved")
            right = edges.where(~is_left).withColumn("g", parent)
            for end in ("a", "b"):
                right = right.join(moves.withColumnRenamed("label", end), ["g", end], "left")
                right = right.withColumn(end, F.coalesce("moved", end)).drop("moved")
            right = right.where("a <> b").select("a", "b", "i")
            edges = self._write(edges.where(is_left).select("a", "b", "i").unionByName(right), f"level={k}")
        return edges

    @property
    def before(self) -> DataFrame:
        """``(i, node, label)``: every vertex on each day it occurs, with its label in the graph of all earlier days.

        A new vertex is its own label. Labels are followed day by day, so this is for looking
        things up; reports are better made from ``moves``.
        """
        seen = self._indexed.select("i", F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
        begun = self.first_labels().join(self.days, "day").select("node", "label", F.col("i").alias("first"))
        lost = self.merges().join(self.days, "day").select("label", "moved", F.col("i").alias("lost_on"))
        lost = self._write(lost, "lost")
        found = seen.join(begun, "node", "left")
        found = found.select("i", "node", F.when(F.col("first") < F.col("i"), F.col("label")).otherwise(F.col("node")).alias("label"))
        steps = 0
        while True:
            led = found.join(lost, "label", "left").withColumn("led", F.coalesce(F.col("lost_on") < F.col("i"), F.lit(False)))
            led = led.select("i", "node", F.when(F.col("led"), F.col("moved")).otherwise(F.col("label")).alias("label"), "led")
            found = self._write(led, f"before={steps}")
            if found.where("led").isEmpty():
                return found.drop("led")
            found, steps = found.drop("led"), steps + 1

    def _names(self, number: str, name: str) -> DataFrame:
        return self.vertices.select(F.col("vid").alias(number), F.col("node").alias(name))

    def first_labels(self) -> DataFrame:
        """``(day, node, label)``: every vertex on its first day, with its label at that day's end."""
        moved = self.moves.where("not old and label <> moved").select(F.col("label").alias("vid"), "moved")
        named = moved.join(self._names("moved", "label"), "moved").drop("moved")
        new = self.vertices.where("first >= 0").join(named, "vid", "left").withColumnRenamed("first", "i")
        return new.join(F.broadcast(self.days), "i").select("day", "node", F.coalesce("label", "node").alias("label"))

    def merges(self) -> DataFrame:
        """``(day, label, moved)``: every label that a component lost, and the one it got instead."""
        lost = self.moves.where("old and label <> moved").select("i", F.col("label").alias("vid"), F.col("moved").alias("to"))
        named = lost.join(self._names("vid", "label"), "vid").join(self._names("to", "moved"), "to")
        return named.join(F.broadcast(self.days), "i").select("day", "label", "moved")

    def drop(self) -> None:
        """Remove this timeline's run folder."""
        storage.remove_own_dir(self.spark, self.dir)


def daily_growth(timeline: DayTimeline, rows: DataFrame) -> DataFrame:
    """``(day, n_rows, n_new_vertices, n_merged, n_components)`` per day of ``rows``.

    ``n_merged`` counts the components of the earlier days' graph minus the
    components of the graph through this day that hold any earlier vertex;
    ``n_components`` is the running total of components.
    """
    groups = timeline.moves.groupBy("i", "moved").agg(F.count("*").alias("n"), F.count_if("old").alias("n_old"))
    # Of the labels that were joined, one is left for each group.
    joined = groups.groupBy("i").agg(
        F.sum(F.col("n") - 1).alias("n_lost"), F.sum(F.greatest(F.col("n_old") - 1, F.lit(0))).alias("n_merged")
    )
    new = timeline.vertices.where("first >= 0").groupBy(F.col("first").alias("i")).agg(F.count("*").alias("n_new_vertices"))
    counts = rows.where(F.col("day").isNotNull()).groupBy("day").agg(F.count("*").alias("n_rows"))
    daily = (
        timeline.days.join(counts, "day", "left")
        .join(new, "i", "left")
        .join(joined, "i", "left")
        .fillna(0, ["n_rows", "n_new_vertices", "n_lost", "n_merged"])
    )
    # One row per day: the running total is a window over a calendar-sized table.
    running = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        "n_rows",
        "n_new_vertices",
        "n_merged",
        F.sum(F.col("n_new_vertices") - F.col("n_lost")).over(running).cast("long").alias("n_components"),
    )
