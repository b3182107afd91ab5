"""Component labels through time, from the labels that components lost.

A label is lost once at most, when its component is joined by a smaller id. Vertices
that share a label therefore share all that follows, and the history of every vertex
is its first label with the chain of labels that replaced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgroups.plans.pointers import subtree_totals
from linkgroups.plans.timeline import DayTimeline, daily_growth
from linkgroups.sources import storage
from linkgroups.sources.rounds import read_rounds, write_round


def label_periods(timeline: DayTimeline, work_dir: str | None = None) -> DataFrame:
    """``(node, component, valid_from, valid_to)`` for each vertex and unbroken period with one label.

    Both days belong to the period; ``valid_to`` is null for the label that holds now.
    """
    store = storage.new_run_dir(timeline.spark, "label-history", work_dir)
    lost = write_round(timeline.merges(), store, "lost", 0).select(
        F.col("label").alias("component"), F.col("day").alias("lost_on"), "moved"
    )
    begun = timeline.first_labels().select("node", F.col("label").alias("component"), F.col("day").alias("valid_from"))
    level = 0
    while True:
        periods = write_round(begun.join(lost, "component", "left"), store, "periods", level)
        ended = periods.where("lost_on is not null")
        if ended.isEmpty():
            break
        begun = ended.select("node", F.col("moved").alias("component"), F.col("lost_on").alias("valid_from"))
        level += 1
    found = read_rounds(timeline.spark, store, "periods")
    return found.select("node", "component", "valid_from", F.date_sub("lost_on", 1).alias("valid_to"))


def labels_on(history: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted(node, day)`` with each vertex's ``component`` on that day, null before it had one."""
    at = history.select("node", F.struct("component", "valid_from", "valid_to").alias("period"))
    rows = wanted.withColumn("row", F.struct("node", "day")).select("row", "node").distinct().join(at, "node")
    fits = (F.col("row.day") >= F.col("period.valid_from")) & F.coalesce(F.col("row.day") <= F.col("period.valid_to"), F.lit(True))
    found = rows.where(fits).select("row.node", "row.day", "period.component")
    return wanted.join(found, ["node", "day"], "left")


def label_churn(timeline: DayTimeline, rows: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(day, previous_day, n_nodes, n_relabelled, n_merged)`` for each day of ``rows`` but the first.

    How many vertices a lost label had is the number of vertices that began under it
    or under a label it had replaced. So only lost labels are counted up, not versions
    of all labels compared.
    """
    store = storage.new_run_dir(timeline.spark, "label-churn", work_dir)
    lost = write_round(timeline.merges(), store, "lost", 0)
    began = timeline.first_labels().groupBy("label").agg(F.count("*").alias("n"))
    tree = lost.join(began, "label", "left").select(F.col("label").alias("node"), F.col("moved").alias("up"), F.coalesce("n", F.lit(0)).alias("n"))
    sizes = subtree_totals(tree, store, "sizes").withColumnRenamed("node", "label")
    relabelled = lost.join(sizes, "label").groupBy("day").agg(F.sum("n").alias("n_relabelled"))
    # One row for each day.
    order = Window.orderBy("day")
    versions = daily_growth(timeline, rows).select(
        "day", F.lag("day").over(order).alias("previous_day"), "n_merged",
        (F.sum("n_new_vertices").over(order) - F.col("n_new_vertices")).alias("n_nodes"),
    )
    joined = versions.where("previous_day is not null").join(relabelled, "day", "left")
    return joined.select("day", "previous_day", "n_nodes", F.coalesce("n_relabelled", F.lit(0)).cast("long").alias("n_relabelled"), "n_merged")
