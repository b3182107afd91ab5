"""A stored log of how the components of a growing graph changed, batch by batch.

The log keeps every vertex once, with the label it got at first, and every label that
a component lost, with the one it got instead. Following the lost labels gives any
vertex's label after any batch. New batches are folded in by standing each known
component for one vertex, so earlier links are never read again.

If an earlier batch changes, the log goes back to the state before it and folds in
everything from there on. Nothing is overwritten: each run adds its tables under a
number of its own, and they replace what earlier runs stored for the same batches. A
run counts once its report is complete, which is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.plans.pointers import follow
from linkgroups.plans.timeline import DayTimeline, daily_growth
from linkgroups.sources import storage


class GrowthLog:
    """The log under ``path``; the batches are called days, but any ordered values will do."""

    def __init__(self, spark: SparkSession, path: str, work_dir: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.work_dir = work_dir

    def _runs(self) -> list[int]:
        names = storage.list_subdirs(self.spark, f"{self.path}/report")
        return sorted(int(n.removeprefix("run=")) for n in names if storage.is_complete(self.spark, f"{self.path}/report/{n}"))

    def _stored(self, table: str, before=None) -> DataFrame | None:
        """Rows of ``table`` that no later run replaced, of days before ``before`` if given."""
        runs = self._runs()
        if not runs:
            return None
        paths = lambda name: [f"{self.path}/{name}/run={n}" for n in runs]
        read = lambda name: self.spark.read.option("basePath", f"{self.path}/{name}").parquet(*paths(name))
        # One row for each run.
        starts = {r["run"]: r["start"] for r in read("report").groupBy("run").agg(F.min("day").alias("start")).collect()}
        rows = read(table)
        valid = F.lit(False)
        for n in runs:
            later = [starts[m] for m in runs if m > n]
            valid = valid | ((F.col("run") == n) & (F.col("day") < min(later) if later else F.lit(True)))
        rows = rows.where(valid).drop("run")
        return rows if before is None else rows.where(F.col("day") < F.lit(before))

    def report(self, before=None) -> DataFrame | None:
        """``(day, n_rows, n_new_vertices, n_merged, n_components)`` of the stored days, or None without any."""
        return self._stored("report", before)

    def labels(self, before=None) -> DataFrame | None:
        """``(component, node)`` after the last stored day, or the last one before ``before``."""
        firsts = self._stored("firsts", before)
        if firsts is None:
            return None
        lost = self._stored("merges", before).select(F.col("label").alias("node"), F.col("moved").alias("up"))
        now = follow(lost, storage.new_run_dir(self.spark, "labels", self.work_dir), "lost")
        now = now.select(F.col("node").alias("label"), F.col("up").alias("now"))
        return firsts.join(now, "label", "left").select(F.coalesce("now", "label").alias("component"), "node")

    def fold(self, rows: DataFrame, since) -> None:
        """Add the days of ``rows(day, src, dst)``, all of them from ``since`` on.

        Stored days from ``since`` on are replaced.
        """
        earlier, known, n_components = self.labels(since), None, 0
        lifted = rows.select("day", "src", "dst")
        if earlier is not None:
            out = f"{storage.new_run_dir(self.spark, 'fold', self.work_dir)}/labels"
            earlier.write.parquet(out)
            earlier = self.spark.read.parquet(out)
            known = earlier.select(F.col("component").alias("node")).distinct()
            n_components = known.count()
            for end in ("src", "dst"):
                label = earlier.select(F.col("node").alias(end), F.col("component").alias("label"))
                lifted = lifted.join(label, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
        timeline = DayTimeline(lifted, self.work_dir, known)
        names = storage.list_subdirs(self.spark, f"{self.path}/firsts")
        run = max([int(n.removeprefix("run=")) for n in names], default=-1) + 1
        timeline.first_labels().write.parquet(f"{self.path}/firsts/run={run}")
        timeline.merges().write.parquet(f"{self.path}/merges/run={run}")
        growth = daily_growth(timeline, rows).withColumn("n_components", F.col("n_components") + n_components)
        growth.write.parquet(f"{self.path}/report/run={run}")
        timeline.drop()
