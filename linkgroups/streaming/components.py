"""Connected-component labels kept current over a stream of edges.

Each micro-batch is folded into the labels of the batches before it:

1. every endpoint of the batch is replaced by its current label (a new vertex
   stands for itself);
2. components are computed over those label-to-label edges only, which is as
   small as the batch, and give each touched label its new label;
3. the labels table is rewritten with merged labels moved and new vertices
   added.

Because a label is its group's smallest id, the smallest label among merged
groups is the smallest id of their union, so the result equals a batch run
over everything seen so far, whatever the batching.

State lives in versioned folders ``labels/v=<batch id>``. A batch reads the
newest complete version older than itself and overwrites its own version, so
a batch replayed after a failure produces the same version again; together
with the stream checkpoint nothing is lost or applied twice. A run removes the
versions that it wrote itself and no longer needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkgroups.plans.components import connected_components
from linkgroups.sources import storage


def _versions(spark: SparkSession, state: str, table: str) -> list[int]:
    out = []
    for sub in storage.list_subdirs(spark, f"{state}/{table}"):
        if sub.startswith("v=") and storage.is_complete(spark, f"{state}/{table}/{sub}"):
            out.append(int(sub[2:]))
    return sorted(out)


def latest_labels(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    """The newest complete labels version (older than ``before`` when given)."""
    versions = [v for v in _versions(spark, state, "labels") if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{state}/labels/v={versions[-1]}")


def latest_sizes(spark: SparkSession, state: str) -> DataFrame | None:
    versions = _versions(spark, state, "sizes")
    if not versions:
        return None
    return spark.read.parquet(f"{state}/sizes/v={versions[-1]}")


def fold_edges(previous: DataFrame | None, edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Labels after adding ``edges(src, dst)`` to a graph whose labels are ``previous``.

    Only the batch's edges and the labels of their endpoints take part in the
    components step; untouched labels are carried over by one join.
    """
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() | F.col("dst").isNotNull())
    if previous is None:
        return connected_components(edges, work_dir=work_dir)
    src_label = previous.select(F.col("node").alias("src"), F.col("component").alias("src_label"))
    dst_label = previous.select(F.col("node").alias("dst"), F.col("component").alias("dst_label"))
    lifted = (
        edges.join(src_label, "src", "left")
        .join(dst_label, "dst", "left")
        .select(
            F.coalesce("src_label", "src").alias("src"),
            F.coalesce("dst_label", "dst").alias("dst"),
        )
    )
    moved = connected_components(lifted, work_dir=work_dir)  # (component, node) over labels and new ids
    relabel = moved.select(F.col("node").alias("component"), F.col("component").alias("new_component"))
    carried = previous.join(relabel, "component", "left").select(
        F.coalesce("new_component", "component").alias("component"), "node"
    )
    # Old labels are vertices of ``previous`` too, so only new ids remain here.
    fresh = moved.join(previous.select("node"), "node", "left_anti").select("component", "node")
    return carried.unionByName(fresh)


def start_components(
    stream: DataFrame,
    state: str,
    checkpoint: str,
    *,
    src: str = "src",
    dst: str = "dst",
    keep_sizes: bool = False,
    available_now: bool = True,
    work_dir: str | None = None,
) -> StreamingQuery:
    """Maintain ``state/labels/v=<batch>`` (and ``sizes`` if asked) from an edge stream."""

    written: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        edges = batch.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        previous = latest_labels(spark, state, before=batch_id)
        labels = fold_edges(previous, edges, work_dir)
        target = f"{state}/labels/v={batch_id}"
        labels.write.mode("overwrite").parquet(target)
        if keep_sizes:
            stored = spark.read.parquet(target)
            sizes = stored.groupBy("component").agg(F.count("*").cast("long").alias("n_vertices"))
            sizes.write.mode("overwrite").parquet(f"{state}/sizes/v={batch_id}")
        written.append(batch_id)
        # The version before this one stays: this batch may have to be replayed.
        for old in written[:-2]:
            storage.remove_own_dir(spark, f"{state}/labels/v={old}")
            storage.remove_own_dir(spark, f"{state}/sizes/v={old}")
        del written[:-2]

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

