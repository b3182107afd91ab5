"""Jobs that follow how components change as links come and go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.link_feed import AS_OF, link_labels, links, saved_labels
from linkgroups.jobs.saved_labels import resumed_graph
from linkgroups.jobs.sql_parts import SAVED_LABELS_SQL, components_sql
from linkgroups.jobs.tables import table
from linkgroups.plans.components import connected_components
from linkgroups.plans.joining import joining_edges
from linkgroups.sources import storage
from linkgroups.sources.label_text import read_labels, write_labels


def joining_links(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The links that, on arrival, joined two groups that were separate until then.

    They tell which link glued a suspicious component together. Links count in
    the order they were loaded, ties by ``link_id``; a component of ``n``
    vertices has ``n - 1`` of them.
    """
    rows = links(spark, tables_dir).dropDuplicates(["link_id"])
    joined = joining_edges(rows, ("loaded_at", "link_id"), work_dir=work_dir).select("link_id")
    labels = link_labels(spark, tables_dir).withColumnRenamed("node", "src")
    return rows.join(joined, "link_id").join(labels, "src").select("link_id", "src", "dst", "source", "loaded_at", "component")


def update_labels(labels: DataFrame, rows: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``labels(component, node)`` brought up to date after links were added and removed.

    ``rows(src, dst, was, stays)`` are the links: ``was`` marks those that
    ``labels`` was computed from, ``stays`` those of the graph now. Only
    components that lost a link are searched again. Any other one still hangs
    together, so its label stands for all of it, and only added links can change it.
    """
    spark = labels.sparkSession
    out = storage.new_run_dir(spark, "updated-labels", work_dir)
    lost = rows.where("was and not stays").select(F.coalesce("src", "dst").alias("node"))
    labels.join(lost, "node").select("component").distinct().write.parquet(f"{out}/broken")
    labels.join(spark.read.parquet(f"{out}/broken"), "component", "left_anti").write.parquet(f"{out}/whole")
    whole = spark.read.parquet(f"{out}/whole")

    label_of = lambda end: whole.select(F.col("node").alias(end), F.col("component").alias(f"{end}_label"))
    now = rows.where("stays").join(label_of("src"), "src", "left").join(label_of("dst"), "dst", "left")
    open_rows = now.where(~F.col("was") | F.coalesce("src_label", "dst_label").isNull())
    lifted = open_rows.select(F.coalesce("src_label", "src").alias("src"), F.coalesce("dst_label", "dst").alias("dst"))
    found = connected_components(lifted, work_dir=work_dir)

    moves = found.select(F.col("node").alias("component"), F.col("component").alias("moved"))
    carried = whole.join(moves, "component", "left").select(F.coalesce("moved", "component").alias("component"), "node")
    searched = found.join(whole.select("node"), "node", "left_anti").select("component", "node")
    carried.unionByName(searched).write.parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def components_with_removals(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = AS_OF, work_dir: str | None = None
) -> DataFrame:
    """Each vertex's component as of ``cutoff`` and now, after links were added and withdrawn.

    A removal withdraws every delivery of its link, also those loaded later. The
    labels as of ``cutoff`` are stored and then updated, see :func:`update_labels`.
    ``old_component`` or ``component`` is null where no link names the vertex.
    """
    out = storage.new_run_dir(spark, "removals", work_dir)
    removed = table(spark, tables_dir, "link_removals").groupBy("link_id").agg(F.min("removed_at").alias("removed_at"))
    gone_then = F.coalesce(F.col("removed_at") < F.lit(cutoff), F.lit(False))
    rows = links(spark, tables_dir).where("src is not null or dst is not null").join(removed, "link_id", "left")
    rows = rows.select(
        "src", "dst", ((F.col("loaded_at") < F.lit(cutoff)) & ~gone_then).alias("was"), F.col("removed_at").isNull().alias("stays")
    )
    rows.where("was or stays").write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    before = connected_components(rows.where("was"), run_dir=f"{out}/before")
    after = update_labels(before, rows, work_dir)
    return before.withColumnRenamed("component", "old_component").join(after, "node", "full").select("node", "old_component", "component")


def stable_component_ids(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Components of the saved labels and the feed, under ids that survive a rerun.

    A component keeps the saved label that most of its saved nodes carry (ties:
    the smallest), so tables keyed by component need few changes. One without
    saved nodes takes its smallest id. The result is written as label files,
    which the next run can read as its saved labels.
    """
    out = storage.new_run_dir(spark, "stable-ids", work_dir)
    groups = connected_components(resumed_graph(spark, tables_dir), work_dir=work_dir).withColumnRenamed("component", "group")
    saved = saved_labels(spark, tables_dir).withColumnRenamed("component", "label")
    votes = saved.join(groups, "node").groupBy("group", "label").agg(F.count("*").alias("n"))
    # Stored first, so that Spark can split a giant component when it joins.
    votes.groupBy("group").agg(F.min(F.struct(-F.col("n"), "label")).alias("top")).select("group", "top.label").write.parquet(f"{out}/kept")
    kept = spark.read.parquet(f"{out}/kept")
    write_labels(groups.join(kept, "group", "left").select(F.coalesce("label", "group").alias("component"), "node"), f"{out}/labels")
    return read_labels(spark, f"{out}/labels").select("node", "component")


# DuckDB statements of the same results, used by the tests.

_CUTOFF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
_OLD_LINKS = (
    f"SELECT src, dst FROM links WHERE loaded_at < {_CUTOFF} "
    f"AND link_id NOT IN (SELECT link_id FROM link_removals WHERE removed_at < {_CUTOFF})"
)
_NEW_LINKS = "SELECT src, dst FROM links WHERE link_id NOT IN (SELECT link_id FROM link_removals)"
_RESUMED = f"SELECT component AS src, node AS dst FROM ({SAVED_LABELS_SQL}) UNION ALL SELECT src, dst FROM links"

COMPONENTS_WITH_REMOVALS_SQL = f"""
SELECT coalesce(a.node, b.node) AS node, a.component AS old_component, b.component AS component
FROM ({components_sql(_OLD_LINKS)}) a FULL JOIN ({components_sql(_NEW_LINKS)}) b ON a.node = b.node
"""
STABLE_COMPONENT_IDS_SQL = f"""
WITH g AS ({components_sql(_RESUMED)}),
v AS (SELECT g.component AS grp, s.component AS label, count(*) AS n
      FROM ({SAVED_LABELS_SQL}) s JOIN g ON g.node = s.node GROUP BY 1, 2),
k AS (SELECT grp, label FROM v QUALIFY row_number() OVER (PARTITION BY grp ORDER BY n DESC, label) = 1)
SELECT g.node, coalesce(k.label, g.component) AS component FROM g LEFT JOIN k ON k.grp = g.component
"""
