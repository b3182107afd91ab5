"""Jobs over label files saved by an earlier run, alone or with the link feed.

Saved label lines are ``component TAB node``, sometimes with a trailing tag
field; see :mod:`linkgroups.sources.label_text`. Resuming treats each saved
pair as an edge, so saved groups stay together and new links extend them
(valid for insertions only: a saved run knows nothing of removed links).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.functions import line_fields
from linkgroups.jobs.link_feed import link_labels, links, saved_labels
from linkgroups.jobs.sql_parts import CLEAN_LINE, SAVED_LABELS_SQL, components_sql
from linkgroups.jobs.tables import table
from linkgroups.operators.incidence import vertices
from linkgroups.plans.components import connected_components
from linkgroups.sources import storage
from linkgroups.sources.label_text import read_labels, write_labels


def label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "label_lines")


def read_label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved labels as ``(component, node)``."""
    return saved_labels(spark, tables_dir)


def write_label_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the saved labels as label files and return the written lines."""
    target = f"{storage.new_run_dir(spark, 'label-files', work_dir)}/labels"
    write_labels(saved_labels(spark, tables_dir), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def write_label_lines_sorted(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write label files sorted by label, each label in one file; return the written lines."""
    target = f"{storage.new_run_dir(spark, 'label-files', work_dir)}/labels"
    write_labels(saved_labels(spark, tables_dir), target, sort=True)
    return spark.read.text(target).select(F.col("value").alias("line"))


def validate_label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file counts of blank, tagged, malformed, repeated and conflicting lines."""
    fields = line_fields("line")
    parsed = label_lines(spark, tables_dir).select(
        "file",
        F.get(fields, 0).alias("f1"),
        F.get(fields, 1).alias("f2"),
        F.get(fields, 2).alias("f3"),
        F.size(fields).alias("n"),
    )
    two = (F.col("f1") != "") & F.coalesce(F.col("f2") != "", F.lit(False))
    well = two & ((F.col("n") == 2) | ((F.col("n") == 3) & (F.col("f3") == "0")))
    blank = (F.col("n") == 1) & (F.col("f1") == "")
    parsed = parsed.select("file", "f1", "f2", "n", blank.alias("blank"), well.alias("well"))
    # Only well-formed lines are joined: blank lines would all meet under one key.
    good = parsed.where("well")
    repeated = good.groupBy("f1", "f2").agg((F.count("*") > 1).alias("is_repeated")).where("is_repeated")
    conflicting = good.groupBy("f2").agg((F.min("f1") != F.max("f1")).alias("is_conflicting")).where("is_conflicting")
    flagged = good.join(repeated, ["f1", "f2"], "left").join(conflicting, "f2", "left")
    flagged = flagged.unionByName(parsed.where("not well"), allowMissingColumns=True)

    def n(cond):
        return F.count(F.when(cond, True)).cast("long")

    return flagged.groupBy("file").agg(
        F.count("*").cast("long").alias("n_lines"),
        n(F.col("blank")).alias("n_blank"),
        n(F.col("well") & (F.col("n") == 3)).alias("n_tagged"),
        n(~F.col("blank") & ~F.col("well")).alias("n_bad"),
        n(F.col("well") & F.col("is_repeated")).alias("n_repeated"),
        n(F.col("well") & F.col("is_conflicting")).alias("n_conflicting"),
    )


def resumed_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pairs as edges plus every link row: the graph a resumed run labels."""
    saved = saved_labels(spark, tables_dir).select(F.col("component").alias("src"), F.col("node").alias("dst"))
    return saved.unionByName(links(spark, tables_dir).select("src", "dst"))


def resume_from_saved_labels(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fold the link feed into the saved groups and write the updated label files."""
    labels = connected_components(resumed_graph(spark, tables_dir), work_dir=work_dir)
    target = f"{storage.new_run_dir(spark, 'resumed-labels', work_dir)}/labels"
    write_labels(labels, target)
    return read_labels(spark, target)


def component_merge_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old saved label -> new label after folding in the feed, with node counts."""
    new = connected_components(resumed_graph(spark, tables_dir)).select(
        "node", F.col("component").alias("new_component")
    )
    old = saved_labels(spark, tables_dir).select(F.col("component").alias("old_component"), "node")
    return (
        old.join(new, "node")
        .groupBy("old_component", "new_component")
        .agg(F.count("*").cast("long").alias("n_nodes"))
    )


def label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved nodes of the feed whose fresh component differs from the saved label."""
    new = link_labels(spark, tables_dir).select("node", F.col("component").alias("new_component"))
    old = saved_labels(spark, tables_dir).select("node", F.col("component").alias("old_component"))
    return old.join(new, "node").where(F.col("old_component") != F.col("new_component")).select(
        "node", "old_component", "new_component"
    )


def unlabeled_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the feed that no saved label line covers."""
    saved_nodes = saved_labels(spark, tables_dir).select("node")
    return vertices(links(spark, tables_dir)).join(saved_nodes, "node", "left_anti")


def saved_label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is each saved node connected to its saved label through the feed?"""
    fresh = link_labels(spark, tables_dir)
    node_side = fresh.select("node", F.col("component").alias("node_group"))
    label_side = fresh.select(F.col("node").alias("component"), F.col("component").alias("label_group"))
    saved = saved_labels(spark, tables_dir)
    return (
        saved.join(node_side, "node", "left")
        .join(label_side, "component", "left")
        .select(
            "component",
            "node",
            (
                (F.col("component") == F.col("node"))
                | F.coalesce(F.col("node_group") == F.col("label_group"), F.lit(False))
            ).alias("connected"),
        )
    )


# DuckDB statements of the same results, used by the tests.

_RESUMED_EDGES = f"SELECT component AS src, node AS dst FROM ({SAVED_LABELS_SQL}) UNION ALL SELECT src, dst FROM links"
_LINK_CC = f"({components_sql('SELECT src, dst FROM links')})"

READ_LABEL_LINES_SQL = SAVED_LABELS_SQL
WRITE_LABEL_LINES_SQL = f"SELECT component || chr(9) || node AS line FROM ({SAVED_LABELS_SQL})"
WRITE_LABEL_LINES_SORTED_SQL = WRITE_LABEL_LINES_SQL
VALIDATE_LABEL_LINES_SQL = f"""
WITH p AS (SELECT file, f[1] AS f1, f[2] AS f2, f[3] AS f3, len(f) AS n
           FROM (SELECT file, string_split({CLEAN_LINE}, chr(9)) AS f FROM label_lines)),
q AS (SELECT *, (n = 1 AND f1 = '') AS blank,
             (f1 <> '' AND coalesce(f2 <> '', false) AND (n = 2 OR (n = 3 AND f3 = '0'))) AS well FROM p),
r AS (SELECT f1, f2 FROM q WHERE well GROUP BY f1, f2 HAVING count(*) > 1),
c AS (SELECT f2 FROM q WHERE well GROUP BY f2 HAVING count(DISTINCT f1) > 1)
SELECT file, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE blank)::BIGINT AS n_blank,
       count(*) FILTER (WHERE well AND n = 3)::BIGINT AS n_tagged,
       count(*) FILTER (WHERE NOT blank AND NOT well)::BIGINT AS n_bad,
       count(*) FILTER (WHERE well AND (f1, f2) IN (SELECT (f1, f2) FROM r))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE well AND f2 IN (SELECT f2 FROM c))::BIGINT AS n_conflicting
FROM q GROUP BY file
"""
RESUME_FROM_SAVED_LABELS_SQL = components_sql(_RESUMED_EDGES)
COMPONENT_MERGE_MAP_SQL = f"""
SELECT o.component AS old_component, n.component AS new_component, count(*)::BIGINT AS n_nodes
FROM ({SAVED_LABELS_SQL}) o JOIN ({components_sql(_RESUMED_EDGES)}) n ON n.node = o.node GROUP BY 1, 2
"""
LABEL_CHANGES_SQL = f"""
SELECT o.node, o.component AS old_component, n.component AS new_component
FROM ({SAVED_LABELS_SQL}) o JOIN {_LINK_CC} n ON n.node = o.node WHERE o.component <> n.component
"""
UNLABELED_VERTICES_SQL = f"""
SELECT node FROM (SELECT src AS node FROM links WHERE src IS NOT NULL UNION SELECT dst FROM links WHERE dst IS NOT NULL)
WHERE node NOT IN (SELECT node FROM ({SAVED_LABELS_SQL}))
"""
SAVED_LABEL_CHECK_SQL = f"""
SELECT s.component, s.node,
       (s.component = s.node OR coalesce(a.component = b.component, false)) AS connected
FROM ({SAVED_LABELS_SQL}) s LEFT JOIN {_LINK_CC} a ON a.node = s.node LEFT JOIN {_LINK_CC} b ON b.node = s.component
"""
