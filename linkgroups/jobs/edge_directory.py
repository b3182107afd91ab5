"""Jobs over a directory of raw tab-separated edge files.

The directory arrives as a lines table ``edge_lines(file, line_no, line)``:
one row per physical line. Lines are parsed by
:func:`linkgroups.sources.edge_text.parse_edge_lines`; these jobs run it in
``extra_fields="ignore"`` mode unless they say otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.functions import field_count, line_fields
from linkgroups.jobs.sql_parts import CLEAN_LINE, EDGE_LINES_PARSED_SQL, components_sql
from linkgroups.jobs.tables import table
from linkgroups.operators.incidence import edge_endpoints, vertices
from linkgroups.plans.components import RoundLimitExceeded, connected_components
from linkgroups.plans.one_hop import run_merge_rounds
from linkgroups.plans.stats import largest_components, size_histogram, size_quantiles
from linkgroups.sources import storage
from linkgroups.sources.edge_text import parse_edge_lines, split_quarantine
from linkgroups.sources.label_text import read_labels, write_labels
from linkgroups.sources.rounds import read_rounds


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "edge_lines")


def parsed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)`` per kept line, extra fields ignored, repeats kept."""
    return parse_edge_lines(edge_lines(spark, tables_dir), extra_fields="ignore")


def edge_dir_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connected_components(parsed_edges(spark, tables_dir))


def read_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table of the directory (lenient mode)."""
    return parsed_edges(spark, tables_dir)


def distinct_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct id named in the directory."""
    return vertices(parsed_edges(spark, tables_dir))


def approx_distinct_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the vertex count (1% relative standard deviation)."""
    ends = edge_endpoints(parsed_edges(spark, tables_dir))
    return ends.agg(F.approx_count_distinct("node", 0.01).cast("double").alias("approx_vertices"))


def lines_per_partner(edges: DataFrame) -> DataFrame:
    """``(node, partner, n_lines)``: how many lines name both ids.

    ``partner`` is the id itself for self-loops and null for lines with one id.
    A hub's lines are counted per partner, so they spread over many tasks.
    """
    src, dst = F.col("src"), F.col("dst")
    ends = F.array(
        F.struct(src.alias("node"), dst.alias("partner")),
        F.struct(F.when(~src.eqNullSafe(dst), dst).alias("node"), src.alias("partner")),
    )
    return edges.select(F.inline(ends)).where("node is not null").groupBy("node", "partner").agg(F.count("*").alias("n_lines"))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex: distinct other ids it shares a line with, and lines with two ids naming it."""
    lines = F.sum(F.when(F.col("partner").isNotNull(), F.col("n_lines")))
    return lines_per_partner(parsed_edges(spark, tables_dir)).groupBy("node").agg(
        F.count(F.when(F.col("partner") != F.col("node"), True)).alias("n_neighbours"),
        F.coalesce(lines, F.lit(0)).cast("long").alias("n_lines"),
    )


def isolated_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that never share a line with a different id."""
    linked = F.coalesce(F.col("partner") != F.col("node"), F.lit(False))
    nodes = lines_per_partner(parsed_edges(spark, tables_dir)).groupBy("node").agg(F.max(linked).alias("linked"))
    return nodes.where("not linked").select("node")


def component_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return size_histogram(edge_dir_labels(spark, tables_dir))


def largest_components_edge_dir(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    edges = parsed_edges(spark, tables_dir)
    return largest_components(edges, connected_components(edges), k)


def approx_component_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return size_quantiles(edge_dir_labels(spark, tables_dir))


def validate_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file counts of edge, lone-vertex, empty, self-loop and extra-field lines."""
    lines = edge_lines(spark, tables_dir)
    fields = line_fields("line")
    parsed = lines.select(
        "file",
        F.nullif(F.get(fields, 0), F.lit("")).alias("a"),
        F.nullif(F.get(fields, 1), F.lit("")).alias("b"),
        field_count(fields).alias("n_fields"),
    )
    present = F.col("a").isNotNull().cast("int") + F.col("b").isNotNull().cast("int")

    def n(cond):
        return F.count(F.when(cond, True)).cast("long")

    return parsed.groupBy("file").agg(
        F.count("*").cast("long").alias("n_lines"),
        n(present == 0).alias("n_empty"),
        n(present == 1).alias("n_lone"),
        n(present == 2).alias("n_edges"),
        n((present == 2) & (F.col("a") == F.col("b"))).alias("n_self_loops"),
        n(F.col("n_fields") >= 3).alias("n_extra"),
    )


def quarantine_edge_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write clean edges and quarantined (3+ field) lines to their own outputs.

    Returns the quarantined lines as stored.
    """
    out = storage.new_run_dir(spark, "quarantine", work_dir)
    clean, quarantined = split_quarantine(edge_lines(spark, tables_dir))
    quarantined.select("file", "line_no", "line", F.col("n_fields").cast("int")).write.parquet(f"{out}/quarantined")
    clean.write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/quarantined")


def _components_to_label_dir(spark: SparkSession, edges: DataFrame, work_dir: str | None) -> DataFrame:
    out = storage.new_run_dir(spark, "edge-dir", work_dir)
    labels = connected_components(edges, work_dir=work_dir)
    write_labels(labels, f"{out}/labels")
    return read_labels(spark, f"{out}/labels")


def components_edge_dir(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Components of the whole directory, written as a label directory and read back."""
    return _components_to_label_dir(spark, parsed_edges(spark, tables_dir), work_dir)


def components_edge_dir_strict(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """As :func:`components_edge_dir`, but any line with 3+ fields fails the job before output."""
    edges = parse_edge_lines(edge_lines(spark, tables_dir), extra_fields="error")
    return _components_to_label_dir(spark, edges, work_dir)


def components_one_hop_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final labels of the one-hop rule; every round's tables and log stay in the round store."""
    store = storage.new_run_dir(spark, "merge-rounds")
    keep = ("labels", "labeled", "proposals")
    return run_merge_rounds(parsed_edges(spark, tables_dir), keep=keep, store=store, log_dir=store).labels


def edge_dir_run_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the one-hop rule, keep only the final labels and the log of its rounds, return the log."""
    out = storage.new_run_dir(spark, "run-log", work_dir)
    run = run_merge_rounds(parsed_edges(spark, tables_dir), store=f"{out}/rounds", log_dir=out)
    write_labels(run.labels, f"{out}/labels")
    storage.remove_own_dir(spark, f"{out}/rounds")
    return read_rounds(spark, out, "log").select("round", "n_crossing", "n_components")


def restart_after_stop(
    spark: SparkSession, tables_dir: str, stop_after: int = 1, work_dir: str | None = None
) -> DataFrame:
    """Stop a components run after ``stop_after`` rounds, then restart it in place.

    The second call finds the completed rounds in the run folder and continues
    from the last one; its labels equal an uninterrupted run's.
    """
    edges = parsed_edges(spark, tables_dir)
    run_dir = storage.new_run_dir(spark, "restartable", work_dir)
    try:
        return connected_components(edges, run_dir=run_dir, max_rounds=stop_after)
    except RoundLimitExceeded:
        return connected_components(edges, run_dir=run_dir)


__all__ = [
    "approx_component_size_quantiles",
    "approx_distinct_vertices",
    "component_size_histogram",
    "components_edge_dir",
    "components_edge_dir_strict",
    "components_one_hop_rule",
    "distinct_vertices",
    "edge_dir_run_log",
    "isolated_vertices",
    "largest_components_edge_dir",
    "quarantine_edge_lines",
    "read_edge_lines",
    "restart_after_stop",
    "validate_edge_lines",
    "vertex_degrees",
]


# DuckDB statements of the same results, used by the tests.

_EDGE_DIR_CC = f"({components_sql(EDGE_LINES_PARSED_SQL)})"
_DISTINCT_LINKS = (
    f"(SELECT DISTINCT greatest(src, dst) AS big, least(src, dst) AS small FROM ({EDGE_LINES_PARSED_SQL}) "
    "WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)"
)
_NODES = (
    f"(SELECT src AS node FROM ({EDGE_LINES_PARSED_SQL}) WHERE src IS NOT NULL "
    f"UNION SELECT dst FROM ({EDGE_LINES_PARSED_SQL}) WHERE dst IS NOT NULL)"
)

READ_EDGE_LINES_SQL = EDGE_LINES_PARSED_SQL
DISTINCT_VERTICES_SQL = f"SELECT node FROM {_NODES}"
VERTEX_DEGREES_SQL = f"""
WITH n AS (SELECT node, count(*) AS k FROM (SELECT big AS node FROM {_DISTINCT_LINKS}
           UNION ALL SELECT small FROM {_DISTINCT_LINKS}) GROUP BY node),
l AS (SELECT node, count(*) AS k FROM (
        SELECT src AS node FROM ({EDGE_LINES_PARSED_SQL}) WHERE src IS NOT NULL AND dst IS NOT NULL
        UNION ALL SELECT dst FROM ({EDGE_LINES_PARSED_SQL}) WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
      GROUP BY node)
SELECT v.node, coalesce(n.k, 0)::BIGINT AS n_neighbours, coalesce(l.k, 0)::BIGINT AS n_lines
FROM {_NODES} v LEFT JOIN n USING (node) LEFT JOIN l USING (node)
"""
ISOLATED_VERTICES_SQL = f"""
SELECT node FROM {_NODES} WHERE node NOT IN (SELECT big FROM {_DISTINCT_LINKS})
AND node NOT IN (SELECT small FROM {_DISTINCT_LINKS})
"""
COMPONENT_SIZE_HISTOGRAM_SQL = f"""
SELECT n_vertices AS size, count(*)::BIGINT AS n_components
FROM (SELECT component, count(*)::BIGINT AS n_vertices FROM {_EDGE_DIR_CC} GROUP BY 1) GROUP BY 1
"""
LARGEST_COMPONENTS_SQL = f"""
WITH c AS {_EDGE_DIR_CC},
s AS (SELECT component, count(*)::BIGINT AS n_vertices FROM c GROUP BY 1),
e AS (SELECT c.component, count(*)::BIGINT AS n_edges FROM {_DISTINCT_LINKS} d JOIN c ON c.node = d.big GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_vertices DESC, component ASC) AS INTEGER) AS rank,
       component, n_vertices, coalesce(n_edges, 0)::BIGINT AS n_edges
FROM s LEFT JOIN e USING (component) ORDER BY n_vertices DESC, component ASC LIMIT 10
"""
VALIDATE_EDGE_LINES_SQL = f"""
WITH p AS (SELECT file, nullif(f[1], '') AS a, nullif(f[2], '') AS b, len(f) AS n
           FROM (SELECT file, string_split({CLEAN_LINE}, chr(9)) AS f FROM edge_lines))
SELECT file, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE a IS NULL AND b IS NULL)::BIGINT AS n_empty,
       count(*) FILTER (WHERE (a IS NULL) <> (b IS NULL))::BIGINT AS n_lone,
       count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL)::BIGINT AS n_edges,
       count(*) FILTER (WHERE a = b)::BIGINT AS n_self_loops,
       count(*) FILTER (WHERE n >= 3)::BIGINT AS n_extra
FROM p GROUP BY file
"""
QUARANTINE_EDGE_LINES_SQL = f"""
SELECT file, line_no, line, CAST(len(string_split({CLEAN_LINE}, chr(9))) AS INTEGER) AS n_fields
FROM edge_lines WHERE len(string_split({CLEAN_LINE}, chr(9))) >= 3
"""
COMPONENTS_EDGE_DIR_SQL = components_sql(EDGE_LINES_PARSED_SQL)
COMPONENTS_ONE_HOP_RULE_SQL = COMPONENTS_EDGE_DIR_SQL
RESTART_AFTER_STOP_SQL = COMPONENTS_EDGE_DIR_SQL
