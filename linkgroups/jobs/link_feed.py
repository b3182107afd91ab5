"""Jobs over the typed link feed (``links``) and saved label files.

The link feed delivers ``(src, dst)`` links between identifiers with a feed
name and two timestamps. Some rows are delivered twice (same ``link_id``), some
arrive late, and either endpoint may be null; a null endpoint makes the other
a vertex with no edge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgroups.jobs.sql_parts import (
    EDGE_LINES_PARSED_SQL,
    LINK_EDGES_SQL,
    SAVED_LABELS_SQL,
    components_sql,
    distances_sql,
    grouped_components_sql,
    one_hop_rounds_ctes,
)
from linkgroups.jobs.tables import table
from linkgroups.operators.incidence import canonical_edges, edge_endpoints, neighbour_counts
from linkgroups.operators.merge import (
    best_merges,
    count_crossing,
    crossing_edges,
    label_edges,
    merge_proposals,
    relabel,
)
from linkgroups.plans.components import connected_components
from linkgroups.plans.distance import component_depths, hop_distances
from linkgroups.plans.one_hop import run_merge_rounds
from linkgroups.plans.stats import component_sizes, utc_date
from linkgroups.sources import storage
from linkgroups.sources.edge_text import parse_edge_lines
from linkgroups.sources.label_text import parse_label_lines

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
PLACEHOLDER_IDS = ("dev:0000000000000000",)
MERGE_ROUNDS = 2
FIXED_HISTORY_ROUNDS = 3


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "links")


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows of the feed: every row with at least one endpoint, repeats kept."""
    return links(spark, tables_dir).select("src", "dst").where(F.col("src").isNotNull() | F.col("dst").isNotNull())


def saved_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels parsed from the saved label files."""
    return parse_label_lines(table(spark, tables_dir, "label_lines"))


def link_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the whole link feed."""
    return connected_components(links(spark, tables_dir))


def components_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every identifier of the feed labelled with its component's smallest id."""
    return link_labels(spark, tables_dir)


def components_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Components of the feed as loaded before ``as_of`` (late rows count once loaded)."""
    return connected_components(links(spark, tables_dir).where(F.col("loaded_at") < F.lit(as_of)))


def components_without_hubs(
    spark: SparkSession, tables_dir: str, excluded: tuple[str, ...] = PLACEHOLDER_IDS
) -> DataFrame:
    """Components after treating placeholder ids (exact match) as missing endpoints."""
    lk = links(spark, tables_dir)
    hub = F.array(*[F.lit(x) for x in excluded])

    def keep(c: str):
        return F.when(F.array_contains(hub, F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c))

    return connected_components(lk.select(keep("src").alias("src"), keep("dst").alias("dst")))


def components_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate components within each feed; one row per (source, vertex)."""
    return connected_components(links(spark, tables_dir), by=("source",)).select("source", "component", "node")


def components_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate components per UTC calendar month of observation."""
    lk = links(spark, tables_dir).withColumn("month", F.trunc(utc_date("observed_at"), "month"))
    return connected_components(lk, by=("month",)).select("month", "component", "node")


def component_sizes_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per component of the feed."""
    return component_sizes(link_labels(spark, tables_dir))


def edges_with_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link row with at least one endpoint, annotated with its component."""
    lk = links(spark, tables_dir).where(F.col("src").isNotNull() | F.col("dst").isNotNull())
    labels = link_labels(spark, tables_dir).select(F.col("node").alias("anchor"), "component")
    return lk.withColumn("anchor", F.coalesce("src", "dst")).join(labels, "anchor", "left").select(
        "link_id", "src", "dst", "component"
    )


def component_edge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per component: vertices, link rows inside it, and distinct links inside it."""
    lk = links(spark, tables_dir)
    labels = link_labels(spark, tables_dir)
    by_node = labels.select(F.col("node").alias("anchor"), "component")
    rows = (
        lk.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(F.col("src").alias("anchor"))
        .join(by_node, "anchor")
        .groupBy("component")
        .agg(F.count("*").alias("n_rows"))
    )
    distinct_links = (
        canonical_edges(lk)
        .select(F.col("big").alias("anchor"))
        .join(by_node, "anchor")
        .groupBy("component")
        .agg(F.count("*").alias("n_links"))
    )
    return (
        component_sizes(labels)
        .join(rows, "component", "left")
        .join(distinct_links, "component", "left")
        .select(
            "component",
            "n_vertices",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def component_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per component: size, distinct links, first/last observation and last load."""
    lk = links(spark, tables_dir)
    labels = link_labels(spark, tables_dir)
    by_node = labels.select(F.col("node").alias("anchor"), "component")
    times = (
        lk.where(F.col("src").isNotNull() | F.col("dst").isNotNull())
        .withColumn("anchor", F.coalesce("src", "dst"))
        .join(by_node, "anchor")
        .groupBy("component")
        .agg(
            F.count_distinct("link_id").alias("n_links"),
            F.min("observed_at").alias("first_observed"),
            F.max("observed_at").alias("last_observed"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
    return component_sizes(labels).join(times, "component").select(
        "component", "n_vertices", "n_links", "first_observed", "last_observed", "last_loaded"
    )


def top_degree_vertices(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` vertices with the most distinct neighbours (ties by id)."""
    ranked = neighbour_counts(links(spark, tables_dir)).orderBy(F.desc("n_neighbours"), F.asc("node")).limit(k)
    order = Window.orderBy(F.desc("n_neighbours"), F.asc("node"))
    return ranked.select(F.row_number().over(order).alias("rank"), "node", "n_neighbours")


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate vertex-degree quantiles (rank error well under 1%)."""
    lk = links(spark, tables_dir).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = edge_endpoints(lk).select("node").distinct()
    degrees = nodes.join(neighbour_counts(lk), "node", "left").select(
        F.coalesce("n_neighbours", F.lit(0)).alias("degree")
    )
    qs = [0.5, 0.9, 0.99, 0.999]
    est = degrees.agg(F.percentile_approx("degree", qs, 10000).alias("d"))
    return est.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("d").alias("degree")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.degree").cast("long").alias("degree"))


def validate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feed data quality report before the feed enters the graph."""
    lk = links(spark, tables_dir)

    def n(cond):
        return F.count(F.when(cond, True)).cast("long")

    padded = (F.col("src").startswith(" ") | F.col("src").endswith(" ")) | (
        F.col("dst").startswith(" ") | F.col("dst").endswith(" ")
    )
    late = F.col("loaded_at") >= F.col("observed_at") + F.expr("INTERVAL 24 HOURS")
    return lk.groupBy("source").agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count_distinct("link_id").cast("long").alias("n_links"),
        n(F.col("src").isNull()).alias("n_null_src"),
        n(F.col("dst").isNull()).alias("n_null_dst"),
        n(F.col("src").isNull() & F.col("dst").isNull()).alias("n_both_null"),
        n(F.col("src") == F.col("dst")).alias("n_self_loops"),
        n(F.coalesce(padded, F.lit(False))).alias("n_padded"),
        n(late).alias("n_late"),
    )


def dedupe_links(
    spark: SparkSession, tables_dir: str, clean_dir: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Write each link once to a clean table and return the table.

    Repeated deliveries of a ``link_id`` are identical, so any copy will do. Given
    a ``clean_dir`` that an earlier run wrote, only links that it lacks are added.
    """
    clean = clean_dir or f"{storage.new_run_dir(spark, 'clean-links', work_dir)}/links"
    fresh = links(spark, tables_dir).dropDuplicates(["link_id"])
    if storage.is_complete(spark, clean):
        fresh = fresh.join(spark.read.parquet(clean).select("link_id"), "link_id", "left_anti")
    fresh.write.mode("append").parquet(clean)
    return spark.read.parquet(clean)


def canonical_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct undirected links, larger id first."""
    return canonical_edges(links(spark, tables_dir))


def link_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incidence list of the feed."""
    return edge_endpoints(links(spark, tables_dir))


# The merge-rule steps applied to the feed with the saved labels.


def labeled_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_edges(link_edges(spark, tables_dir), saved_labels(spark, tables_dir))


def crossing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crossing_edges(labeled_links(spark, tables_dir))


def link_merge_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_proposals(crossing_links(spark, tables_dir))


def link_best_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_merges(link_merge_proposals(spark, tables_dir))


def link_count_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_crossing(crossing_links(spark, tables_dir))


def link_relabel(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The saved labels after one round of merges.

    The merges are stored first, so that Spark can split a very large label when it joins.
    """
    path = storage.new_run_dir(spark, "merges", work_dir)
    link_best_merges(spark, tables_dir).write.parquet(path)
    return relabel(saved_labels(spark, tables_dir), spark.read.parquet(path))


def merge_round_links(spark: SparkSession, tables_dir: str, rounds: int = MERGE_ROUNDS) -> DataFrame:
    """Labels after ``rounds`` rounds of the one-hop rule from singleton labels."""
    return run_merge_rounds(links(spark, tables_dir), rounds=rounds).labels


def merge_history_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossing rows at the start of each round, through the first round with none."""
    return run_merge_rounds(links(spark, tables_dir)).history


def merge_history_fixed_rounds(spark: SparkSession, tables_dir: str, rounds: int = FIXED_HISTORY_ROUNDS) -> DataFrame:
    """Crossing rows at the start of each of exactly ``rounds`` rounds."""
    return run_merge_rounds(links(spark, tables_dir), rounds=rounds).history


def round_history(spark: SparkSession, tables_dir: str, rounds: int = MERGE_ROUNDS) -> DataFrame:
    """Label state of rounds 0..``rounds``, read back from the round store."""
    run = run_merge_rounds(links(spark, tables_dir), rounds=rounds)
    return run.stored("labels").select("round", "component", "node")


def component_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per component: vertex count and greatest hop distance from its label vertex."""
    lk = links(spark, tables_dir)
    return component_depths(hop_distances(lk, connected_components(lk)))


def components_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the edge directory and the link feed read as one bag of edges."""
    directory = parse_edge_lines(table(spark, tables_dir, "edge_lines"), extra_fields="ignore")
    return connected_components(directory.unionByName(links(spark, tables_dir).select("src", "dst")))


# DuckDB statements of the same results, used by the tests.

_LINK_CC = f"({components_sql('SELECT src, dst FROM links')})"

COMPONENTS_LINKS_SQL = components_sql("SELECT src, dst FROM links")
COMPONENTS_AS_OF_SQL = components_sql(
    "SELECT src, dst FROM links WHERE loaded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)
COMPONENTS_WITHOUT_HUBS_SQL = components_sql(
    "SELECT CASE WHEN src = 'dev:0000000000000000' THEN NULL ELSE src END AS src, "
    "CASE WHEN dst = 'dev:0000000000000000' THEN NULL ELSE dst END AS dst FROM links"
)
COMPONENTS_BY_SOURCE_SQL = grouped_components_sql("SELECT source, src, dst FROM links", "source")
COMPONENTS_BY_MONTH_SQL = grouped_components_sql(
    "SELECT CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month, src, dst FROM links", "month"
)
COMPONENTS_ALL_FEEDS_SQL = components_sql(f"{EDGE_LINES_PARSED_SQL} UNION ALL SELECT src, dst FROM links")
COMPONENT_SIZES_SQL = f"SELECT component, count(*)::BIGINT AS n_vertices FROM {_LINK_CC} GROUP BY component"
EDGES_WITH_COMPONENTS_SQL = f"""
SELECT k.link_id, k.src, k.dst, c.component FROM links k JOIN {_LINK_CC} c ON c.node = coalesce(k.src, k.dst)
"""
COMPONENT_EDGE_COUNTS_SQL = f"""
WITH c AS {_LINK_CC},
s AS (SELECT component, count(*)::BIGINT AS n_vertices FROM c GROUP BY 1),
r AS (SELECT c.component, count(*)::BIGINT AS n_rows FROM links k JOIN c ON c.node = k.src
      WHERE k.src IS NOT NULL AND k.dst IS NOT NULL GROUP BY 1),
d AS (SELECT c.component, count(*)::BIGINT AS n_links FROM
      (SELECT DISTINCT greatest(src, dst) AS big, least(src, dst) AS small FROM links
       WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst) x JOIN c ON c.node = x.big GROUP BY 1)
SELECT s.component, s.n_vertices, coalesce(r.n_rows, 0)::BIGINT AS n_rows, coalesce(d.n_links, 0)::BIGINT AS n_links
FROM s LEFT JOIN r USING (component) LEFT JOIN d USING (component)
"""
COMPONENT_TIMELINE_SQL = f"""
WITH c AS {_LINK_CC},
s AS (SELECT component, count(*)::BIGINT AS n_vertices FROM c GROUP BY 1),
t AS (SELECT c.component, count(DISTINCT k.link_id)::BIGINT AS n_links, min(k.observed_at) AS first_observed,
             max(k.observed_at) AS last_observed, max(k.loaded_at) AS last_loaded
      FROM links k JOIN c ON c.node = coalesce(k.src, k.dst) GROUP BY 1)
SELECT s.component, s.n_vertices, t.n_links, t.first_observed, t.last_observed, t.last_loaded
FROM s JOIN t USING (component)
"""
COMPONENT_DEPTH_SQL = f"""
SELECT component, count(*)::BIGINT AS n_vertices, max(distance)::BIGINT AS depth
FROM ({distances_sql('SELECT src, dst FROM links')}) GROUP BY component
"""
TOP_DEGREE_VERTICES_SQL = """
WITH d AS (SELECT DISTINCT greatest(src, dst) AS big, least(src, dst) AS small FROM links
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
n AS (SELECT node, count(*)::BIGINT AS n_neighbours FROM
      (SELECT big AS node FROM d UNION ALL SELECT small FROM d) GROUP BY node)
SELECT CAST(row_number() OVER (ORDER BY n_neighbours DESC, node ASC) AS INTEGER) AS rank, node, n_neighbours
FROM n ORDER BY n_neighbours DESC, node ASC LIMIT 20
"""
VALIDATE_LINKS_SQL = """
SELECT source, count(*)::BIGINT AS n_rows, count(DISTINCT link_id)::BIGINT AS n_links,
       count(*) FILTER (WHERE src IS NULL)::BIGINT AS n_null_src,
       count(*) FILTER (WHERE dst IS NULL)::BIGINT AS n_null_dst,
       count(*) FILTER (WHERE src IS NULL AND dst IS NULL)::BIGINT AS n_both_null,
       count(*) FILTER (WHERE src = dst)::BIGINT AS n_self_loops,
       count(*) FILTER (WHERE starts_with(src, ' ') OR ends_with(src, ' ')
                           OR starts_with(dst, ' ') OR ends_with(dst, ' '))::BIGINT AS n_padded,
       count(*) FILTER (WHERE loaded_at >= observed_at + INTERVAL 24 HOURS)::BIGINT AS n_late
FROM links GROUP BY source
"""
DEDUPE_LINKS_SQL = "SELECT DISTINCT link_id, src, dst, source, observed_at, loaded_at FROM links"
CANONICAL_EDGES_SQL = """
SELECT DISTINCT greatest(src, dst) AS big, least(src, dst) AS small FROM links
WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
"""
EDGE_ENDPOINTS_SQL = """
SELECT src, dst, src AS node FROM links WHERE src IS NOT NULL
UNION ALL SELECT src, dst, dst AS node FROM links WHERE dst IS NOT NULL
"""
_LABELED_SQL = f"""
SELECT e.src, e.dst, ls.component AS src_component, ld.component AS dst_component
FROM ({LINK_EDGES_SQL}) e
LEFT JOIN ({SAVED_LABELS_SQL}) ls ON ls.node = e.src
LEFT JOIN ({SAVED_LABELS_SQL}) ld ON ld.node = e.dst
"""
LABEL_EDGES_SQL = _LABELED_SQL
CROSSING_EDGES_SQL = f"SELECT * FROM ({_LABELED_SQL}) WHERE src_component <> dst_component"
MERGE_PROPOSALS_SQL = f"""
SELECT greatest(src_component, dst_component) AS component, least(src_component, dst_component) AS target
FROM ({CROSSING_EDGES_SQL})
"""
BEST_MERGES_SQL = f"SELECT component, min(target) AS target FROM ({MERGE_PROPOSALS_SQL}) GROUP BY component"
COUNT_CROSSING_SQL = f"SELECT count(*)::BIGINT AS n_crossing FROM ({CROSSING_EDGES_SQL})"
RELABEL_SQL = f"""
SELECT coalesce(m.target, l.component) AS component, l.node
FROM ({SAVED_LABELS_SQL}) l LEFT JOIN ({BEST_MERGES_SQL}) m ON m.component = l.component
"""
MERGE_ROUND_SQL = one_hop_rounds_ctes(LINK_EDGES_SQL, 2) + "\nSELECT component, node FROM l2"
MERGE_HISTORY_FIXED_ROUNDS_SQL = (
    one_hop_rounds_ctes(LINK_EDGES_SQL, 3)
    + "\nSELECT * FROM n1 UNION ALL SELECT * FROM n2 UNION ALL SELECT * FROM n3"
)
ROUND_HISTORY_SQL = one_hop_rounds_ctes(LINK_EDGES_SQL, 2) + (
    "\nSELECT 0::BIGINT AS round, component, node FROM l0 UNION ALL "
    "SELECT 1::BIGINT, component, node FROM l1 UNION ALL SELECT 2::BIGINT, component, node FROM l2"
)
