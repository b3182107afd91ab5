"""Jobs over the integer edge list ``int_links(src, dst)``.

Ids are signed 64-bit integers and are ordered numerically, unless a job
says it labels by decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.sql_parts import components_sql, distances_sql, one_hop_rounds_ctes
from linkgroups.jobs.tables import table
from linkgroups.operators.incidence import initial_labels, vertices
from linkgroups.plans.components import connected_components
from linkgroups.plans.distance import hop_distances
from linkgroups.plans.one_hop import run_merge_rounds
from linkgroups.plans.stats import components_summary

ROUNDS_TO_CHECK = 5


def int_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "int_links")


def components_int_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric components: the numerically smallest id labels each component."""
    return connected_components(int_links(spark, tables_dir))


def components_int_links_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same groups, labelled by the smallest id compared as decimal text."""
    edges = int_links(spark, tables_dir).select(
        F.col("src").cast("string").alias("src"), F.col("dst").cast("string").alias("dst")
    )
    return connected_components(edges)


def initial_int_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex in a component of its own."""
    return initial_labels(vertices(int_links(spark, tables_dir)))


def labels_after_k_rounds(spark: SparkSession, tables_dir: str, k: int = ROUNDS_TO_CHECK) -> DataFrame:
    """Labels after ``k`` rounds of the one-hop rule from singleton labels."""
    return run_merge_rounds(int_links(spark, tables_dir), rounds=k).labels


def component_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components_summary(components_int_links(spark, tables_dir))


def vertex_distance_to_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vertex's component and its hop distance to the component's smallest vertex."""
    edges = int_links(spark, tables_dir)
    return hop_distances(edges, connected_components(edges)).select("node", "component", "distance")


# DuckDB statements of the same results, used by the tests.

_INT_EDGES = "SELECT src, dst FROM int_links"

COMPONENTS_INT_LINKS_SQL = components_sql(_INT_EDGES)
COMPONENTS_INT_LINKS_TEXT_ORDER_SQL = components_sql(
    "SELECT CAST(src AS VARCHAR) AS src, CAST(dst AS VARCHAR) AS dst FROM int_links"
)
INITIAL_LABELS_SQL = (
    "SELECT node AS component, node FROM (SELECT src AS node FROM int_links WHERE src IS NOT NULL "
    "UNION SELECT dst FROM int_links WHERE dst IS NOT NULL)"
)
LABELS_AFTER_K_ROUNDS_SQL = one_hop_rounds_ctes(_INT_EDGES, ROUNDS_TO_CHECK) + (
    f"\nSELECT component, node FROM l{ROUNDS_TO_CHECK}"
)
COMPONENT_SUMMARY_SQL = f"""
WITH s AS (SELECT component, count(*)::BIGINT AS n FROM ({COMPONENTS_INT_LINKS_SQL}) GROUP BY 1)
SELECT sum(n)::BIGINT AS n_vertices, count(*)::BIGINT AS n_components, max(n)::BIGINT AS largest,
       count(*) FILTER (WHERE n = 1)::BIGINT AS n_singletons,
       (SELECT min(component) FROM s WHERE n = (SELECT max(n) FROM s)) AS smallest_of_largest
FROM s
"""
VERTEX_DISTANCE_TO_LABEL_SQL = distances_sql(_INT_EDGES)
