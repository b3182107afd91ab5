"""How well are the components of the link feed held together?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgroups.jobs.link_feed import links
from linkgroups.plans.bridges import bridges
from linkgroups.plans.triangles import shared_neighbours


def bridge_links(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Single points of failure: links whose loss would split their component.

    ``n_cut_off`` says how many identifiers would lose the larger part. See
    :func:`~linkgroups.plans.bridges.bridges`.
    """
    return bridges(links(spark, tables_dir), work_dir=work_dir)


def link_shared_neighbours(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """For each link, how many identifiers are linked to both of its ends.

    A link with none is backed up by nothing else nearby and deserves a second look.
    """
    return shared_neighbours(links(spark, tables_dir), work_dir=work_dir)


# A DuckDB statement of the same result, used by the tests.

LINK_SHARED_NEIGHBOURS_SQL = """
WITH d AS (SELECT DISTINCT greatest(src, dst) AS big, least(src, dst) AS small FROM links WHERE src <> dst),
s AS (SELECT big AS a, small AS b FROM d UNION ALL SELECT small, big FROM d),
c AS (SELECT d.big, d.small, count(*)::BIGINT AS n
      FROM d JOIN s x ON x.a = d.big JOIN s y ON y.a = d.small AND y.b = x.b GROUP BY ALL)
SELECT d.big, d.small, coalesce(c.n, 0) AS n_shared FROM d LEFT JOIN c ON c.big = d.big AND c.small = d.small
"""
