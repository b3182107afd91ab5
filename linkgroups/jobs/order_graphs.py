"""Component jobs over the order, part, customer and event tables.

Each job derives an edge list from ordinary business tables with plain
DataFrame operations and hands it to :func:`connected_components`. Vertex ids
carry a one-letter prefix (``o`` order, ``p`` part, ``s`` supplier, ``c``
customer, ``n`` nation, ``r`` region) because keys of different tables overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.functions import id_with_prefix
from linkgroups.jobs.sql_parts import components_sql
from linkgroups.jobs.tables import table
from linkgroups.plans.components import connected_components
from linkgroups.sources import storage


def order_part_edges(lineitem: DataFrame) -> DataFrame:
    """Orders linked to the parts they bought in bulk (quantity 49 or more)."""
    return lineitem.where(F.col("l_quantity") >= 49).select(
        id_with_prefix("o", "l_orderkey").alias("src"), id_with_prefix("p", "l_partkey").alias("dst")
    )


def components_order_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which orders and parts are linked through bulk purchases?"""
    return connected_components(order_part_edges(table(spark, tables_dir, "lineitem")))


def urgent_order_edges(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer, linked to each of its urgent orders (a customer with none stays alone)."""
    urgent = orders.where(F.col("o_orderpriority") == "1-URGENT").select("o_custkey", "o_orderkey")
    return customer.select("c_custkey").join(urgent, F.col("c_custkey") == F.col("o_custkey"), "left").select(
        id_with_prefix("c", "c_custkey").alias("src"), id_with_prefix("o", "o_orderkey").alias("dst")
    )


def components_urgent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped with their urgent orders."""
    edges = urgent_order_edges(table(spark, tables_dir, "customer"), table(spark, tables_dir, "orders"))
    return connected_components(edges)


def geography_edges(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Customer-nation and nation-region links, one bag from two sources."""
    customers = customer.select(
        id_with_prefix("c", "c_custkey").alias("src"), id_with_prefix("n", "c_nationkey").alias("dst")
    )
    nations = nation.select(
        id_with_prefix("n", "n_nationkey").alias("src"), id_with_prefix("r", "n_regionkey").alias("dst")
    )
    return customers.unionByName(nations)


def components_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, nations and regions grouped through both link sources."""
    edges = geography_edges(table(spark, tables_dir, "customer"), table(spark, tables_dir, "nation"))
    return connected_components(edges)


def multigraph_edges(lineitem: DataFrame) -> DataFrame:
    """A small integer multigraph: part and order keys folded modulo 200.

    Spark's ``%`` keeps the dividend's sign, like SQL's ``mod``.
    """
    return lineitem.where((F.col("l_partkey") % 20) == (F.col("l_orderkey") % 20)).select(
        (F.col("l_partkey") % 200).cast("long").alias("src"), (F.col("l_orderkey") % 200).cast("long").alias("dst")
    )


def components_multigraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer components of a graph full of repeated edges and self-loops."""
    return connected_components(multigraph_edges(table(spark, tables_dir, "lineitem")))


def event_chain_edges(events: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Each event linked to the smallest event id of the same user.

    That connects the same events as linking each one to the next in time, but
    no task has to order all events of a busy user. The smallest ids are stored
    first, so that Spark can split a busy user's rows when it joins them.
    """
    path = storage.new_run_dir(events.sparkSession, "first-events", work_dir)
    events.groupBy(F.col("user_id").alias("chain")).agg(F.min("event_id").alias("dst")).write.parquet(path)
    firsts = events.sparkSession.read.parquet(path)
    rows = events.select(F.col("event_id").alias("src"), "user_id")
    return rows.join(firsts, F.col("user_id").eqNullSafe(F.col("chain"))).select("src", "dst")


def components_event_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event labelled with the smallest event id of its user's chain."""
    return connected_components(event_chain_edges(table(spark, tables_dir, "events")))


def part_supplier_edges(lineitem: DataFrame) -> DataFrame:
    """Every line item links its part to its supplier."""
    return lineitem.select(id_with_prefix("p", "l_partkey").alias("src"), id_with_prefix("s", "l_suppkey").alias("dst"))


def components_giant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part-supplier graph: one dense giant component."""
    return connected_components(part_supplier_edges(table(spark, tables_dir, "lineitem")))


# DuckDB statements of the same results, used by the tests.

ORDER_PART_EDGES_SQL = (
    "SELECT 'o' || CAST(l_orderkey AS VARCHAR) AS src, 'p' || CAST(l_partkey AS VARCHAR) AS dst "
    "FROM lineitem WHERE l_quantity >= 49"
)
URGENT_ORDER_EDGES_SQL = (
    "SELECT 'c' || CAST(c_custkey AS VARCHAR) AS src, 'o' || CAST(o_orderkey AS VARCHAR) AS dst "
    "FROM customer LEFT JOIN orders ON o_custkey = c_custkey AND o_orderpriority = '1-URGENT'"
)
GEOGRAPHY_EDGES_SQL = (
    "SELECT 'c' || CAST(c_custkey AS VARCHAR) AS src, 'n' || CAST(c_nationkey AS VARCHAR) AS dst FROM customer "
    "UNION ALL SELECT 'n' || CAST(n_nationkey AS VARCHAR), 'r' || CAST(n_regionkey AS VARCHAR) FROM nation"
)
MULTIGRAPH_EDGES_SQL = (
    "SELECT CAST(l_partkey % 200 AS BIGINT) AS src, CAST(l_orderkey % 200 AS BIGINT) AS dst "
    "FROM lineitem WHERE l_partkey % 20 = l_orderkey % 20"
)
EVENT_CHAIN_EDGES_SQL = (
    "SELECT event_id AS src, lead(event_id) OVER (PARTITION BY user_id "
    "ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST) AS dst FROM events"
)
PART_SUPPLIER_EDGES_SQL = (
    "SELECT 'p' || CAST(l_partkey AS VARCHAR) AS src, 's' || CAST(l_suppkey AS VARCHAR) AS dst FROM lineitem"
)

COMPONENTS_ORDER_PART_SQL = components_sql(ORDER_PART_EDGES_SQL)
COMPONENTS_URGENT_ORDERS_SQL = components_sql(URGENT_ORDER_EDGES_SQL)
COMPONENTS_GEOGRAPHY_SQL = components_sql(GEOGRAPHY_EDGES_SQL)
COMPONENTS_MULTIGRAPH_SQL = components_sql(MULTIGRAPH_EDGES_SQL)
COMPONENTS_EVENT_CHAIN_SQL = components_sql(EVENT_CHAIN_EDGES_SQL)
COMPONENTS_GIANT_SQL = components_sql(PART_SUPPLIER_EDGES_SQL)
