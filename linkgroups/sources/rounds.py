"""Round history: per-round tables stored as ``<path>/<table>/round=<n>``.

Iterative jobs store each round's labels, labelled edges and merge proposals
here. Reading a table back uses Parquet partition discovery, so a filter on
``round`` prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_path(path: str, table: str, n: int) -> str:
    return f"{path.rstrip('/')}/{table}/round={int(n)}"


def write_round(df: DataFrame, path: str, table: str, n: int) -> DataFrame:
    """Store ``df`` as round ``n`` of ``table`` and return the stored copy.

    Rewriting a round replaces it, so a retried round leaves one copy.
    """
    target = round_path(path, table, n)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def read_rounds(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All stored rounds of ``table`` with their ``round`` number (bigint)."""
    base = f"{path.rstrip('/')}/{table}"
    df = spark.read.option("basePath", base).parquet(f"{base}/round=*")
    return df.withColumn("round", F.col("round").cast(T.LongType()))
