"""Streaming de-duplication of repeated deliveries.

``dropDuplicates`` on a stream keeps every key seen so far in the state store
(partitioned by key across shuffle partitions; use the RocksDB provider when
the key set outgrows memory), so a repeat is dropped whichever later batch it
arrives in. The Parquet file sink commits each batch through its own log,
so, together with the checkpoint, every key is written exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_dedupe(
    stream: DataFrame, key: str, clean_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append each new ``key`` of ``stream`` to the Parquet table at ``clean_path`` once."""
    writer = (
        stream.dropDuplicates([key])
        .writeStream.format("parquet")
        .option("path", clean_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table, as committed by the file sink."""
    return spark.read.parquet(clean_path)
