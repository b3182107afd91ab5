"""Streaming jobs over the link feed.

The feed's Parquet files are read with ``readStream`` and processed with an
available-now trigger, so each call consumes what is there and stops; run on
a schedule (or drop the trigger) to keep the outputs current. Progress lives in
a checkpoint folder, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.link_feed import COMPONENT_SIZES_SQL, COMPONENTS_LINKS_SQL, DEDUPE_LINKS_SQL
from linkgroups.jobs.tables import table
from linkgroups.sources import storage
from linkgroups.streaming.components import latest_labels, latest_sizes, start_components
from linkgroups.streaming.dedupe import read_clean, start_dedupe

WATERMARK_DELAY = "7 days"


def link_stream(spark: SparkSession, links_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The link feed as a stream (schema taken from the files' footers).

    ``links_path`` is a folder of Parquet files, or one Parquet file; a file is
    watched through its folder with a name filter, since stream sources watch
    folders.
    """
    schema = spark.read.parquet(links_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, links_path):
        folder, _, name = links_path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(links_path)


def dedupe_link_stream(spark: SparkSession, links_path: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the stream into ``out/clean`` (checkpoint in ``out/checkpoint``); return the clean table."""
    query = start_dedupe(
        link_stream(spark, links_path, max_files_per_trigger), "link_id", f"{out}/clean", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return read_clean(spark, f"{out}/clean").select("link_id", "src", "dst", "source", "observed_at", "loaded_at")


def label_link_stream(
    spark: SparkSession,
    links_path: str,
    out: str,
    *,
    keep_sizes: bool = False,
    watermark: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume the stream into versioned labels under ``out/state``.

    With ``watermark``, links observed more than that delay before the newest
    observation seen so far are dropped as too late (repeats within the delay
    are dropped too).
    """
    stream = link_stream(spark, links_path, max_files_per_trigger)
    if watermark:
        stream = stream.withWatermark("observed_at", watermark).dropDuplicatesWithinWatermark(["link_id"])
    query = start_components(stream, f"{out}/state", f"{out}/checkpoint", keep_sizes=keep_sizes)
    query.awaitTermination()


def _empty_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "component string, node string")


def stream_dedupe_links(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each link once, appended to a clean table as the feed streams in."""
    out = storage.new_run_dir(spark, "stream-dedupe", work_dir)
    return dedupe_link_stream(spark, f"{tables_dir.rstrip('/')}/links.parquet", out)


def stream_components_links(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final component labels after the whole feed has streamed in."""
    out = storage.new_run_dir(spark, "stream-components", work_dir)
    label_link_stream(spark, f"{tables_dir.rstrip('/')}/links.parquet", out)
    return latest_labels(spark, f"{out}/state") or _empty_labels(spark)


def stream_component_sizes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Vertices per component, kept current batch by batch; the final counts."""
    out = storage.new_run_dir(spark, "stream-sizes", work_dir)
    label_link_stream(spark, f"{tables_dir.rstrip('/')}/links.parquet", out, keep_sizes=True)
    sizes = latest_sizes(spark, f"{out}/state")
    return sizes if sizes is not None else spark.createDataFrame([], "component string, n_vertices bigint")


def stream_components_watermark(
    spark: SparkSession, tables_dir: str, delay: str = WATERMARK_DELAY, work_dir: str | None = None
) -> DataFrame:
    """Streaming components that drop links observed later than the watermark delay.

    The watermark moves on only between batches, so the feed is delivered month
    by month of loading: a link is dropped if it was observed more than
    ``delay`` before the newest link of the months before.
    """
    out = storage.new_run_dir(spark, "stream-watermark", work_dir)
    feed = table(spark, tables_dir, "links")
    months = feed.select(F.date_trunc("month", "loaded_at").alias("month")).distinct().orderBy("month").collect()
    starts = [row["month"] for row in months]
    for start, end in zip(starts, [*starts[1:], None], strict=True):
        delivered = feed.where(F.col("loaded_at") >= F.lit(start))
        if end:
            delivered = delivered.where(F.col("loaded_at") < F.lit(end))
        delivered.write.mode("append").parquet(f"{out}/feed")
        label_link_stream(spark, f"{out}/feed", out, watermark=delay)
    return latest_labels(spark, f"{out}/state") or _empty_labels(spark)


# DuckDB statements of the same results, used by the tests: a stream consumed to
# its end equals the batch job over the whole feed.

STREAM_DEDUPE_LINKS_SQL = DEDUPE_LINKS_SQL
STREAM_COMPONENTS_LINKS_SQL = COMPONENTS_LINKS_SQL
STREAM_COMPONENT_SIZES_SQL = COMPONENT_SIZES_SQL
