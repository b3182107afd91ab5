"""Work off a backlog of edge files, newest first, and go on after a stop.

Recent files matter most, so they are folded into the graph first. Some files at
a time go into a stored log of the graph's growth. A run that was stopped, or that had
time for some files only, is continued by the next one with the newest file left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgroups.functions import empty_to_null, has_edge_id, line_fields
from linkgroups.jobs.edge_directory import edge_lines
from linkgroups.jobs.tables import table
from linkgroups.plans.growth_log import GrowthLog
from linkgroups.sources import storage
from linkgroups.sources.label_text import write_labels

# Files folded in together at first. Each fold also reads the labels stored so far, so later
# ones take as many files as are finished. A stop loses at most the work on one fold.
FILES_AT_ONCE = 64


def _plan_files(spark: SparkSession, files: DataFrame, log_dir: str, n_done: int) -> DataFrame:
    """``(position, file)``: finished files as they were taken, then the rest, newest first.

    Each run stores its plan, because files can arrive between two runs.
    """
    names = [n for n in storage.list_subdirs(spark, f"{log_dir}/plan") if storage.is_complete(spark, f"{log_dir}/plan/{n}")]
    number = max((int(n.removeprefix("run=")) for n in names), default=-1)
    done = None
    if number >= 0:
        done = spark.read.parquet(f"{log_dir}/plan/run={number}").where(F.col("position") <= n_done)
        files = files.join(done, "file", "left_anti")
    # One row for each file.
    order = Window.orderBy(F.desc_nulls_last("modified_at"), "file")
    plan = files.select((F.row_number().over(order) + n_done).cast("long").alias("position"), "file")
    plan = plan.unionByName(done) if done else plan
    target = f"{log_dir}/plan/run={number + 1}"
    plan.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def edge_dir_catch_up(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    log_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Fold the edge files into the graph, newest first, and report what each added.

    Returns ``position``, ``file``, ``n_new_vertices``, ``n_merged`` (components that the file
    joined to others) and ``n_components`` after it, for all files finished so far. Files
    without a known time come last, by name. Lines are read as by
    :func:`~linkgroups.sources.edge_text.parse_edge_lines` with ``extra_fields="ignore"``.

    A run with the ``log_dir`` of an earlier one continues it. ``max_files`` ends a run early.
    Once no file is left, every vertex's label is written to ``labels/files=<n>`` there.
    """
    log_dir = (log_dir or storage.new_run_dir(spark, "edge-backlog", work_dir)).rstrip("/")
    log = GrowthLog(spark, f"{log_dir}/growth", work_dir)
    report = log.report()
    n_done = report.agg(F.max("day")).first()[0] if report else 0

    lines = edge_lines(spark, tables_dir)
    known = table(spark, tables_dir, "edge_files").select("file", "modified_at")
    files = known.unionByName(lines.select("file", F.lit(None).cast("timestamp").alias("modified_at")))
    plan = _plan_files(spark, files.groupBy("file").agg(F.max("modified_at").alias("modified_at")), log_dir, n_done)
    n_files = plan.count()

    fields = line_fields("line")
    ends = F.struct(empty_to_null(F.get(fields, 0)).alias("src"), empty_to_null(F.get(fields, 1)).alias("dst"))
    rows = lines.where(has_edge_id("line")).select("file", F.inline(F.array(ends)))
    last = n_files if max_files is None else min(n_files, n_done + max_files)
    while n_done < last:
        upto = min(last, n_done + max(FILES_AT_ONCE, n_done))
        here = plan.where((F.col("position") > n_done) & (F.col("position") <= upto)).withColumnRenamed("position", "day")
        # A row without ids for each file, so that empty files are reported too.
        missing = F.lit(None).cast("string")
        batch = rows.join(here, "file").select("day", "src", "dst").unionByName(here.select("day", missing.alias("src"), missing.alias("dst")))
        log.fold(batch, n_done + 1)
        n_done = upto

    target = f"{log_dir}/labels/files={n_files}"
    if n_files and n_done == n_files and not storage.path_exists(spark, target):
        write_labels(log.labels(), target)
    report = log.report()
    if report is None:
        return spark.createDataFrame([], "position long, file string, n_new_vertices long, n_merged long, n_components long")
    done = report.withColumnRenamed("day", "position").join(plan, "position")
    return done.select("position", "file", "n_new_vertices", "n_merged", "n_components")
