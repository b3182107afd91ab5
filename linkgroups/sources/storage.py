"""Working storage: where iterative jobs keep their rounds.

Iterative jobs cut lineage by writing each round to Parquet and reading it back.
The location is the session's ``spark.checkpoint.dir`` (a folder every executor
can reach) unless the caller passes ``work_dir``. File-system access goes
through Hadoop's ``FileSystem`` so that any URI Spark can write (``hdfs://``,
``s3a://``, ``file://``) works unchanged.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


# Made on first use by sessions that run in one process and configure no folder.
_local_root: str | None = None


class WorkDirUnavailable(RuntimeError):
    """Raised when no shared working folder is configured."""


def work_root(spark: SparkSession, work_dir: str | None = None) -> str:
    """The folder under which a job creates its own working subfolder."""
    global _local_root
    if work_dir:
        return work_dir.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # All tasks run in this process, so a folder of this machine is shared by them.
        configured = _local_root = _local_root or tempfile.mkdtemp(prefix="linkgroups-")
    if configured:
        return configured.rstrip("/")
    raise WorkDirUnavailable(
        "set spark.checkpoint.dir to a folder shared by all executors, or pass work_dir"
    )


def new_run_dir(spark: SparkSession, name: str, work_dir: str | None = None) -> str:
    """A fresh, unique subfolder for one run of a job."""
    return f"{work_root(spark, work_dir)}/linkgroups/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run.

    Never call it with a path that came from an argument, a setting or the data.
    """
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
