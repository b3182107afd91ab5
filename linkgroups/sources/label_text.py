"""Label directories: ``component TAB node`` text files.

Saved label files may carry a trailing tag field (``component TAB node TAB 0``)
that is ignored on read. Writing produces exactly ``component TAB node`` lines:
no header, no quoting, no trimming. Ids that cannot be written safely (null, or
containing TAB, CR or LF) are rejected before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.functions import empty_to_null, line_fields
from linkgroups.sources import storage


class UnwritableLabel(ValueError):
    """A label row holds a null id or an id with TAB, CR or LF."""


class OutputExists(FileExistsError):
    """The target location already exists."""


def read_label_dir(spark: SparkSession, path: str) -> DataFrame:
    """All lines of all files under ``path`` as ``(file, line)``."""
    return spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def parse_label_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse label lines into ``labels(component, node)``.

    Blank lines and lines without both fields are dropped; a third field is
    ignored; repeated lines count once.
    """
    fields = line_fields(line)
    return (
        lines.select(
            empty_to_null(F.get(fields, 0)).alias("component"),
            empty_to_null(F.get(fields, 1)).alias("node"),
        )
        .where(F.col("component").isNotNull() & F.col("node").isNotNull())
        .distinct()
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a label directory into ``labels(component, node)``."""
    return parse_label_lines(read_label_dir(spark, path))


_UNSAFE = r"[\t\r\n]"


def check_writable(labels: DataFrame) -> None:
    """Raise :class:`UnwritableLabel` if any id is null or holds TAB, CR or LF."""
    bad = labels.where(
        F.col("component").isNull()
        | F.col("node").isNull()
        | F.col("component").cast("string").rlike(_UNSAFE)
        | F.col("node").cast("string").rlike(_UNSAFE)
    ).limit(1).collect()
    if bad:
        raise UnwritableLabel(f"cannot write label row {bad[0].asDict()!r}: null id or TAB/CR/LF in an id")


def label_line(labels: DataFrame) -> DataFrame:
    """``labels`` as one ``line`` column: ``component TAB node``."""
    return labels.select(F.concat_ws("\t", F.col("component").cast("string"), F.col("node").cast("string")).alias("line"))


def write_labels(labels: DataFrame, path: str, sort: bool = False) -> None:
    """Write ``labels(component, node)`` as headerless ``component TAB node`` files.

    Fails with :class:`OutputExists` if ``path`` exists. With ``sort=True`` the
    rows are hash-partitioned by component and sorted within each file, so every
    file is ordered by component and no component spans two files (a component
    is never split across tasks, which is the price of that promise).
    """
    spark = labels.sparkSession
    if storage.path_exists(spark, path):
        raise OutputExists(f"output location already exists: {path}")
    check_writable(labels)
    rows = labels.select("component", "node")
    if sort:
        rows = rows.repartition("component").sortWithinPartitions("component", "node")
        out = rows.select(F.concat_ws("\t", F.col("component").cast("string"), F.col("node").cast("string")).alias("line"))
    else:
        out = label_line(rows)
    out.write.mode("errorifexists").text(path)
