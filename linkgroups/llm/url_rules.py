"""Allow and block rules for URLs, matched by a sorted sweep over prefix intervals.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. Written with the host's labels
reversed, a rule is a string prefix, so it covers an interval of sorted keys and
two intervals are either nested or apart. A URL is looked up once for each parent
domain of its host, and its innermost interval is the longest rule there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table

# (verdict, host, start of the path)
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Sorts after every character that can follow a prefix.
LAST = "\U0010ffff"

# Ends the host in a key. Neither a host nor a path can hold it.
HOST_END = "#"

# URLs looked up in one sorted run, for each rule that run has to hold.
URLS_PER_RULE = 16


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www``."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rules_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``(verdict, host, path)`` rules as a DataFrame."""
    values = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    if not values:
        return spark.createDataFrame([], "verdict string, host string, path string")
    return spark.range(1).select(F.inline(F.array(*values)))


def innermost_by_key(rules: DataFrame) -> DataFrame:
    """The sorted boundaries of all rules, each with the innermost rule in force from there on.

    Opening a rule pushes it on the stack of active rules and closing it pops it.
    The top of the stack after a boundary is the latest rule opened at the depth
    that the boundary leaves, which two running window functions find.
    """
    key = F.concat(reversed_host(F.lower("host")), F.lit(HOST_END), "path")
    top = F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict")
    # Of rules with the same host and path, one that blocks wins.
    one = rules.where("host is not null and path is not null").select(key.alias("low"), top.alias("top"))
    one = one.groupBy("low").agg(F.max("top").alias("top"))
    bounds = one.select(
        F.inline(
            F.array(
                F.struct(F.col("low").alias("key"), F.lit(1).alias("step"), F.length("low").alias("size"), "top"),
                F.struct(
                    F.concat("low", F.lit(LAST)).alias("key"), F.lit(-1).alias("step"), (-F.length("low")).alias("size"), "top"
                ),
            )
        )
    )
    # At equal keys outer rules open first and inner rules close first.
    order = ["key", "step", "size"]
    depth = F.sum("step").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    stack = Window.partitionBy("depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    opened = F.last(F.when(F.col("step") == 1, F.col("top")), ignorenulls=True).over(stack)
    swept = bounds.withColumn("depth", depth).withColumn("active", opened)
    return swept.select("key", F.when(F.col("depth") > 0, F.col("active")).alias("active"))


def judge_urls(
    urls: DataFrame, rules: DataFrame, *, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    A null URL, or one without ``://``, has an empty host and path; no rule fits
    it and it gets the ``default`` verdict. Repeated rows are judged one by one
    and rows with a null id are kept. Other columns are ignored.

    URLs are dealt out at random into sorted runs, and every run holds all rule
    boundaries. A popular host is thereby spread over all runs, and the rules add
    a fixed share to the rows sorted, however many there are.
    """
    pages = urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    # Rows that are equal in all columns stay apart by their row number.
    row = F.monotonically_increasing_id().alias("row")
    pages = pages.select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), row)
    n_rules, n_labels = rules.agg(F.count("*"), F.max(F.size(F.split("host", r"\.")))).first()
    n_rules = max(1, n_rules)
    runs = max(1, pages.count() // (URLS_PER_RULE * n_rules))

    bounds = innermost_by_key(rules).withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    bounds = bounds.select(
        F.col("run").cast("long"), "key", F.lit(0).alias("is_url"), F.struct("active").alias("at"), F.lit(None).alias("page")
    )

    labels = F.split(reversed_host(F.col("host")), r"\.")
    # No rule fits a parent domain with more labels than any rule's host has.
    depth = F.least(F.size(labels), F.lit(max(1, n_labels or 1)))
    parents = F.transform(F.sequence(F.lit(1), depth), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    run = F.pmod(F.xxhash64("id", "row"), F.lit(runs))
    page = F.struct("id", "host", "path", "row")
    lookups = pages.select(run.alias("run"), page.alias("page"), F.explode(parents).alias("parent"))
    lookups = lookups.select(
        "run", F.concat("parent", F.lit(HOST_END), "page.path").alias("key"), F.lit(1).alias("is_url"), F.lit(None).alias("at"), "page"
    )

    sweep = Window.partitionBy("run").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    found = bounds.unionByName(lookups).withColumn("at", F.last("at", ignorenulls=True).over(sweep)).where("is_url = 1")
    best = found.groupBy("run", "page").agg(F.max("at.active").alias("best"))
    return best.select(
        F.col("page.id").alias(id_col),
        "page.host",
        "page.path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every URL of ``pages`` by the default rules."""
    return judge_urls(table(spark, tables_dir, "pages"), rules_table(spark, DEFAULT_RULES))
