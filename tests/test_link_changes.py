"""Joining links, the log of merge rounds, late links and approximate reports."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkgroups.jobs import edge_directory, link_changes, link_feed, link_stream


def _replay(rows):
    """Ids of the links that join two groups, found one link at a time."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    joined = set()
    for r in sorted(rows, key=lambda r: (r["loaded_at"], r["link_id"])):
        if r["src"] is not None and r["dst"] is not None and root(r["src"]) != root(r["dst"]):
            parent[root(r["src"])] = root(r["dst"])
            joined.add(r["link_id"])
    return joined


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_joining_links_equal_a_replay(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = link_changes.joining_links(spark, tables).collect()
    assert Counter(r["link_id"] for r in got) == Counter(_replay(link_feed.links(spark, tables).collect()))
    sizes = {r["component"]: r["n_vertices"] for r in link_feed.component_sizes_links(spark, tables).collect()}
    assert Counter(r["component"] for r in got) == Counter({c: n - 1 for c, n in sizes.items() if n > 1})


def test_watermark_drops_only_late_links(spark, scratch):
    # Made-up links: the third arrives in February but was seen in early January.
    day = lambda month, d: dt.datetime(2026, month, d, tzinfo=dt.timezone.utc)
    rows = [
        (1, "a", "b", "web", day(1, 5), day(1, 6)),
        (2, "c", "d", "web", day(1, 30), day(1, 30)),
        (3, "b", "c", "web", day(1, 6), day(2, 3)),
        (4, "d", "e", "web", day(1, 28), day(2, 3)),
    ]
    schema = "link_id long, src string, dst string, source string, observed_at timestamp, loaded_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/links.parquet")
    labels = {r["node"]: r["component"] for r in link_stream.stream_components_watermark(spark, scratch).collect()}
    assert labels == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c"}


def test_estimates_are_close(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = edge_directory.distinct_vertices(spark, tables).count()
    assert abs(edge_directory.approx_distinct_vertices(spark, tables).first()[0] - exact) <= 0.05 * exact
    ends = link_feed.canonical_links(spark, tables).select(F.explode(F.array("big", "small")).alias("node"))
    degrees = sorted(r["count"] for r in ends.groupBy("node").count().collect())
    for r in link_feed.approx_degree_quantiles(spark, tables).where("q > 0.5").collect():
        assert degrees[int((r["q"] - 0.01) * len(degrees))] <= r["degree"] <= degrees[min(int((r["q"] + 0.01) * len(degrees)), len(degrees) - 1)]
