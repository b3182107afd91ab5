"""Streaming jobs give the batch result whatever the batching, and survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from linkgroups.jobs import link_feed
from linkgroups.jobs.link_stream import dedupe_link_stream, label_link_stream
from linkgroups.plans.stats import utc_date
from linkgroups.streaming.components import latest_labels, latest_sizes


@pytest.fixture(scope="module")
def daily_files(spark, data_root, tmp_path_factory):
    """The sf0.001 link feed split into one Parquet folder per load week, in load order."""
    folder = str(tmp_path_factory.mktemp("feed"))
    links = spark.read.parquet(os.path.join(data_root, "sf0.001", "links.parquet"))
    weeks = [r[0] for r in links.select(F.weekofyear(utc_date("loaded_at"))).distinct().orderBy(1).collect()]
    for i, w in enumerate(weeks):
        part = links.where(F.weekofyear(utc_date("loaded_at")) == w).coalesce(1)
        part.write.parquet(os.path.join(folder, f"tmp-{i:03d}"))
        (src,) = [f for f in os.listdir(os.path.join(folder, f"tmp-{i:03d}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"tmp-{i:03d}", src), os.path.join(folder, f"week-{i:03d}.parquet"))
    return folder, os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_stream_labels_equal_batch_labels(spark, daily_files, scratch):
    folder, tables = daily_files
    label_link_stream(spark, folder, scratch, keep_sizes=True, max_files_per_trigger=3)
    want = link_feed.components_links(spark, tables)
    assert _rows(latest_labels(spark, f"{scratch}/state")) == _rows(want)
    sizes = want.groupBy("component").agg(F.count("*").cast("long").alias("n_vertices"))
    assert _rows(latest_sizes(spark, f"{scratch}/state")) == _rows(sizes)


def test_stream_dedupe_equals_batch_dedupe(spark, daily_files, scratch):
    folder, tables = daily_files
    got = dedupe_link_stream(spark, folder, scratch, max_files_per_trigger=2)
    assert got.count() == got.select("link_id").distinct().count()
    assert _rows(got) == _rows(link_feed.dedupe_links(spark, tables))


def test_restart_resumes_without_loss_or_repeats(spark, daily_files, scratch):
    folder, tables = daily_files
    names = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    half = len(names) // 2
    for name in names[:half]:
        os.link(os.path.join(folder, name), os.path.join(feed, name))
    out = os.path.join(scratch, "out")
    label_link_stream(spark, feed, out, max_files_per_trigger=2)
    dedupe_link_stream(spark, feed, os.path.join(scratch, "dedupe"), max_files_per_trigger=2)
    for name in names[half:]:
        os.link(os.path.join(folder, name), os.path.join(feed, name))
    label_link_stream(spark, feed, out, max_files_per_trigger=2)
    clean = dedupe_link_stream(spark, feed, os.path.join(scratch, "dedupe"), max_files_per_trigger=2)
    assert _rows(latest_labels(spark, f"{out}/state")) == _rows(link_feed.components_links(spark, tables))
    assert _rows(clean) == _rows(link_feed.dedupe_links(spark, tables))
