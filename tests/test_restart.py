"""A stopped components run resumes from its last completed round."""

import os

import pytest
from pyspark.sql import functions as F

from linkgroups import RoundLimitExceeded, connected_components
from linkgroups.plans.components import components_with_rounds
from linkgroups.sources import storage


def test_restart_continues_from_the_last_round(spark, scratch):
    path = spark.range(0, 300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    run_dir = os.path.join(scratch, "run")
    with pytest.raises(RoundLimitExceeded):
        connected_components(path, run_dir=run_dir, max_rounds=2)
    assert not os.path.exists(os.path.join(run_dir, "labels"))
    assert os.path.exists(os.path.join(run_dir, "edges", "round=2", "_SUCCESS"))
    labels, rounds = components_with_rounds(path, run_dir=run_dir)
    assert rounds > 2
    assert labels.count() == 301 and labels.where("component <> 0").count() == 0
    again, more = components_with_rounds(path, run_dir=run_dir)
    assert more == 0 and again.count() == 301


def test_restart_after_each_round_gives_the_same_labels(spark, scratch):
    edges = spark.createDataFrame(
        [(f"v{i:03d}", f"v{(i * 7 + 3) % 120:03d}") for i in range(120)] + [("z", None)], "src string, dst string"
    )
    want = sorted(map(tuple, connected_components(edges).collect()))
    run_dir = os.path.join(scratch, "stepwise")
    stops = 0
    while True:
        try:
            got = connected_components(edges, run_dir=run_dir, max_rounds=stops + 1)
            break
        except RoundLimitExceeded:
            stops += 1
    assert sorted(map(tuple, got.collect())) == want


def test_work_folder_without_a_setting(spark, monkeypatch):
    """A session in one process that names no checkpoint folder gets one folder of its own, and keeps it."""

    class Unset:
        sparkContext = spark.sparkContext

        class conf:
            get = staticmethod(lambda key, default=None: default)

    monkeypatch.setattr(storage, "_local_root", None)
    root = storage.work_root(Unset)
    assert os.path.isdir(root)
    assert storage.work_root(Unset) == root
