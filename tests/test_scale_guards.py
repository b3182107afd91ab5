"""Round counts, plan shapes and skew behaviour that must hold at scale."""

import pytest
from pyspark.sql import functions as F

from linkgroups.plans import components
from linkgroups.plans.components import RoundLimitExceeded, components_with_rounds, contraction_round, large_star, small_star


def test_long_path_needs_few_rounds(spark):
    path = spark.range(0, 1023).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels, rounds = components_with_rounds(path)
    assert rounds <= 20
    assert labels.count() == 1024
    assert labels.where("component <> 0").count() == 0


def test_descending_path_with_string_ids(spark):
    path = spark.range(0, 500).select(
        F.format_string("n%05d", 1000 - F.col("id")).alias("src"),
        F.format_string("n%05d", 999 - F.col("id")).alias("dst"),
    )
    labels, rounds = components_with_rounds(path)
    assert rounds <= 20
    assert labels.select("component").distinct().collect()[0][0] == "n00500"


def test_hub_vertex(spark):
    n = 200_000
    hub = spark.range(0, n).select(F.lit(1_000_000).cast("long").alias("src"), F.col("id").alias("dst"))
    labels, rounds = components_with_rounds(hub)
    assert labels.count() == n + 1
    assert labels.where("component <> 0").count() == 0
    assert rounds <= 4


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_plan_stays_in_the_jvm_without_products(spark):
    edges = spark.createDataFrame([(2, 1), (3, 1), (3, 2)], "hi long, lo long")
    plan = _plan(contraction_round(edges))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "HashAggregate" in plan


@pytest.mark.parametrize("star", [large_star, small_star])
def test_star_joins_split_a_hub(spark, scratch, star):
    """One vertex has most of the edges, as the lower end in the large-star join and as the higher one in the other."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        others = spark.range(200_000, 210_000).select((F.col("id") + 10_000).alias("hi"), F.col("id").alias("lo"))
        others = others.repartition(8)
        leaves = spark.range(1, 60_000)
        if star is large_star:
            hub = leaves.select(F.col("id").alias("hi"), F.lit(0).cast("long").alias("lo"))
        else:
            hub = leaves.select(F.lit(100_000).cast("long").alias("hi"), F.col("id").alias("lo"))
        hub.unionByName(others).write.parquet(f"{scratch}/edges")
        joined = star(spark.read.parquet(f"{scratch}/edges"))
        joined.collect()
        assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_finished_components_leave_the_loop(spark, scratch):
    """Pairs are done after one round, so later rounds hold only what is left of the path."""
    pairs = spark.range(10_000, 20_000).select((F.col("id") * 2).alias("src"), (F.col("id") * 2 + 1).alias("dst"))
    path = spark.range(0, 400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    with pytest.raises(RoundLimitExceeded):
        components_with_rounds(pairs.unionByName(path), run_dir=f"{scratch}/run", max_rounds=1)
    assert spark.read.parquet(f"{scratch}/run/edges/round=1").count() < 400


def test_vertices_with_the_same_hash_stay_apart(spark, monkeypatch):
    number = components._number
    # With the first seed all ids of one length get the same number.
    clash = lambda node, by, seed: number(node, by, seed) if seed else F.length(node).cast("long")
    monkeypatch.setattr(components, "_number", clash)
    edges = spark.createDataFrame([("a", "b"), ("c", "d"), ("ee", None)], "src string, dst string")
    labels = components.connected_components(edges)
    assert {r["node"]: r["component"] for r in labels.collect()} == {"a": "a", "b": "a", "c": "c", "d": "c", "ee": "ee"}
