"""Clusters of vectors against a plain version in Python's integers."""

import math
from hashlib import sha256

import numpy as np

from linkgroups.llm.centroid_clusters import cluster_embeddings, cluster_vectors, encode

SCHEMA = "vec_id long, embedding array<double>, cluster string, id string"


def _plain(rows, dims, clusters, rounds, seed=3):
    kept = [
        (i, tuple(math.floor(1024 * x) for x in v))
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = lambda r: (r[0] is None, sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=order)[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)].append(v)
        centroids = [tuple(sum(x) // len(g) for x in zip(*g)) if g else c for g, c in zip(groups, centroids)]
    found = [(i, nearest(v), distance(v, centroids[nearest(v)])) for i, v in kept]
    total = sum(d for _, _, d in found)
    digest = lambda c: sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted(
        ((i, c, d, sum(e for _, b, e in found if b == c), total, digest(c)) for i, c, d in found), key=str
    )


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) + 3 * (i % 4)).tolist()) for i in range(200)]
    rows += [(7, rows[7][1])] * 3 + [(None, rows[9][1]), (None, [1.0] * 6)]
    rows += [(300 + i, rows[11][1]) for i in range(150)]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5), (904, [math.nan] * 6), (905, [math.inf] * 6)]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + odd], SCHEMA).repartition(3)
    got = cluster_vectors(table, dimensions=6, clusters=5, rounds=4)
    assert sorted(map(tuple, got.collect()), key=str) == _plain(rows + odd, 6, 5, 4)


def test_few_none_and_very_large_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], "", ""), (2, [-0.5, 1.0], "", "")], SCHEMA)
    assert {r["distance"] for r in cluster_vectors(few, dimensions=2).collect()} == {0}
    assert cluster_vectors(few.limit(0), dimensions=2).collect() == []
    large = [(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 0.0])]
    got = cluster_vectors(spark.createDataFrame([(i, v, "", "") for i, v in large], SCHEMA), dimensions=2, clusters=1, rounds=1)
    assert {r["distance"] for r in got.where("vec_id < 3").collect()} == {None}
    assert {r["inertia"] for r in got.collect()} == {None}


def test_blocks_grow_where_subvectors_repeat():
    copies = np.tile(np.arange(8.0), (100, 1))
    assert [b["width"] for b in encode(copies)] == [8]
    apart = np.arange(800.0).reshape(100, 8)
    assert [b["width"] for b in encode(apart)] == [1] * 8


def test_given_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding").collect()
    got = cluster_embeddings(spark, f"{data_root}/odd").collect()
    assert sorted(map(tuple, got), key=str) == _plain([tuple(r) for r in rows], 64, 8, 10)
