"""The one-hop merge rule, round by round, on the two worked examples."""

import pytest

from linkgroups.operators.incidence import initial_labels, vertices

CHAIN = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "f")]
CHAIN_ROUNDS = [
    "abcdef",
    "aabcde",
    "aaabcd",
    "aaaabc",
    "aaaaab",
    "aaaaaa",
    "aaaaaa",
]
CROSS = [("a", "b"), ("b", "c"), ("d", "b")]
CROSS_ROUNDS = ["abcd", "aabb", "aaaa", "aaaa"]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _by_node(df):
    return {r["node"]: r["component"] for r in df.collect()}


def test_seed_labels(spark):
    edges = spark.createDataFrame([(1, 2), (2, None), (3, 3)], "src long, dst long")
    assert sorted(tuple(r) for r in initial_labels(vertices(edges)).collect()) == [(1, 1), (2, 2), (3, 3)]
