"""Shortest chains against a breadth-first search from every pair's left end."""

import os
from collections import defaultdict, deque

import pytest
from linkgroups.plans.chains import shortest_chains


def _distances(links, start):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    seen, todo = {start: 0}, deque([start])
    while todo:
        v = todo.popleft()
        for w in near[v]:
            if w not in seen:
                seen[w] = seen[v] + 1
                todo.append(w)
    return seen


def test_chains_on_a_small_graph(spark):
    links = [(i, i + 1) for i in range(12)] + [(0, 9), (20, 21), (3, 3), (5, 6), (6, 5)] + [(30, i) for i in range(40, 60)]
    wanted = [(0, 12), (12, 0), (2, 7), (20, 21), (20, 5), (4, 4), (41, 59), (None, 1), (2, 7)]
    got = shortest_chains(
        spark.createDataFrame([*links, (7, None)], "src long, dst long"), spark.createDataFrame(wanted, "left long, right long")
    )
    chains = {(r["left"], r["right"]): r["chain"] for r in got.collect()}
    assert set(chains) == {(0, 12), (12, 0), (2, 7), (20, 21), (41, 59)}
    linked = {frozenset(link) for link in links}
    for (a, b), chain in chains.items():
        assert (chain[0], chain[-1]) == (a, b)
        assert len(chain) - 1 == _distances(links, a)[b]
        assert all(frozenset(step) in linked for step in zip(chain, chain[1:]))
