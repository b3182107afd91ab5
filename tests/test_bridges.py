"""Bridges against the plain definition: take each link away and count what is still connected."""

import random
from collections import defaultdict

from linkgroups.plans import bridges as bridge_plan
from linkgroups.plans.bridges import bridges


def plain_bridges(rows):
    near = defaultdict(set)
    for a, b in rows:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)

    def reach(start, without=()):
        seen, todo = {start}, [start]
        while todo:
            v = todo.pop()
            for w in near[v] - seen:
                if {v, w} != set(without):
                    seen.add(w)
                    todo.append(w)
        return seen

    out = set()
    for a in list(near):
        for b in near[a]:
            if b < a:
                side = reach(a, (a, b))
                if b not in side:
                    whole = reach(a)
                    out.add((a, b, min(whole), min(len(side), len(whole) - len(side))))
    return out


def _check(spark, rows):
    got = [tuple(r) for r in bridges(spark.createDataFrame(rows, "src string, dst string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_bridges(rows)


def test_trees_cycles_and_a_hub(spark, monkeypatch):
    monkeypatch.setattr(bridge_plan, "RUN_BITS", 3)  # a hub's links then lie in many runs
    name = "v{:03d}".format
    rows = [(name(i), name(i + 1)) for i in range(40)] + [(name(10), name(25)), (name(30), name(33))]
    rows += [("hub", f"leaf{i}") for i in range(60)] + [("leaf1", "leaf2"), ("leaf2", "leaf3"), ("leaf50", name(5))]
    rows += [("x", "y"), ("y", "x"), ("x", "y"), ("z", "z"), ("z", None), (None, None)]
    rng = random.Random(4)
    rows += [(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(110)]
    _check(spark, rows)


def test_no_links(spark):
    _check(spark, [("a", None), ("b", "b")])
