"""Small helpers shared by the tests."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import types as T

LINES = T.StructType([T.StructField("file", T.StringType()), T.StructField("line", T.StringType())])


def lines_df(spark, text: str, file: str = "edges/part-0"):
    """A lines table from file content, split on LF as the text reader does."""
    rows = [(file, line) for line in text.split("\n")] if text else []
    return spark.createDataFrame(rows, LINES)


def groups(labels) -> dict:
    """``{label: sorted members}`` from a labels DataFrame."""
    out = defaultdict(list)
    for r in labels.collect():
        out[r["component"]].append(r["node"])
    return {k: sorted(v) for k, v in out.items()}


def union_find_labels(edges) -> dict:
    """Reference labelling by union-find: vertex -> smallest vertex of its component."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        for v in (a, b):
            if v is not None and v not in parent:
                parent[v] = v
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                lo, hi = (ra, rb) if ra < rb else (rb, ra)
                parent[hi] = lo
    return {v: find(v) for v in parent}
