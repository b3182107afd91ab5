"""Catching up with edge files, against a replay one file after the other."""

import os

import pytest
from helpers import union_find_labels

from linkgroups.jobs import edge_backlog
from linkgroups.sources.label_text import read_labels


def _replay(files, lines):
    newest = sorted(files, key=lambda f: (files[f] is None, -files[f].timestamp() if files[f] else 0, f.encode()))
    edges, labels, out = [], {}, []
    for position, file in enumerate(newest, 1):
        for line in lines.get(file, []):
            ends = [e or None for e in line.removesuffix("\r").rstrip("\t").split("\t")[:2]]
            edges.append((ends + [None])[:2])
        after = union_find_labels(edges)
        kept = {after[v] for v in labels}
        merged = len(set(labels.values())) - len(kept)
        out.append((position, file, len(after) - len(labels), merged, len(set(after.values()))))
        labels = after
    return out, labels


@pytest.mark.parametrize("stops", [[], [1, 20]], ids=["at once", "with stops"])
def test_catch_up_equals_a_replay(spark, data_root, scratch, monkeypatch, stops):
    tables = os.path.join(data_root, "sf0.001")
    files = {r["file"]: r["modified_at"] for r in spark.read.parquet(f"{tables}/edge_files.parquet").collect()}
    lines = {}
    for r in spark.read.parquet(f"{tables}/edge_lines.parquet").collect():
        files.setdefault(r["file"], None)
        lines.setdefault(r["file"], []).append(r["line"])
    expected, labels = _replay(files, lines)
    for i, n in enumerate(stops):
        part = edge_backlog.edge_dir_catch_up(spark, tables, log_dir=scratch, max_files=n)
        assert sorted(map(tuple, part.collect())) == expected[: sum(stops[: i + 1])]
        assert not os.path.exists(f"{scratch}/labels")
    got = edge_backlog.edge_dir_catch_up(spark, tables, log_dir=scratch)
    assert sorted(map(tuple, got.collect())) == expected
    written = read_labels(spark, f"{scratch}/labels/files={len(files)}").collect()
    assert {r["node"]: r["component"] for r in written} == labels


def test_folds_grow_with_what_is_finished(spark, scratch, monkeypatch):
    """Nine files, one at first, take five folds."""
    monkeypatch.setattr(edge_backlog, "FILES_AT_ONCE", 1)
    lines = [(f"f{n}", 1, f"a{n}\ta{n + 1}") for n in range(9)]
    spark.createDataFrame(lines, "file string, line_no long, line string").write.parquet(f"{scratch}/edge_lines.parquet")
    spark.createDataFrame([], "file string, modified_at timestamp").write.parquet(f"{scratch}/edge_files.parquet")
    got = edge_backlog.edge_dir_catch_up(spark, scratch, log_dir=f"{scratch}/log")
    assert [r["n_components"] for r in got.orderBy("position").collect()] == [1] * 9
    assert len(os.listdir(f"{scratch}/log/growth/report")) == 5
