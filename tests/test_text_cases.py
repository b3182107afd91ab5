"""Parsing and labelling rules on small edge files."""

import os

import pytest
from helpers import groups
from pyspark.sql import functions as F

from linkgroups import RoundLimitExceeded, connected_components
from linkgroups.sources.label_text import OutputExists, UnwritableLabel, read_labels, write_labels

CASES = [
    ("two components", "a\tb\ny\tx", {"a": ["a", "b"], "x": ["x", "y"]}),
    ("cycle", "a\tb\nb\tc\nc\ta", {"a": ["a", "b", "c"]}),
    ("empty file", "", {}),
    ("string order", "9\t10\na\tB", {"10": ["10", "9"], "B": ["B", "a"]}),
    ("direction", "a\tc\nb\tc", {"a": ["a", "b", "c"]}),
    ("duplicates", "a\tb\na\tb\nb\ta", {"a": ["a", "b"]}),
    ("self-loop", "a\ta", {"a": ["a"]}),
    ("lone vertex", "z\na\tb", {"a": ["a", "b"], "z": ["z"]}),
    ("space and quote", 'a b\n"q\t r', {"a b": ["a b"], " r": [" r", '"q']}),
    ("trailing tabs and CRLF", "a\tb\t\r\n\t\r\n", {"a": ["a", "b"]}),
    ("empty fields", "\n\tb", {"b": ["b"]}),
    ("commas", "a,b\tc\na\tb,c", {"a": ["a", "b,c"], "a,b": ["a,b", "c"]}),
    ("non-BMP id", "～\t\U0001f600", {"～": ["\U0001f600", "～"]}),
]


def _write_files(folder, contents):
    os.makedirs(folder, exist_ok=True)
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_write_and_read_back_labels(spark, scratch):
    labels = spark.createDataFrame([("a", "a"), ("a", "b b"), ("x", "y")], "component string, node string")
    target = os.path.join(scratch, "labels")
    write_labels(labels, target)
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["a\ta", "a\tb b", "x\ty"]
    assert groups(read_labels(spark, target)) == {"a": ["a", "b b"], "x": ["y"]}


def test_existing_output_fails(spark, scratch):
    labels = spark.createDataFrame([("a", "a")], "component string, node string")
    target = os.path.join(scratch, "labels")
    write_labels(labels, target)
    with pytest.raises(OutputExists):
        write_labels(labels, target)


def test_uri_paths_are_passed_through(spark, scratch):
    labels = spark.createDataFrame([("a", "a"), ("a", "b")], "component string, node string")
    uri = "file://" + os.path.join(scratch, "uri-labels")
    write_labels(labels, uri)
    assert os.path.isdir(os.path.join(scratch, "uri-labels"))
    assert groups(read_labels(spark, uri)) == {"a": ["a", "b"]}


@pytest.mark.parametrize("bad", ["a\tb", "a\nb", "a\rb", None])
def test_unwritable_ids_are_rejected(spark, scratch, bad):
    labels = spark.createDataFrame([("a", bad)], "component string, node string")
    target = os.path.join(scratch, "labels")
    with pytest.raises(UnwritableLabel):
        write_labels(labels, target)
    assert not os.path.exists(target)


def test_sorted_sink_keeps_each_label_in_one_ordered_file(spark, scratch):
    rows = [(f"c{i % 37:03d}", f"n{i}") for i in range(500)]
    labels = spark.createDataFrame(rows, "component string, node string").repartition(7)
    target = os.path.join(scratch, "sorted")
    write_labels(labels, target, sort=True)
    seen = {}
    for name in sorted(os.listdir(target)):
        if not name.startswith("part-"):
            continue
        with open(os.path.join(target, name), encoding="utf-8") as fh:
            comps = [line.split("\t")[0] for line in fh.read().splitlines()]
        assert comps == sorted(comps)
        for c in set(comps):
            assert c not in seen, "a label spans two files"
            seen[c] = name
    assert len(seen) == 37


def test_round_limit_raises(spark):
    path = spark.range(0, 1023).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    with pytest.raises(RoundLimitExceeded):
        connected_components(path, max_rounds=1).collect()


def test_mixed_id_types_rejected(spark):
    df = spark.createDataFrame([("a", 1)], "src string, dst long")
    with pytest.raises(TypeError):
        connected_components(df)
