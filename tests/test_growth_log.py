"""The stored growth log, label periods and churn against a replay of the days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from helpers import union_find_labels
from test_daily_history import ROWS, D, replay
from linkgroups.plans.label_history import label_churn, label_periods, labels_on
from linkgroups.plans.timeline import DayTimeline

SCHEMA = "day date, src string, dst string"


def _versions(rows):
    """Day -> labels after that day."""
    out, edges = {}, []
    for day in sorted({r[0] for r in rows}):
        edges += [(src, dst) for d, src, dst in rows if d == day]
        labels = union_find_labels(edges)
        edges = [(label, v) for v, label in labels.items()]
        out[day] = labels
    return out


def _sorted(df):
    return [tuple(r) for r in df.orderBy("day").collect()]


def test_periods_and_churn(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    timeline, versions = DayTimeline(df), _versions(ROWS)
    history = label_periods(timeline)
    days = [D[0] + dt.timedelta(i) for i in range(12)]
    nodes = sorted(versions[max(versions)])
    wanted = spark.createDataFrame([(v, day) for v in nodes for day in days], "node string, day date")
    for r in labels_on(history, wanted).collect():
        version = max((d for d in versions if d <= r["day"]))
        assert r["component"] == versions[version].get(r["node"]), r
    assert history.groupBy("node").agg(F.count(F.when(F.col("valid_to").isNull(), 1)).alias("n")).where("n <> 1").isEmpty()

    merged = {row[0]: row[3] for row in replay(ROWS)[0]}
    ordered = sorted(versions)
    expected = [
        (b, a, len(versions[a]), sum(versions[b][v] != c for v, c in versions[a].items()), merged[b]) for a, b in zip(ordered, ordered[1:])
    ]
    assert _sorted(label_churn(timeline, df)) == expected
