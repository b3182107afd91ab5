"""Per-day component history equals a union-find replay of the days in order."""

import datetime as dt

import pytest
from linkgroups.plans.timeline import DayTimeline, daily_growth

D = [dt.date(2026, 3, d) for d in range(1, 10)]

# Made-up daily loads: repeats, self-loops, null endpoints, a both-null row,
# a day with nothing but that row, ids differing only in case or a space, and
# merges that lower labels of vertices not touched that day.
ROWS = [
    (D[0], "m", "n"), (D[0], "m", "n"), (D[0], "x", None), (D[0], "q", "q"),
    (D[1], "n", "p"), (D[1], None, "k"), (D[1], "Z", "z"),
    (D[2], None, None),
    (D[3], "k", "x"), (D[3], "b", "c"), (D[3], "c", "d"),
    (D[4], "p", "c"), (D[4], "z ", "z"), (D[4], "a", None),
    (D[5], "d", "x"), (D[5], "e", "f"),
    (D[6], "f", "a"), (D[6], "m", "n"),
    (D[7], "e", "b"), (D[7], "q", "y"),
    (D[8], "y", "Z"), (D[8], "g", "h"),
]


def replay(rows):
    """Day by day union-find: growth rows and the final labels table."""
    parent, first, changed = {}, {}, {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    growth = []
    for day in sorted({r[0] for r in rows}):
        todays = [r for r in rows if r[0] == day]
        before = {v: find(v) for v in parent}
        new = 0
        for _, s, d in todays:
            for v in (s, d):
                if v is not None and v not in parent:
                    parent[v], first[v], changed[v] = v, day, day
                    new += 1
        for _, s, d in todays:
            if s is not None and d is not None:
                a, b = find(s), find(d)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        for v, label in before.items():
            if find(v) != label:
                changed[v] = day
        old_after = {find(v) for v in before}
        growth.append((day, len(todays), new, len(set(before.values())) - len(old_after), len({find(v) for v in parent})))
    table = sorted((v, find(v), first[v], changed[v]) for v in parent)
    return growth, table


@pytest.fixture()
def rows_df(spark):
    return spark.createDataFrame(ROWS, "day date, src string, dst string")


def test_growth_matches_replay(spark, rows_df):
    expected, _ = replay(ROWS)
    got = daily_growth(DayTimeline(rows_df), rows_df).orderBy("day").collect()
    assert [tuple(r) for r in got] == expected


def test_labels_before_each_day(spark, rows_df):
    timeline = DayTimeline(rows_df)
    got = {(r["day"], r["node"]): r["label"] for r in timeline.before.join(timeline.days, "i").collect()}
    for day in sorted({r[0] for r in ROWS}):
        earlier = [(s, d) for x, s, d in ROWS if x < day]
        _, table = replay([(x, s, d) for x, s, d in ROWS if x < day])
        labels = {v: c for v, c, _, _ in table}
        for _, s, d in (r for r in ROWS if r[0] == day):
            for v in (s, d):
                if v is not None:
                    assert got[(day, v)] == labels.get(v, v), (day, v, earlier)


@pytest.mark.parametrize("n_days", [1, 2, 5])
def test_any_number_of_days(spark, n_days):
    rows = [r for r in ROWS if r[0] in D[:n_days]]
    df = spark.createDataFrame(rows, "day date, src string, dst string")
    expected, _ = replay(rows)
    got = daily_growth(DayTimeline(df), df).orderBy("day").collect()
    assert [tuple(r) for r in got] == expected


def test_repeated_links_are_not_carried_along(spark):
    rows = [(day, f"v{n}", f"w{n}") for day in D[:4] for n in range(20)]
    timeline = DayTimeline(spark.createDataFrame(rows, "day date, src string, dst string"))
    assert spark.read.parquet(f"{timeline.dir}/level=2").count() == 20
    assert timeline.moves.where("i > 0").isEmpty()
