"""URL rules, licence lookup, benchmark leaks and version fingerprints on small made-up rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkgroups.llm import decontaminate, fingerprints, license_scan, url_rules
from linkgroups.llm.license_texts import LONG_TEXTS, TEXTS


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randint(2, 9))) for _ in range(n))


def judge_plainly(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_url_rules_equal_a_plain_search(spark):
    hosts = ["com", "example.com", "www.Example.com", "a.www.example.com", "badexample.com", "x.net", "net", "org", "", "com.", "é.net"]
    paths = ["", "/", "/en/", "/en/a?b#c", "/en", "/es/1", "/fr/", "?/en/", "#x", "/fr\n/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "://", "a://b://example.com/en/"]
    rows = [(None if i == 3 else i, u, "clash") for i, u in enumerate(urls)] + [(5, urls[5], "clash")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = url_rules.DEFAULT_RULES
    found = Counter(map(tuple, url_rules.judge_urls(pages, url_rules.rules_table(spark, rules)).collect()))
    assert found == Counter((i, *judge_plainly(u, rules)) for i, u, _ in rows)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rules_table(spark, rules)).count() == 0
    assert url_rules.judge_urls(pages, url_rules.rules_table(spark, [])).where("verdict = 'allow'").count() == len(rows)


def test_rules_without_a_path_stop_at_the_host(spark):
    """Made-up hosts, one of them with very many labels."""
    rules = [("block", "spam.com", ""), ("allow", "good.spam.com", ""), ("block", "spam.com", "/x"), ("block", "a.b.c.org", "")]
    hosts = ["spam.com", "spammer.com", "www.spam.com", "good.spam.com", "x.good.spam.com", "goods.spam.com", "b.c.org", "z.a.b.c.org"]
    urls = [f"http://{h}{p}" for h in [*hosts, "x." * 5000 + "spam.com"] for p in ("", "/", "/x/y")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {tuple(r) for r in url_rules.judge_urls(pages, url_rules.rules_table(spark, rules)).collect()}
    assert found == {(i, *judge_plainly(u, rules)) for i, u in enumerate(urls)}


@pytest.mark.parametrize("line", ["Copyright Someone, 2020", "(C) Someone 2020", "Copyright (c) 2020 Someone\nAll rights reserved."])
def test_copyright_lines_do_not_hide_a_licence(spark, line):
    texts = [f"{line}\n\n{TEXTS[name]}" for name in ("MIT", "BSD-3-Clause")]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.known_digests(spark)).collect()
    assert sorted(r["text_license"] for r in found) == ["BSD-3-Clause", "MIT"]


def test_reserved_rights_are_still_a_notice(spark):
    texts = ["All rights reserved.", "a story\nCopyright 2020 Someone\nAll rights reserved.\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.known_digests(spark))
    reserved = "LicenseRef-all-rights-reserved"
    assert sorted(map(tuple, found.collect())) == [(0, reserved, [reserved]), (1, None, [reserved])]


def test_licenses(spark):
    mit = TEXTS["MIT"]
    texts = [
        "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,"),
        "some code\n# Released under the Apache License 2.0.\nmore code",
        mit.replace("free of charge", "for a fee"),
        None,
        "",
        "released under the moon",
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(1, texts[1], "")], "doc_id long, text string, license string")
    known = license_scan.known_digests(spark)
    found = {r["doc_id"]: (r["text_license"], r["line_licenses"]) for r in license_scan.find_licenses(docs, known).collect()}
    assert found.pop(0)[0] == "MIT"
    assert found == {1: (None, ["Apache-2.0"])}
    assert license_scan.find_licenses(docs.limit(0), known).count() == 0


def test_long_license_texts(spark):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"]
    texts = [(LONG_TEXTS / f"{name}.txt").read_text(encoding="utf-8") for name in names]
    texts.append(texts[0].split("   APPENDIX:")[0])
    docs = spark.createDataFrame([(i, t.upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.known_digests(spark)).collect()
    assert {r["doc_id"]: r["text_license"] for r in found} == dict(enumerate([*names, "Apache-2.0"]))


def test_benchmark_leaks(spark):
    item, other = prose(1, 40), prose(2, 30)
    changed = item.split()
    changed[20] = "different"
    docs = [
        f"{prose(3, 50)} {item.upper()}! {prose(4, 10)}",
        f"{prose(5, 9)} {' '.join(changed[:40])} {prose(6, 9)}",
        " ".join(item.split()[:20]) + " " + prose(7, 60),
        prose(8, 200),
        None,
        "",
        other,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)] + [(0, docs[0], 1), (None, prose(9, 9), 1)], "doc_id long, text string, start int")
    items = spark.createDataFrame([("a", item), ("a", item), ("b", other), ("c", "too few words"), (None, None)], "item_id string, text string")
    leaks = decontaminate.find_leaks(docs, items).select("doc_id", "item_id", "start", "similarity").collect()
    assert {(r[0], r[1]) for r in leaks if r["similarity"] == 1} == {(0, "a"), (6, "b")}
    assert {r[0] for r in leaks} <= {0, 1, 6}
    kept = decontaminate.drop_leaked(docs, items)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.collect()} >= {2, 3, 4, 5, None}
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0 == decontaminate.find_leaks(docs, items.limit(0)).count()


def test_leaks_with_another_ending(spark):
    items, docs = [], []
    for i in range(200):
        item = prose(100 + i, 30).split()
        items.append((i, " ".join(item)))
        # The longer a word, the more it moves a fingerprint.
        docs.append((i, " ".join([*item[:-2], prose(-i, 1) * 3, prose(-i - 1000, 1) * 3])))
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    both = docs.join(items.withColumnRenamed("text", "item"), F.col("doc_id") == F.col("item_id"))
    parts = lambda c: decontaminate.shingles(decontaminate.words(F.col(c)))
    alike = both.where(decontaminate.weighted_similarity(parts("text"), parts("item")) >= 0.8)
    expected = {r[0] for r in alike.select("doc_id").collect()}
    leaks = decontaminate.find_leaks(docs, items).collect()
    assert len(expected) > 50 and {r["doc_id"] for r in leaks} == expected
    assert max(r["distance"] for r in leaks) > 11


def test_fingerprints_recover_the_paragraphs_that_differ(spark):
    lines = [prose(i, 6) for i in range(60)]
    pairs = [
        ("\n".join(lines), "\n".join(lines)),
        ("\n".join(lines[:50]), "\n".join([*lines[:48], "new one"])),
        ("\n".join(lines[:30]), "\n".join(lines[30:])),
        (None, ""),
        (None, lines[0]),
        (lines[0], "\n".join(lines)),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.withColumns({"ta": fingerprints.fingerprint_tables(F.col("a")), "tb": fingerprints.fingerprint_tables(F.col("b"))})
    df = df.withColumns({"d": fingerprints.differences(F.col("ta"), F.col("tb")), "near": fingerprints.likeness(F.col("ta"), F.col("tb"))})
    digests = df.withColumns({"da": fingerprints.paragraph_digests(F.col("a")), "db": fingerprints.paragraph_digests(F.col("b"))}).collect()
    for row in digests[:2]:
        found = {(f["digest"], f["n"]) for f in row["d"]["found"]}
        a, b = set(row["da"]), set(row["db"])
        assert found == {(x, 1) for x in a - b} | {(x, -1) for x in b - a}
        assert abs(row["near"] - len(a & b) / len(a | b)) < 1e-9
    assert [r["near"] for r in digests[2:5]] == [0.0, 1.0, 0.0]
    # Told from the few paragraphs in a sample, as 59 differences are too many for the whole table.
    assert digests[5]["d"]["rung"] > 0 and digests[5]["near"] < 0.5


def test_versions_with_many_differences_are_compared_in_full(spark):
    lines = [prose(i, 6) for i in range(900)]
    texts = [(lines[:60], lines[20:80]), (lines[:700], lines[300:900]), (lines[:1], lines[:90]), (lines[:40], lines[:40]), ([], [])]
    df = spark.createDataFrame([(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(texts)], "i int, a string, b string")
    near = {r["i"]: r["near"] for r in fingerprints.compare_versions(df, text_col="a", other_cols={"b": "near"}).collect()}
    for i, (a, b) in enumerate(texts):
        assert abs(near[i] - (len(set(a) & set(b)) / len(set(a) | set(b)) if a else 1)) < 1e-9
    df = df.select(fingerprints.paragraph_digests(F.col("a")).alias("a"), fingerprints.paragraph_digests(F.col("b")).alias("b"))
    for r in df.withColumn("found", fingerprints.all_differences(F.col("a"), F.col("b"))).collect():
        a, b = set(r["a"]), set(r["b"])
        assert sorted((f["digest"], f["n"]) for f in r["found"]) == sorted([(x, 1) for x in a - b] + [(x, -1) for x in b - a])


def test_paragraphs_that_no_table_can_hold_are_compared_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "GROWTHS", 0)
    a, b = list(range(1, 301)), list(range(101, 501))
    row = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    assert row.select(fingerprints.exact_likeness(F.col("a"), F.col("b"))).first()[0] == 200 / 500
