"""The comparison of sources against a plain version that counts whole terms in Python."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkgroups.llm.source_divergence import _store_terms, audit_documents, divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(docs, min_documents=30, top=50):
    found, sources, counts = defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        words = [w.translate(FOLD) for w in TERM.findall(text or "")]
        found[lang].update(set(words))
        sources[lang].add(source)
        counts[lang, source].update(words)
    out = []
    for lang, names in sources.items():
        kept = sorted((t for t, n in found[lang].items() if n >= min_documents), key=str.encode)
        total = lambda c: sum(c[t] for t in kept)
        share = lambda c, n: [1 + 1_000_000_000 * (c[t] + 5) // (n + 5 * len(kept)) for t in kept]
        shares = {s: share(counts[lang, s], total(counts[lang, s])) for s in names}
        everyone = sum((counts[lang, s] for s in names), Counter())
        q = share(everyone, total(everyone))
        for s in names:
            pairs = [(-sum(abs(a - b) for a, b in zip(shares[s], shares[o])), o.encode(), "pair") for o in names - {s}]
            terms = [(b - a, t.encode(), "term") for t, a, b in zip(kept, shares[s], q) if counts[lang, s][t] and a > b]
            for rows in (sorted(pairs), sorted(terms)[:top]):
                out += [(lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item, part) in enumerate(rows)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_a_plain_version(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, audit_documents(spark, f"{data_root}/{folder}").collect())) == _plain(rows)


def test_prefixes_that_many_rare_terms_share(spark):
    """Made-up texts: frequent and rare terms with common beginnings, long terms, empty texts and lone sources."""
    long = "é" * 40
    docs = [(f"abcd{i} abcdefgh{'xyz'[i % 3]} Abcd {long} {long}{'ab'[i % 2]}", "en", f"s{i % 3}") for i in range(12)]
    docs += [("", "en", "empty"), (None, "en", None), ("one two", None, "a"), ("one", None, "b"), ("1 2 3", "de", "only")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "text string, lang string, source string, term string")
    got = divergence(table, min_documents=4, top_terms=2).collect()
    assert sorted(map(tuple, got)) == _plain(docs, 4, 2)
    assert divergence(table.limit(0)).collect() == []


def test_stored_terms_are_unpacked_row_by_row(spark, scratch):
    """One file gets a large row for each language, and must not hold two in one row group."""
    docs = spark.createDataFrame([(f"l{i}", "s", "some words") for i in range(5)], "lang string, source string, text string")
    _store_terms(docs.coalesce(1), f"{scratch}/terms")
    groups = []
    for file in Path(scratch, "terms").glob("*.parquet"):
        stored = pq.ParquetFile(file).metadata
        groups += [stored.row_group(i).num_rows for i in range(stored.num_row_groups)]
    assert groups == [1] * 5
