"""Archives: exact round trips, revisits and lookups by URL."""

import gzip
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from pathlib import Path

import pytest

from linkgroups.llm import web_archive
from linkgroups.llm.web_archive import archive_pages, find_captures, write_archive

SCHEMA = "page_id long, url string, html string, key string"


def _digest(text):
    return b32encode(sha1((text or "").encode()).digest()).decode()


def _expected(rows):
    """``(id, bytes, digest, type, refers_to)`` for rows of ``(id, url, html)``."""
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    out = Counter()
    for i, _, html in rows:
        first = largest[html or ""]
        revisit = first >= 0 and i != first
        out[i, len((html or "").encode()), _digest(html), "revisit" if revisit else "response", first if revisit else None] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_pages_come_back(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    assert Counter(map(tuple, archive_pages(spark, f"{data_root}/{folder}").collect())) == _expected(rows)


def test_odd_pages_and_lookups(spark, scratch, monkeypatch):
    """Made-up pages: copies, many captures of one URL over several blocks, line breaks, nulls and repeats."""
    monkeypatch.setattr(web_archive, "FEW_CAPTURES", 10)
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    rows = [(i, "http://Hot.example.com/a?b=c", f"page {i % 20}\r\n\r\nWARC/1.1 é") for i in range(40)]
    rows += [(50, "http://b.example.com/\n x", "page 1\r\n\r\nWARC/1.1 é"), (51, None, None), (52, "no scheme", ""), (None, "http://n/", "n")]
    rows += [(53, "http://long.example.org/", "é" * 300_000)] * 2
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    archive = write_archive(table, f"{scratch}/all")
    assert len(archive.index_files) > 2
    found = find_captures(archive, table).collect()
    number = lambda v: None if v is None else int(v)
    got = Counter(
        (number(r["id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], number(r["refers_to"])) for r in found
    )
    assert got == _expected(rows)
    assert all(_digest(r["payload"].decode()) == r["payload_digest"] for r in found)

    one = spark.createDataFrame([("http://hot.EXAMPLE.com/a?b=c",), ("http://absent.example.com/",)], "url string")
    hot = find_captures(archive, one).collect()
    assert sorted(int(r["id"]) for r in hot) == list(range(40))
    assert {r["payload"].decode() for r in hot} == {f"page {i}\r\n\r\nWARC/1.1 é" for i in range(20)}

    whole = b"".join(gzip.decompress(f.read_bytes()) for f in Path(f"{scratch}/all/archive").glob("*.warc.gz"))
    assert whole.count(b"WARC-Type: response\r\n") + whole.count(b"WARC-Type: revisit\r\n") == len(rows)

    assert find_captures(write_archive(table.limit(0), f"{scratch}/none"), table).collect() == []
    long = write_archive(table, f"{scratch}/long", min_revisit_bytes=1_000_000)
    assert {r["record_type"] for r in find_captures(long, table, with_payload=False).collect()} == {"response"}
