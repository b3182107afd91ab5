"""Write web pages as WARC archives and find them again by URL.

Archives are ordinary ``.warc.gz`` files, one gzip member for each record. A page
whose payload is archived under another one becomes a ``revisit`` record without it.

The index has two levels. Captures are sorted by their URL with the host reversed,
so that a site's pages stand together, and stored in compressed blocks. Each index
file ends with a directory of its blocks' first keys. A lookup searches the files'
first keys and then the directory, reads one block, and from it learns which
bytes of which archive to read.

Tasks write files under names of their own, and only those of finished tasks are
indexed. If an executor is lost, what it had begun is left unused.
"""

from __future__ import annotations

import re
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from gzip import compress, decompress
from hashlib import sha1
from typing import NamedTuple
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.llm.url_rules import reversed_host, url_host
from linkgroups.sources import storage

ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000

# Captures in one index file: at least so many, and at most where there are many.
FEW_CAPTURES = 2000
MANY_CAPTURES = 1_000_000

# Captures whose places are looked up before their records are read, in the archives' order.
READ_TOGETHER = 1000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FOUND = "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, refers_to_url string, payload binary"


class Archive(NamedTuple):
    """Where an archive and its index lie."""

    path: str
    first_keys: list[str]  # of each index file
    index_files: list[str]


def capture_key(url: Column) -> Column:
    """The URL with its host reversed, as in ``org.example.www)/path?query``, without white space."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)).otherwise(url)
    return F.regexp_replace(F.concat(reversed_host(url_host(url)), F.lit(")"), F.coalesce(rest, F.lit(""))), r"[\x00-\x20]", "%20")


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class _Writer:
    """A file of this task alone, under a name that no other attempt uses."""

    def __init__(self, folder: str, ending: str):
        self.name = f"{TaskContext.get().partitionId():05d}-{uuid4().hex}{ending}"
        files, folder = _open(folder)
        files.create_dir(folder, recursive=True)
        self.stream = files.open_output_stream(f"{folder}/{self.name}", compression=None)
        self.size = 0

    def add(self, data: bytes) -> int:
        """Append ``data`` and return where it begins."""
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data)


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    # Header values end at the line's end, so line breaks in a URL are written as in URLs.
    lines = [f"{name}: {re.sub('[\\x00-\\x20]', '%20', value)}" for name, value in fields.items() if value is not None]
    return compress(b"WARC/1.1\r\n" + "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n", 6)


def _page_record(page: dict, date: str) -> bytes:
    body = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['id'] or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        fields |= {
            "WARC-Profile": SAME_PAYLOAD,
            "WARC-Refers-To": f"<urn:page:{page['original']}>",
            "WARC-Refers-To-Target-URI": page["original_url"],
        }
        return _record(fields, b"HTTP/1.1 200 OK\r\n\r\n")
    return _record(fields, http.encode() + body)


def _read_record(data: bytes) -> dict:
    head, _, rest = decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: fields[name][len("<urn:page:") : -1] or None if name in fields else None
    found = {
        "id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": page("WARC-Refers-To"),
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
    }
    if found["record_type"] == "response":
        body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        found |= {"payload": body, "payload_bytes": len(body), "payload_digest": b32encode(sha1(body).digest()).decode()}
    return found


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
) -> Archive:
    """Archive one record per row of ``pages`` under the new folder ``path``, and index them.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the largest id is a ``response``, and the others ``revisit`` it. Rows that repeat
    that id are responses too. A null payload is empty. Rows with a null id or URL
    are archived like others; a null id counts as the smallest. Other columns are ignored.
    ``path`` must be a folder that every executor can reach.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("payload")))
    # Payloads that occur once need no entry, so the table of originals is often small enough to broadcast.
    shared = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
    shared = shared.agg(F.max(F.struct("id", "url")).alias("original"), F.count("*").alias("n")).where("n > 1")
    shared.select("sha1", "original").write.parquet(f"{path}/work/originals")
    originals = spark.read.parquet(f"{path}/work/originals")

    revisits = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original.id"))
    rows = pages.join(originals, "sha1", "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        capture_key(F.col("url")).alias("key"),
        "sha1",
        F.when(~revisits, F.col("payload")).alias("payload"),
        F.when(revisits, F.col("original.id")).cast("string").alias("original"),
        F.when(revisits, F.col("original.url")).alias("original_url"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        out = None
        for batch in batches:
            places = []
            for page in batch.to_pylist():
                if out is None or out.size > ARCHIVE_BYTES:
                    if out:
                        out.stream.close()
                    out = _Writer(f"{path}/archive", ".warc.gz")
                    about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>", "WARC-Date": date}
                    out.add(_record(about | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                data = _page_record(page, date)
                places.append((page["key"], out.name, out.add(data), len(data)))
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places)], ["key", "file", "start", "size"])
        if out:
            out.stream.close()

    rows.mapInArrow(write, "key string, file string, start long, size long").write.parquet(f"{path}/work/captures")
    archive = _write_index(spark.read.parquet(f"{path}/work/captures"), path)
    storage.remove_own_dir(spark, f"{path}/work")
    return archive


def _write_index(captures: DataFrame, path: str) -> Archive:
    spark = captures.sparkSession

    def write(batches):
        out, lines, blocks = None, [], []

        def end_block():
            data = compress("\n".join(lines).encode(), 6)
            blocks.append((lines[0].split(" ")[0], out.add(data), len(data)))
            lines.clear()

        for batch in batches:
            out = out or _Writer(f"{path}/index", ".cdx")
            for capture in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(" ".join(map(str, capture)))
                if len(lines) == BLOCK_LINES:
                    end_block()
        if lines:
            end_block()
        if blocks:
            data = compress("\n".join(" ".join(map(str, b)) for b in blocks).encode(), 6)
            out.add(data + len(data).to_bytes(8, "big"))
            yield pa.RecordBatch.from_pydict({"first_key": [blocks[0][0]], "file": [out.name]})
        if out:
            out.stream.close()

    n = captures.count()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = max(1, min(-(-n // FEW_CAPTURES), max(partitions, n // MANY_CAPTURES)))
    # The place of a record is part of the order, so a URL with very many captures spreads over files.
    order = ["key", "file", "start"]
    ranged = captures.select(*order, "size").repartitionByRange(files, *order).sortWithinPartitions(*order)
    ranged.mapInArrow(write, "first_key string, file string").write.parquet(f"{path}/work/files")
    found = sorted((r["first_key"].encode(), r["file"]) for r in spark.read.parquet(f"{path}/work/files").collect())
    return Archive(path, [key.decode() for key, _ in found], [file for _, file in found])


class _IndexFile:
    """Blocks of one index file; the last one read is kept."""

    def __init__(self, path: str):
        files, path = _open(path)
        self.file = files.open_input_file(path)
        end = self.file.size() - 8
        size = int.from_bytes(self.file.read_at(8, end), "big")
        lines = decompress(self.file.read_at(size, end - size)).decode().split("\n")
        self.blocks = [(key.encode(), int(start), int(size)) for key, start, size in (line.split(" ") for line in lines)]
        self.at, self.lines = None, []

    def _block(self, i: int) -> list[tuple[bytes, str, int, int]]:
        if self.at != i:
            _, start, size = self.blocks[i]
            parts = (line.split(" ") for line in decompress(self.file.read_at(size, start)).decode().split("\n"))
            self.at, self.lines = i, [(key.encode(), file, int(at), int(n)) for key, file, at, n in parts]
        return self.lines

    def find(self, key: bytes) -> Iterator[tuple[str, int, int]]:
        """File, start and size of all records under ``key``."""
        # The key's first captures may end the block before the one that begins with it.
        i = max(0, bisect_left(self.blocks, (key,)) - 1)
        while i < len(self.blocks) and self.blocks[i][0] <= key:
            lines = self._block(i)
            for line in lines[bisect_left(lines, (key,)) :]:
                if line[0] != key:
                    return
                yield line[1:]
            i += 1


def _look_up(archive: Archive, keys: DataFrame, with_payload: bool) -> DataFrame:
    """The records under distinct ``keys(key)``, as stored."""
    firsts = [key.encode() for key in archive.first_keys]

    @F.pandas_udf("array<int>")
    def files_of(keys: pd.Series) -> pd.Series:
        def search(key: str) -> list[int]:
            key = key.encode()
            first = max(0, bisect_left(firsts, key) - 1)
            last = bisect_left(firsts, key + b"\0")
            return list(range(first, last))

        return keys.map(search)

    columns = [part.split(" ")[0] for part in FOUND.split(", ")]
    columns = columns if with_payload else columns[:-1]
    schema = FOUND if with_payload else FOUND.removesuffix(", payload binary")
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def read(batches):
        at, index = None, None
        for batch in batches:
            wanted = list(zip(batch.column("file").to_pylist(), batch.column("key").to_pylist()))
            for begin in range(0, len(wanted), READ_TOGETHER):
                places = []
                for file, key in wanted[begin : begin + READ_TOGETHER]:
                    if file != at:
                        at, index = file, _IndexFile(f"{archive.path}/index/{archive.index_files[file]}")
                    places.extend(index.find(key.encode()))
                places.sort()
                for group in range(0, len(places), READ_TOGETHER):
                    rows = list(_records(f"{archive.path}/archive", places[group : group + READ_TOGETHER]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r.get(c) for r in rows], types.get(c, pa.string())) for c in columns], columns
                    )

    files = keys.select("key", F.explode(files_of("key")).alias("file"))
    dealt = files.repartition(max(1, len(firsts)), "file").sortWithinPartitions("file", "key")
    return dealt.mapInArrow(read, schema)


def _records(folder: str, places: list[tuple[str, int, int]]) -> Iterator[dict]:
    name, file = None, None
    for wanted, start, size in places:
        if wanted != name:
            files, path = _open(f"{folder}/{wanted}")
            name, file = wanted, files.open_input_file(path)
        yield _read_record(file.read_at(size, start))


def find_captures(
    archive: Archive, urls: DataFrame, *, url_col: str = "url", with_payload: bool = True, work_dir: str | None = None
) -> DataFrame:
    """All captures of the given URLs, one row per record.

    Returns ``id`` (as a string), ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``
    (base32 SHA-1), ``refers_to`` (for a revisit the id of the page that has its payload)
    and, unless left out, ``payload``. A revisit gets the size and payload of that page's record.
    Repeated URLs count once, and URLs that were never captured give no row. URLs that
    differ only in the host's case or in kinds of white space are one.
    """
    spark = urls.sparkSession
    out = storage.new_run_dir(spark, "captures", work_dir)
    keys = urls.select(capture_key(F.col(url_col)).alias("key")).distinct()
    _look_up(archive, keys, with_payload).write.parquet(f"{out}/found")
    found = spark.read.parquet(f"{out}/found")

    # Payloads of revisits, some of them under URLs that were not asked for.
    revisits = found.where("record_type = 'revisit'")
    wanted = revisits.select("refers_to", "refers_to_url", "payload_digest").distinct()
    others = wanted.select(capture_key(F.col("refers_to_url")).alias("key")).distinct().join(keys, "key", "left_anti")
    _look_up(archive, others, with_payload).write.parquet(f"{out}/others")
    full = ["payload_bytes", "payload"] if with_payload else ["payload_bytes"]
    originals = found.unionByName(spark.read.parquet(f"{out}/others")).where("record_type = 'response'")
    originals = originals.select(F.col("id").alias("refers_to"), "payload_digest", *full).dropDuplicates(["refers_to", "payload_digest"])
    originals.join(wanted, ["refers_to", "payload_digest"], "left_semi").write.parquet(f"{out}/originals")
    originals = spark.read.parquet(f"{out}/originals")

    shown = ["id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", *full[1:]]
    resolved = revisits.drop(*full).join(originals, ["refers_to", "payload_digest"], "left")
    return found.where("record_type = 'response'").select(shown).unionByName(resolved.select(shown))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` and read every record back through the index."""
    pages = table(spark, tables_dir, "pages")
    archive = write_archive(pages, storage.new_run_dir(spark, "web-archive"))
    found = find_captures(archive, pages, with_payload=False)
    number = pages.schema["page_id"].dataType
    return found.select(
        F.col("id").cast(number).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(number).alias("refers_to"),
    )
