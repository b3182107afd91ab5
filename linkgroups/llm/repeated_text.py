"""Remove passages that occur more than once anywhere in a collection, to the byte.

A passage counts as repeated when one of its windows of ``WINDOW`` bytes also
starts elsewhere. To compare every window with every other one:

1. Each window is assigned to an anchor, the run of ``ANCHOR`` bytes in it with the
   smallest hash. Equal windows have equal anchors, so texts are only compared
   where they share one. Neighbouring windows with the same anchor form a range.
2. If all ranges of a shared anchor are equal, all their windows are repeated.
3. Other ranges lie at the edge of a repeat. Their windows are cut into strings of a
   long core and up to ``STEP - 1`` bytes on either side. Strings with the same core
   go to one task, which takes the core for a single symbol and sorts all suffixes:
   repeated windows then stand next to each other.

Equal strings are counted before they are shuffled, and few different ones share a
core because they differ in a few bytes only. So a passage that very many texts
share does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.llm.suffix_order import suffix_order
from linkgroups.llm.word_hashes import mix
from linkgroups.sources import storage

WINDOW = 200
ANCHOR = 80
STEP = 4
CORE = WINDOW - STEP + 1

# Windows handled at once in a long text.
SLAB = 1 << 20

# Strings sorted together.
BUCKET = 4000

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


class _Hasher:
    """Hashes of any substrings of a text, from prefix sums of a polynomial over its bytes."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(self.powers):
            size = 2 * len(data) + 1
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(_Hasher, name, np.cumprod(factors, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[: len(self.sums)][start])


def find_ranges(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(anchor, whole, start, length, place)`` of each range of windows with the same anchor.

    ``anchor`` is the anchor's hash and ``place`` its position, ``whole`` a hash of all
    bytes that the windows cover.
    """
    hasher = _Hasher(data)
    n = len(data) - WINDOW + 1
    hashes = hasher.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
    # The position makes the leftmost of equal hashes the smallest.
    keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width = WINDOW - ANCHOR + 1
    blocks = np.append(keys, np.full(-len(keys) % width, ~np.uint64(0))).reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    place = (np.minimum(after[:n], before[width - 1 : width - 1 + n]) & _PLACE).astype(np.int64)
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    length = np.diff(np.append(start, n))
    place = place[start]
    return hashes[place], hasher.of(start, start + length + WINDOW - 1), start, length, place


def cut_strings(data: np.ndarray, start: np.ndarray, length: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(core, sides, start, length)``: the windows of some ranges as strings around hashed cores.

    ``sides`` packs the bytes left and right of the core that the windows reach.
    """
    of = np.repeat(np.arange(len(start)), length)
    window = np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length) + start[of]
    back = (place[of] - window) // STEP
    first = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (back[1:] != back[:-1])))
    count = np.diff(np.append(first, len(of)))
    begin, core = window[first], place[of[first]] - STEP * back[first]
    left = core - begin
    right = STEP - 1 - (left - count + 1)
    sides = left * STEP + right
    for k in range(1, STEP):
        for reach, at in ((left, core - k), (right, core + CORE + k - 1)):
            sides = sides * 256 + np.where(reach >= k, data[np.clip(at, 0, len(data) - 1)], 0)
    return _Hasher(data).of(core, core + CORE), sides, begin, count


def repeated_windows(core: np.ndarray, sides: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each string a bit mask of its windows, from the first, that occur more than once.

    The strings are distinct; ``copies`` tells how often each occurs.
    """
    symbols = np.unique(core, return_inverse=True)[1] + 257
    text: list[int] = []
    owner: list[int] = []
    for row, (symbol, packed) in enumerate(zip(symbols.tolist(), sides.tolist(), strict=True)):
        near = packed.to_bytes(2 * STEP - 1, "big")
        left, right = divmod(near[0], STEP)
        string = [*(near[2 * k - 1] + 1 for k in range(left, 0, -1)), symbol, *(near[2 * k] + 1 for k in range(1, right + 1))]
        windows = len(string) - STEP + 1
        text += [*string, 0]
        owner += [row] * windows + [-1] * (STEP)
    order, values, owners = np.array(suffix_order(text)), np.array(text + [0] * STEP), np.array(owner)
    order = order[owners[order] >= 0]
    same = np.all([values[order[1:] + k] == values[order[:-1] + k] for k in range(STEP)], axis=0)
    twice = np.append(same, False) | np.append(False, same) | (copies[owners[order]] > 1)
    begin = np.full(len(core), len(text))
    np.minimum.at(begin, owners[order], order)
    mask = np.zeros(len(core), np.int64)
    np.bitwise_or.at(mask, owners[order], np.where(twice, 1 << (order - begin[owners[order]]), 0))
    return mask


def _columns(row: int, at: int, arrays: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    whole = [a.view(np.int64) if a.dtype == np.uint64 else a for a in arrays]
    return [np.full(len(whole[0]), row), *whole[:2], whole[2] + at, *whole[3:]]


def _batch(texts: pa.RecordBatch, kept: list[str], parts: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    row, *columns = (np.concatenate(c) for c in zip(*parts, strict=True))
    repeated = texts.select(kept).take(pa.array(row))
    return pa.RecordBatch.from_arrays([*repeated.columns, *map(pa.array, columns)], [*kept, *names])


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)


def _all_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for row, text in enumerate(batch.column("text")):
            data = _bytes(text)
            for at in range(0, len(data) - WINDOW + 1, SLAB):
                anchor, whole, start, length, place = find_ranges(data[at : at + SLAB + WINDOW - 1])
                parts.append(_columns(row, at, (anchor, whole, start, length, place - start)))
        if parts:
            yield _batch(batch, ["node", "id", "text_key"], parts, ["key", "value", "start", "length", "place"])


def _edge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for row, (text, edges) in enumerate(zip(batch.column("text"), batch.column("edges"), strict=True)):
            start, length, place = (edges.values.field(k).to_numpy() for k in range(3))
            parts.append(_columns(row, 0, cut_strings(_bytes(text), start, length, start + place)))
        if parts:
            yield _batch(batch, ["node"], parts, ["key", "value", "start", "length"])


def _shared(rows: DataFrame) -> DataFrame:
    """The keys that occur more than once, and whether their values are all ``equal``."""
    counted = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    return counted.where("n > 1").select("key", (F.col("low") == F.col("high")).alias("equal"))


def _cut_out(text: Column, runs: Column) -> Column:
    """Counts and digest of a text without the windows that start in ``runs``."""

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, runs, strict=True):
            data = _bytes(text)
            if not found.is_valid:
                out.append((len(data), 0, 0, data.tobytes()))
                continue
            start, length = (found.values.field(k).to_numpy() for k in range(2))
            edges = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + length + WINDOW - 1, minlength=len(data) + 1)
            gone = np.cumsum(edges[:-1]) > 0
            out.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
        types = [pa.int64()] * 3 + [pa.large_binary()]
        columns = zip(*out, strict=True) if out else [[]] * 4
        names = ["n_bytes", "n_removed", "n_spans", "kept"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return cut(text, runs)


def find_repeats(texts: DataFrame, path: str) -> DataFrame:
    """``(id, text_key, runs)``: runs of ``(start, length)`` windows of each text that occur elsewhere.

    ``texts`` has ``id``, ``text_key`` and ``text``. Works in the folder ``path``.
    """
    spark = texts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def done(*names: str) -> None:
        for name in names:
            storage.remove_own_dir(spark, f"{path}/{name}")

    # Rows name their text by a number, which takes far less room in a shuffle than id and digest.
    numbered = texts.withColumn("node", F.monotonically_increasing_id())
    fields = "key long, value long, start long, length long"
    ids = f"node long, id {texts.schema['id'].dataType.simpleString()}, text_key binary"
    ranges = stored(numbered.mapInArrow(_all_ranges, f"{ids}, {fields}, place long"), "ranges")
    nodes = stored(ranges.select("node", "id", "text_key").distinct(), "nodes")
    anchors = stored(_shared(ranges), "anchors")
    hits = stored(ranges.join(anchors, "key").select("node", "start", "length", "place", "equal"), "hits")
    done("ranges", "anchors")

    edges = hits.where("not equal").groupBy("node").agg(F.collect_list(F.struct("start", "length", "place")).alias("edges"))
    # Of rows that are equal in id and text one number is enough: the join finds them all.
    edges = edges.join(nodes, "node").dropDuplicates(["id", "text_key"])
    edges = stored(edges.withColumnsRenamed({"id": "edge_id", "text_key": "edge_key"}), "edges")
    same = F.col("id").eqNullSafe(F.col("edge_id")) & (F.col("text_key") == F.col("edge_key"))
    strings = texts.join(edges, same).select("node", "text", "edges").mapInArrow(_edge_strings, f"node long, {fields}")
    strings = stored(strings, "strings")
    done("edges")

    distinct = strings.groupBy("key", "value").agg(F.count("*").alias("copies"))
    distinct = stored(distinct.join(stored(_shared(strings), "cores").select("key"), "key"), "distinct")
    buckets = distinct.count() // BUCKET + 1

    def judge(bucket: pd.DataFrame) -> pd.DataFrame:
        mask = repeated_windows(*(bucket[c].to_numpy() for c in ("key", "value", "copies")))
        return bucket[["key", "value"]].assign(mask=mask)

    judged = distinct.groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets))).applyInPandas(judge, "key long, value long, mask long")
    judged = stored(judged.where("mask > 0"), "judged")
    at_edges = stored(strings.join(judged, ["key", "value"]).select("node", "start", "mask"), "at_edges")
    done("strings", "cores", "distinct", "judged")

    window = F.explode(F.sequence(F.lit(0), F.lit(STEP - 1))).alias("window")
    at_edges = at_edges.select("node", "start", "mask", window).where(F.expr("shiftright(mask, window) & 1 = 1"))
    at_edges = at_edges.select("node", (F.col("start") + F.col("window")).alias("start"), F.lit(1).cast("long").alias("length"))
    runs = hits.where("equal").select("node", "start", "length").unionByName(at_edges)
    runs = runs.groupBy("node").agg(F.collect_list(F.struct("start", "length")).alias("runs")).join(nodes, "node")
    # Of rows that are equal in id and text, only the one whose edges were judged has all runs.
    return stored(runs.groupBy("id", "text_key").agg(F.max_by("runs", F.size("runs")).alias("runs")), "runs")


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", work_dir: str | None = None) -> DataFrame:
    """Cut every byte out of each text that lies in a window of ``WINDOW`` bytes found elsewhere too.

    Elsewhere means any other position, in the same text or another one; matches do
    not reach from one text into the next. Returns one row per input row: id,
    ``n_bytes`` of the UTF-8 text, ``n_removed`` of them, ``n_spans`` cut out, and
    the remaining bytes ``kept``, which may start or end within a character. Null
    texts count as empty; texts shorter than a window are kept whole; repeated rows
    are copies of one another; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("text_key"), text.alias("text"))
    runs = find_repeats(texts, storage.new_run_dir(docs.sparkSession, "repeats", work_dir))
    runs = runs.withColumnsRenamed({"id": "run_id", "text_key": "run_key"})
    same = F.col("id").eqNullSafe(F.col("run_id")) & (F.col("text_key") == F.col("run_key"))
    cut = texts.join(runs, same, "left").select(F.col("id").alias(id_col), _cut_out(F.col("text"), F.col("runs")).alias("cut"))
    return cut.select(id_col, "cut.*")


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all ``documents``, and give a digest of what remains."""
    cleaned = remove_repeats(table(spark, tables_dir, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
