"""Which sources of a language use words differently from the others?

Only terms found in enough of a language's documents count. They are found by
refining prefixes: first the leading bytes of all terms are counted by the
documents that have them, and rare ones are dropped, as no term that begins with
one can be frequent. The rest is extended and counted again, until every prefix
left is a whole term. The long tail of rare terms is thus never shuffled.

Texts are split into terms once, and stored as numbered terms for each document.
From one level to the next goes a bitmap of fixed size with the hashes of the
prefixes that stay. A rare prefix can slip through it, and then fails at the next
count; a frequent one cannot be lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.sources import storage

MIN_DOCUMENTS = 30
TOP_TERMS = 50

# Share of one in billionths, and what is added to every count so that none is zero.
ONE = 1_000_000_000
PRIOR = 5

# Bytes of the first prefixes; each level doubles them.
FIRST_LEVEL = 4

# Bits that tell which prefixes stay.
SLOTS = 1 << 24

# Bytes of text split at once, and terms compared at once between all sources.
CHUNK = 1 << 24
TERMS = 1000

TERM_TABLE = (
    "lang string, sources array<string>, source_of array<int>, n_terms array<int>, "
    "codes array<int>, counts array<int>, terms array<binary>"
)

# A-Z become a-z, other letters and all bytes above 127 stay, and the rest ends a term.
_FOLD = np.zeros(256, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """For each text the number of its terms, then their codes and counts, and all terms in order."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = _FOLD[data]
    inside = data > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    begins = np.flatnonzero(begins)
    place = np.cumsum(inside, dtype=np.int32)
    letters = data[inside]
    bounds = np.append(place[begins] - 1, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(begins, offsets)))
    width = max(1, len(order))
    pairs, counts = np.unique(text_of * width + rank[encoded.indices.to_numpy()], return_counts=True)
    return np.bincount(pairs // width, minlength=len(texts)), pairs % width, counts, encoded.dictionary.take(pa.array(order))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, code))
            sizes = np.cumsum(pc.binary_length(rows.column("text").cast(pa.large_binary())).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < len(rows):
                before = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, before + CHUNK, "right")))
                part = rows.slice(begin, end - begin)
                sources = part.column("source").dictionary_encode()
                n_terms, codes, counts, terms = count_terms(part.column("text"))
                row = {
                    "lang": lang, "sources": sources.dictionary, "source_of": sources.indices, "n_terms": n_terms,
                    "codes": codes, "counts": counts, "terms": terms,
                }
                yield _record(row)
                begin = end


def _record(row: dict) -> pa.RecordBatch:
    """One row whose arrays become lists."""
    columns = {"lang": pa.array([row.pop("lang")], pa.string())}
    for name, values in row.items():
        values = values if isinstance(values, pa.Array) else pa.array(values, pa.int32())
        columns[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_pydict(columns)


class _Chunk:
    """Stored terms of some documents of one language, without those that begin with a dropped prefix."""

    def __init__(self, batch: pa.RecordBatch, row: int, level: int, stays: np.ndarray | None):
        value = lambda name: batch.column(name)[row]
        numbers = lambda name: value(name).values.to_numpy()
        self.lang = value("lang").as_py()
        self.sources = value("sources").values
        self.terms = value("terms").values
        codes = numbers("codes")
        alive = np.ones(len(self.terms), bool)
        if stays is not None:
            prefixes, prefix_of = self.prefixes(level)
            alive = stays[self.slots(prefixes)][prefix_of]
        self.kept = alive[codes]
        self.codes = codes[self.kept]
        self.document_of = np.repeat(np.arange(len(value("n_terms"))), numbers("n_terms"))[self.kept]
        self.counts = numbers("counts")[self.kept]
        self.source_of = numbers("source_of")

    def prefixes(self, level: int) -> tuple[pa.Array, np.ndarray]:
        """Distinct prefixes in order, and the number of each term's prefix."""
        encoded = pc.binary_slice(self.terms, 0, level).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def slots(self, prefixes: pa.Array) -> np.ndarray:
        start = crc32(self.lang.encode() + b"\0")
        return np.fromiter((crc32(p, start) % SLOTS for p in prefixes.to_pylist()), np.int64, len(prefixes))


def _store_terms(docs: DataFrame, path: str) -> None:
    """Write the terms of ``docs(lang, source, text)`` to ``path``, one row for some ``CHUNK`` bytes of text.

    Spark unpacks thousands of rows of a row group at once. As each row here is a large one, it
    gets a row group of its own; a task's memory then does not grow with its share of the table.
    """
    docs.mapInArrow(_split, TERM_TABLE).write.option("parquet.block.row.count.limit", 1).parquet(path)


def _frequent_prefixes(stored: DataFrame, level: int, before: np.ndarray | None, min_documents: int) -> DataFrame:
    """``(lang, prefix, slot)`` of the prefixes up to ``level`` bytes long that enough documents have."""

    def count(batches):
        for batch in batches:
            for row in range(len(batch)):
                chunk = _Chunk(batch, row, level // 2, before)
                prefixes, prefix_of = chunk.prefixes(level)
                found = prefix_of[chunk.codes]
                # Terms are in order, so a document's terms with one prefix stand together.
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (chunk.document_of[1:] != chunk.document_of[:-1])
                n = np.bincount(found[new], minlength=len(prefixes))
                some = np.flatnonzero(n)
                prefixes = prefixes.take(pa.array(some))
                columns = [pa.array([chunk.lang] * len(some), pa.string()), prefixes, chunk.slots(prefixes), n[some]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "prefix", "slot", "n"])

    counted = stored.mapInArrow(count, "lang string, prefix binary, slot long, n long")
    return counted.groupBy("lang", "prefix", "slot").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).drop("n")


def _bitmap(prefixes: DataFrame) -> np.ndarray:
    """Which of the ``SLOTS`` hashes the prefixes have."""
    number = F.col("slot") + 1
    parts = prefixes.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    out = np.zeros(SLOTS, bool)
    for r in parts.collect():
        bits = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
        out[(r["part"] - 1) * len(bits) : r["part"] * len(bits)] = bits
    return out


def _source_counts(stored: DataFrame, level: int, stays: np.ndarray) -> DataFrame:
    """``(lang, source, term, n)``: how often each source uses the terms that stay."""

    def count(batches):
        for batch in batches:
            for row in range(len(batch)):
                chunk = _Chunk(batch, row, level, stays)
                if not len(chunk.codes):
                    continue
                pairs = chunk.source_of[chunk.document_of].astype(np.int64) * len(chunk.terms) + chunk.codes
                order = np.argsort(pairs, kind="stable")
                first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
                n = np.add.reduceat(chunk.counts[order].astype(np.int64), first)
                source, term = np.divmod(pairs[order][first], len(chunk.terms))
                columns = [
                    pa.array([chunk.lang] * len(n), pa.string()), chunk.sources.take(pa.array(source)),
                    chunk.terms.take(pa.array(term)), pa.array(n),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n"])

    counted = stored.mapInArrow(count, "lang string, source string, term binary, n long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in whole billionths plus one; null where no term is kept."""
    whole = lambda c: c.cast("decimal(19,0)")
    top = F.lit(ONE).cast("decimal(10,0)") * whole(n + PRIOR)
    return F.call_function("div", top, F.nullif(whole(total + PRIOR * n_terms), F.lit(0))) + 1


def _pair_sums(key: tuple, counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Each two sources' absolute differences, summed over some of the language's terms."""
    groups = groups.sort_values("source", ignore_index=True)
    _, term = np.unique(counts["term"].to_numpy(object), return_inverse=True) if len(counts) else (None, np.zeros(0, int))
    column = pd.Index(groups["source"]).get_indexer(counts["source"])
    shares = np.tile(groups["base"].to_numpy(np.int64), (term.max() + 1 if len(term) else 0, 1))
    shares[term, column] = counts["p"]
    parts = []
    for i, source in enumerate(groups["source"]):
        value = np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
        parts.append(pd.DataFrame({"lang": key[0], "source": source, "item": groups["source"], "value": value}).drop(index=i))
    return pd.concat(parts)


def divergence(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    work_dir: str | None = None,
) -> DataFrame:
    """Compare how often each source and its whole language use the language's common terms.

    Terms are runs of letters; A-Z count as a-z, and every character outside ASCII is
    a letter. A language keeps the terms found in ``min_documents`` of its documents.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, ranked from the
    largest value down within each source and part, ties by ``item``:

    * part ``pair``: for each other source of the language, the absolute differences
      of the terms' shares, summed over all kept terms;
    * part ``term``: the ``top_terms`` terms that the source uses more than its
      language does, by the difference of the shares.

    Null texts, languages and sources count as empty strings. Every row counts as a
    document, repeated ones too. Sources without terms are compared like others. An
    empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    out = storage.new_run_dir(spark, "divergence", work_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    column = lambda name, alias: F.coalesce(F.col(name), F.lit("")).alias(alias)
    docs = docs.select(column(lang_col, "lang"), column(source_col, "source"), column(text_col, "text"))
    _store_terms(docs, f"{out}/terms")
    terms = spark.read.parquet(f"{out}/terms")

    level, stays = FIRST_LEVEL, None
    while True:
        frequent = stored(_frequent_prefixes(terms, level, stays, min_documents), f"prefixes-{level}")
        stays = _bitmap(frequent)
        if frequent.where(F.length("prefix") == level).isEmpty():
            break
        level *= 2
    kept = frequent.select("lang", F.col("prefix").alias("term"))
    counts = stored(_source_counts(terms, level, stays).join(kept, ["lang", "term"]), "counts")
    storage.remove_own_dir(spark, f"{out}/terms")

    # One row for each language, and one for each of its sources.
    n_terms = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "n_terms"]), "groups")
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))

    own = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))
    buckets = F.ceil(F.greatest("n_terms", F.lit(1)) / TERMS)
    base = groups.withColumn("base", F.coalesce(share(F.lit(0), F.col("total"), F.col("n_terms")), F.lit(0)))
    base = base.select("lang", "source", "base", F.explode(F.sequence(F.lit(0), buckets - 1)).alias("bucket"))
    dealt = own.select("lang", F.pmod(F.xxhash64("term"), buckets).alias("bucket"), "source", "term", "p")
    sums = dealt.groupBy("lang", "bucket").cogroup(base.groupBy("lang", "bucket"))
    sums = sums.applyInPandas(_pair_sums, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")).join(langs, "lang")
    above = own.join(whole, ["lang", "term"]).withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")))
    above = above.where("p > q").select("lang", "source", F.col("term").cast("string").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(above, "term").where(F.col("rank") <= top_terms))


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of ``documents`` in each language."""
    return divergence(table(spark, tables_dir, "documents"))
