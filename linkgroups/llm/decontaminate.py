"""Find passages of benchmark items in documents.

Windows as long as an item are laid over every shingle of five words that a
document shares with one. The weighted similarity of their shingles decides.

A window that is similar enough has most of the item's shingles. So it has one at
least of any few that together weigh more than may be missing, and an ordinary join
on the item's rarest ones finds all windows to compare it with. The SimHash
fingerprints' distance is reported, but rules nothing out: a few changed words at a
passage's end can flip a third of the bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.llm.near_duplicates import document_key
from linkgroups.sources import storage

SHINGLE = 5
SIMILARITY = 0.8


def words(text: Column) -> Column:
    """Lower-case words of ``text`` without punctuation; an empty array for null."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", F.split(plain, " ")).otherwise(F.array().cast("array<string>"))


def simhash(window: Column) -> Column:
    """64-bit SimHash of an array of words, each weighted by its length."""
    hashed = F.transform(window, lambda w: F.struct(F.xxhash64(w).alias("h"), F.length(w).cast("long").alias("n")))

    def vote(bit: Column) -> Column:
        one = lambda x: F.call_function("shiftright", x["h"], bit).bitwiseAND(F.lit(1).cast("long")) == 1
        return F.aggregate(hashed, F.lit(0).cast("long"), lambda s, x: s + F.when(one(x), x["n"]).otherwise(-x["n"]))

    set_bit = lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda bits, bit: bits.bitwiseOR(F.when(vote(bit) > 0, set_bit(bit)).otherwise(F.lit(0).cast("long"))),
    )


def shingles(window: Column) -> Column:
    """Distinct five-word shingles of an array of words."""
    starts = F.sequence(F.lit(1), F.size(window) - (SHINGLE - 1))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(window, i, SHINGLE), " ")))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two shingle sets, each shingle weighted by its length."""
    weight = lambda s: F.aggregate(s, F.lit(0).cast("long"), lambda n, x: n + F.length(x))
    both = weight(F.array_intersect(a, b))
    return both / (weight(a) + weight(b) - both)


def rare_shingles(items: DataFrame) -> DataFrame:
    """``items`` with the hash of each of an item's rarest shingles, as ``shingle``.

    Together they weigh more than a window of similarity ``SIMILARITY`` can lack.
    """
    every = items.select("*", F.explode(shingles(F.col("item_words"))).alias("text"))
    every = every.select("item", "item_words", F.xxhash64("text").alias("shingle"), F.length("text").alias("weight"))
    counted = every.join(every.groupBy("shingle").agg(F.count("*").alias("n_items")), "shingle")
    item = Window.partitionBy("item", "item_words")
    rarer = item.orderBy("n_items", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("weight").over(rarer), F.lit(0))
    counted = counted.withColumns({"before": before, "total": F.sum("weight").over(item)})
    return counted.where(F.col("before") <= (1 - SIMILARITY) * F.col("total") + 1e-6).select("item", "item_words", "shingle")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    work_dir: str | None = None,
) -> DataFrame:
    """Every place where a document repeats a benchmark item.

    Returns ``(id, item, start, n_words, distance, similarity)``: the window's
    first word and length, the Hamming distance of the fingerprints and the
    shingle similarity, at least ``SIMILARITY``. Items of fewer than five words
    say too little to tell a leak from chance and match nothing, nor do null and
    empty texts. Repeated rows are reported once. Other columns are ignored.
    """
    items = items.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("item_words"))
    items = items.where(F.size("item_words") >= SHINGLE).distinct()

    hashed = lambda ws, at: F.xxhash64(*[F.get(ws, at + k) for k in range(SHINGLE)])
    at = F.explode(F.sequence(F.lit(0), F.size("item_words") - SHINGLE))
    anchors = items.select("item_words", at.alias("offset"))
    anchors = anchors.select(
        hashed(F.col("item_words"), F.col("offset")).alias("shingle"), "offset", F.size("item_words").alias("n_words")
    ).distinct()

    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")).where(F.size("words") >= SHINGLE)
    every = F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE), lambda i: hashed(F.col("words"), i))
    places = texts.select("id", F.posexplode(every).alias("place", "shingle")).join(anchors, "shingle")
    hits = places.select(F.col("id").alias("hit_id"), (F.col("place") - F.col("offset")).alias("begin"), "n_words").distinct()
    # Stored first, so that Spark knows how few there are and need not shuffle the texts.
    path = storage.new_run_dir(docs.sparkSession, "shared-shingles", work_dir)
    hits.write.parquet(path)
    found = texts.join(docs.sparkSession.read.parquet(path), F.col("id").eqNullSafe(F.col("hit_id")))
    # A copy cut off by the text's start or end gets the window that still fits.
    start = F.greatest(F.lit(0), F.least("begin", F.size("words") - F.col("n_words")))
    windows = found.select("id", start.alias("start"), "n_words", F.slice("words", start + 1, F.col("n_words")).alias("window"))
    windows = windows.distinct()

    rare = rare_shingles(items).withColumn("n_words", F.size("item_words"))
    parts = F.transform(shingles(F.col("window")), lambda s: F.xxhash64(s))
    near = windows.select("*", F.explode(parts).alias("shingle")).join(rare, ["n_words", "shingle"]).drop("shingle").distinct()
    scored = near.withColumn("similarity", weighted_similarity(shingles(F.col("window")), shingles(F.col("item_words"))))
    scored = scored.where(F.col("similarity") >= SIMILARITY)
    distance = F.bit_count(simhash(F.col("window")).bitwiseXOR(simhash(F.col("item_words"))))
    return scored.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "n_words", distance.alias("distance"), "similarity"
    )


def drop_leaked(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item, all columns kept.

    Other texts with the same id as a leaking one, or also without an id, stay.
    """
    spark = docs.sparkSession
    path = storage.new_run_dir(spark, "leaks")
    key = document_key(id_col, text_col)
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    leaks = find_leaks(keyed, items, id_col="key", text_col="text")
    # Stored first, so that Spark knows how few keys there are and need not shuffle the texts.
    leaks.select(F.col("key").alias("leaked key")).distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), key.eqNullSafe(F.col("leaked key")), "left_anti")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` found in ``documents``."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
