"""Pick the documents that read like good text, by importance resampling.

Two generative models count hashed words and word pairs: one over texts known to
be good, one over all texts. The ratio of the probabilities that they give a
document is its importance weight. Adding Gumbel noise to the logarithms and
keeping the k largest draws k documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.llm.word_hashes import Words, hash_words
from linkgroups.sources import storage

BUCKETS = 10_000

# So many ids of good texts are sent to all tasks; beyond that, the texts are shuffled to them once.
SENT_IDS = 1 << 21


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and neighbouring word pairs, and the text of each."""
    text = words.text_of
    pairs = words.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[1:]
    same = text[:-1] == text[1:]
    hashes = np.concatenate([words.hashes, pairs[same]])
    return ((hashes >> np.uint64(20)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[:-1][same]])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
        for words in hash_words(batch.column("text"), punctuation="split", lower=False):
            bucket, text = _grams(words)
            counts[0] += np.bincount(bucket, minlength=BUCKETS)
            counts[1] += np.bincount(bucket[good[words.first + text]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "n", "n_good"])


def fit_log_ratios(docs: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """For each bucket the logarithm of its probability in good text over that in all text.

    ``docs`` has ``id`` and ``text``. ``good_ids`` has the column ``good_id``; all
    of them are used. All zeros without good texts.
    """
    good = good_ids.where("good_id is not null").distinct()
    # Spark can't tell how few ids are left, and would shuffle all texts for them.
    good = F.broadcast(good) if good.count() <= SENT_IDS else good
    marked = docs.join(good, F.col("id") == F.col("good_id"), "left")
    marked = marked.select(F.col("good_id").isNotNull().alias("good"), "text")
    counted = marked.mapInArrow(_count_grams, "bucket long, n long, n_good long").groupBy("bucket")
    counts = np.zeros((2, BUCKETS))
    for bucket, n, n_good in counted.agg(F.sum("n"), F.sum("n_good")).collect():
        counts[:, bucket] = n, n_good
    if not counts[1].any():
        return np.zeros(BUCKETS)
    raw, target = np.log(counts + 1) - np.log(counts.sum(axis=1, keepdims=True) + BUCKETS)
    return target - raw


def log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    """Logarithm of a text's importance weight; 0 for null and empty texts."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for words in hash_words(texts, punctuation="split", lower=False):
            bucket, of = _grams(words)
            n = len(words.bounds) - 1
            out[words.first : words.first + n] = np.bincount(of, log_ratios[bucket], minlength=n)
        return pa.array(out)

    return weigh(text)


def gumbel_noise(*keys: str) -> Column:
    """Standard Gumbel noise that depends on the columns ``keys`` alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit("resample")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest of ``column``, found by counting ever finer ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = F.floor((F.col(column) - low) / (high - low) * 1000)
        ranges = values.where(F.col(column).between(low, high)).groupBy(step.alias("step"))
        for _, n, least, most in sorted(ranges.agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True):
            low, high = least, most
            if k <= n:
                break
            k -= n
    return low


def resample(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", work_dir: str | None = None
) -> tuple[DataFrame, np.ndarray, float]:
    """Weigh all documents and draw as many as are expected to be good.

    ``labels`` has the id column and ``quality`` (1 for good). A document counts
    as good in full from weight 1 on, below that by its weight; the sum is the
    number of documents drawn. Texts that tell nothing are thus not turned away.

    Returns the scores ``(id, log_weight, sort_key, kept)``, one row per document,
    and the model: the buckets' log ratios and the least ``sort_key`` that is kept.
    Without good labels every document is kept. Repeated rows are scored alike,
    different texts without an id each by their own luck; empty and null texts weigh 1. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    good = labels.where("quality = 1").select(F.col(id_col).alias("good_id"))
    ratios = fit_log_ratios(texts, good)
    path = storage.new_run_dir(spark, "resample", work_dir)
    weighed = texts.select("id", log_weight(F.col("text"), ratios).alias("log_weight"), gumbel_noise("id", "text").alias("noise"))
    weighed.select("id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("sort_key")).write.parquet(path)
    scores = spark.read.parquet(path)
    drawn = round(scores.agg(F.sum(F.exp(F.least(F.lit(0.0), F.col("log_weight"))))).first()[0] or 0)
    least = kth_largest(scores, "sort_key", drawn) if drawn and ratios.any() else float("-inf")
    return scores.withColumnRenamed("id", id_col).withColumn("kept", F.col("sort_key") >= least), ratios, least


def keep_good(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`resample` draws, all columns kept."""
    _, ratios, least = resample(docs, labels, id_col=id_col, text_col=text_col)
    noise = gumbel_noise(id_col, text_col)
    return docs.where(log_weight(F.col(text_col), ratios) + noise >= least)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh all ``documents`` against those that ``labels`` calls good."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))[0]
