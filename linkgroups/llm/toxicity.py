"""Score texts for toxicity, learning from toxic examples and unlabelled text.

Only confirmed toxic documents carry information in most collections; a missing
label says nothing. The classifier is therefore trained with the non-negative
positive-unlabelled risk: the loss of calling unlabelled text harmless, less the
part of it that the toxic share of that text accounts for, and never below zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.llm.word_hashes import hash_words

BUCKETS = 1 << 20

# The classifier is fitted on at most so many toxic and unlabelled documents.
TOXIC_SAMPLE = 10_000
UNLABELLED_SAMPLE = 15_000

# Words kept as features: those most tied to toxic examples, if tied beyond chance.
FEATURES = 256
LEAST_Z = 4.5

TOXIC_FROM = 0.7


class Classifier(NamedTuple):
    """A logistic model over the presence of hashed words."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _buckets(texts: pa.Array):
    for words in hash_words(texts, punctuation="drop"):
        yield words, (words.hashes >> np.uint64(44)).astype(np.int64)


def word_buckets(text: Column) -> Column:
    """The distinct word buckets of a text."""

    @F.arrow_udf("array<int>")
    def find(texts: pa.Array) -> pa.Array:
        out: list[np.ndarray] = []
        for words, bucket in _buckets(texts):
            out += [np.unique(bucket[a:b]).astype(np.int32) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        return pa.array(out, pa.list_(pa.int32()))

    return find(text)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, *, steps: int = 600, rate: float = 0.05) -> Classifier:
    """Train on lists of word buckets; ``prior`` is the toxic share of unlabelled text."""
    if not toxic or not unlabelled:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    seen = [np.bincount(np.concatenate(part), minlength=BUCKETS) / len(part) for part in (toxic, unlabelled)]
    both = (seen[0] * len(toxic) + seen[1] * len(unlabelled)) / (len(toxic) + len(unlabelled))
    spread = np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(unlabelled)))
    z = np.abs(seen[0] - seen[1]) / np.maximum(spread, 1e-12)
    chosen = np.argsort(-z, kind="stable")[:FEATURES]
    chosen = np.sort(chosen[z[chosen] >= LEAST_Z])

    def matrix(part: list[np.ndarray]) -> np.ndarray:
        x = np.ones((len(part), len(chosen) + 1), np.float32)
        for row, words in zip(x, part, strict=True):
            row[:-1] = np.isin(chosen, words, assume_unique=True)
        return x

    p, u = matrix(toxic), matrix(unlabelled)
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior)) if 0 < prior < 1 else 0.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        fp, fu = p @ w, u @ w
        harmless = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        calls_p, calls_u = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        grad = (calls_u @ u) / len(u) - prior * (calls_p @ p) / len(p)
        grad = prior * ((calls_p - 1) @ p) / len(p) + grad if harmless >= 0 else -grad
        grad[:-1] += 1e-4 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w = w - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Classifier(chosen, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Fit a classifier on ``docs``, of which ``labels`` marks some ``toxic`` (1).

    The toxic share of unlabelled text is taken from all labels. Documents are
    chosen by the hash of their id. Without toxic examples every text gets the
    same score.
    """
    spark_id = F.col(id_col).alias("id")
    share = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    order = [F.xxhash64("id"), "id"]
    toxic = labels.where("toxic = 1").select(spark_id, F.lit(True).alias("is_toxic")).distinct().orderBy(*order).limit(TOXIC_SAMPLE)
    other = docs.select(F.col(id_col).alias("id"), F.lit(False).alias("is_toxic")).orderBy(*order).limit(UNLABELLED_SAMPLE)
    sample = F.broadcast(toxic.unionByName(other).where("id is not null"))
    rows = docs.select(spark_id, F.col(text_col).alias("text")).join(sample, "id")
    parts: dict[bool, list[np.ndarray]] = {True: [], False: []}
    found = rows.select("is_toxic", word_buckets(F.col("text")).alias("words")).toArrow()
    for is_toxic, words in zip(found["is_toxic"].to_pylist(), found["words"], strict=True):
        parts[is_toxic].append(words.values.to_numpy())
    return fit(parts[True], parts[False], share)


def toxicity(text: Column, model: Classifier) -> Column:
    """Score of a text from 0 to 1; null and empty texts score as texts without any telling word."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        value = np.full(len(texts), model.bias)
        feature = np.full(BUCKETS, -1, np.int32)
        feature[model.buckets] = np.arange(len(model.buckets))
        for words, bucket in _buckets(texts):
            hit = np.flatnonzero(feature[bucket] >= 0)
            text = np.searchsorted(words.bounds, hit, "right") - 1
            once = np.unique(text * FEATURES + feature[bucket[hit]])
            np.add.at(value, words.first + once // FEATURES, model.weights[once % FEATURES])
        return pa.array(1 / (1 + np.exp(-value)))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure on: a third, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``, learning only from those that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    learn = ~held_out(F.col("doc_id"))
    model = train(docs.where(learn), labels.where(learn))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
