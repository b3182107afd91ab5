"""Pack tokenized documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. Rests are
packed by minimum bin slack: for each sequence, subset sums over the lengths still
to be packed are kept as the bits of an integer, and the multiset of lengths that
comes closest to the free space is read back from them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.sources import storage

SEQUENCE = 2048
END_OF_TEXT = 1

# Pieces packed together. Each group leaves about one sequence partly empty.
GROUP = 4096

PIECES = "id {id}, start long, length long, ids_crc32 long, doc_tokens long"


class TokenCache(dict):
    """Token ids of words, as little-endian 32-bit integers, encoded on first use.

    The tokenizer splits at white space first, so a text's ids are those of its
    words in a row. Emptied when full.
    """

    # About 200 MB of words.
    LIMIT = 1_000_000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and not word.islower() and (lower := word.lower()) != word:
            ids = self[lower]
        elif word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            encoded = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)
            ids = np.array(encoded[0].ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self.LIMIT:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=1)
def _cache(tokenizer_json: str) -> TokenCache:
    # Kept by a worker process from task to task.
    return TokenCache(tokenizer_json)


def cut_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Pieces of at most ``SEQUENCE`` tokens of each document of ``(id, text)``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(shared.value)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column("text")):
                ids = cache.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * SEQUENCE):
                    piece = ids[at : at + 4 * SEQUENCE]
                    rows.append((row, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            if rows:
                row, *rest = map(pa.array, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), *rest], ["id", "start", "length", "ids_crc32", "doc_tokens"]
                )

    return docs.mapInArrow(cut, PIECES.format(id=docs.schema["id"].dataType.simpleString()))


def fill(counts: np.ndarray, room: int) -> list[int]:
    """The lengths, each used at most ``counts[length]`` times, whose sum comes closest to ``room`` from below."""
    if room <= 0:
        return []
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, times = min(int(counts[length]), room // length), 1
        while left and not sums >> room:
            # Multiples 1, 2, 4, ... reach every count with few steps.
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= (sums << (length * times)) & mask
            left -= times
            times *= 2
        if sums >> room:
            break
    total, used = sums.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used += [length] * times
            total -= length * times
    return used


def pack_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each of ``lengths``."""
    counts = np.bincount(lengths, minlength=SEQUENCE + 1)
    waiting = np.argsort(lengths, kind="stable")
    top = np.cumsum(counts)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number, largest = 0, SEQUENCE
    while True:
        while largest and not counts[largest]:
            largest -= 1
        if not largest:
            return sequence, offset
        counts[largest] -= 1
        at = 0
        others = fill(counts, SEQUENCE - largest)
        for length in others:
            counts[length] -= 1
        for length in [largest, *others]:
            top[length] -= 1
            piece = waiting[top[length]]
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1


def pack(
    docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text", work_dir: str | None = None
) -> DataFrame:
    """Assign every token of every document to a place in a sequence.

    Each document gets an end-of-text token. Returns one row per piece: id,
    ``start`` and ``length`` in the document's tokens, ``ids_crc32`` of the ids,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Null and empty
    texts are one end-of-text token; repeated rows are packed one by one; other
    columns are ignored.
    """
    spark = docs.sparkSession
    path = storage.new_run_dir(spark, "packing", work_dir)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Stored, so that texts are tokenized only once.
    cut_documents(texts, tokenizer_json).write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = pieces.count() // GROUP + 1

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "start", "ids_crc32"], kind="stable", ignore_index=True)
        number, offset = pack_lengths(group["length"].to_numpy())
        return group.assign(sequence_id=group["pack"] * (1 << 32) + number, offset=offset).drop(columns="pack")

    schema = PIECES.format(id=texts.schema["id"].dataType.simpleString()) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))
    return dealt.groupBy("pack").applyInPandas(pack_group, schema).withColumnRenamed("id", id_col)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents``."""
    return pack(table(spark, tables_dir, "documents"), read_tokenizer())
