"""Group documents that are exact or near copies of one another.

Texts are compared by the weighted Jaccard similarity of their five-word shingles,
weighted by term frequency and inverse document frequency. Improved consistent
weighted sampling draws samples that two texts share with that probability;
texts that agree in a band of samples are candidates, and their similarity is then
computed from the whole texts. Shingles can also be common because a text has very
many copies, so samples and similarity are computed without document frequencies too.

A band's group can be large, so texts are compared by their samples first, which are
short and show about how similar two texts are. Only likely copies are compared in full:
first each text with its bands' leaders. Connected components join these links, and then
only members of a band that are still in different classes are compared with each other.
Most of these have too many shingles of their own to be a copy of anything else; counting
the shingles that no other text has shows that without looking at pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.llm.word_hashes import hash_shingles, hash_words, mix
from linkgroups.plans.components import connected_components
from linkgroups.sources import storage

SHINGLE = 5
SIMILARITY = 0.8

# A pair at SIMILARITY agrees in some band with probability 1 - (1 - 0.8**5)**25, over 0.9999.
BANDS = 25
ROWS = 5
SAMPLES = BANDS * ROWS

# Members of a band whose samples one row holds for comparison, about 1 MB; larger groups take several rows.
BLOCK = 2048

# The most similar partners of a text, which are compared before all others.
PARTNERS = 8

# Pairs of texts that one task compares.
TASK_PAIRS = 4096

# So many node numbers, 32 MB, are sent to all tasks; beyond that, texts are shuffled to them.
SENT_NODES = 1 << 22

# Shingles in more than this share of all documents weigh less.
COMMON = 0.01
COUNTERS = 1 << 18

_ID_BITS = np.uint64(40)
_ID_MASK = np.uint64((1 << 40) - 1)


def _shingle_counts(texts: pa.Array):
    """Chunks of (first text, number of texts, text of each distinct shingle, its 40-bit hash, its count)."""
    for words in hash_words(texts):
        hashes, text = hash_shingles(words, SHINGLE)
        keys, counts = np.unique((text.astype(np.uint64) << _ID_BITS) | (hashes >> np.uint64(24)), return_counts=True)
        yield words.first, len(words.bounds) - 1, (keys >> _ID_BITS).astype(np.int64), keys & _ID_MASK, counts


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by shingle counter, from 1 for rare shingles down to 0.05.

    Shingles share ``COUNTERS`` counters. That adds a small share of the documents to
    each frequency, whatever their number, so only frequencies over ``COMMON`` count.
    """

    def count(batches):
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, _, shingles, _ in _shingle_counts(batch.column("text")):
                seen += np.bincount(_counter(shingles), minlength=COUNTERS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["counter", "n"])

    total = texts.count()
    counted = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    weights = np.ones(COUNTERS)
    for counter, n in counted.where(F.col("n") > COMMON * total).collect():
        weights[counter] = max(0.05, np.log(n / total) / np.log(COMMON))
    return weights


def _sample(n: int, text: np.ndarray, shingles: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples for each of ``n`` texts; 0 only for texts without words.

    Each shingle competes for one of the samples, chosen by its hash, so the work
    does not grow with their number. A sample without shingles is taken over from
    another one, in an order that is the same for all texts.
    """
    bits = [mix(shingles * np.uint64(2) + np.uint64(k)) for k in (1, 3, 5)]
    low = lambda x: ((x & np.uint64(0xFFFFFFFF)).astype(np.float64) + 0.5) / 2**32
    high = lambda x: ((x >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32
    r = -np.log(low(bits[0]) * high(bits[0]))
    log_c = np.log(-np.log(low(bits[1]) * high(bits[1])))
    beta = low(bits[2])
    t = np.floor(np.log(weight) / r + beta)
    score = log_c - r * (t - beta + 1)
    cell = text * SAMPLES + ((bits[2] >> np.uint64(32)) % np.uint64(SAMPLES)).astype(np.int64)
    order = np.lexsort((score, cell))
    cell = cell[order]
    best = order[np.append(True, cell[1:] != cell[:-1])] if len(cell) else order
    out = np.zeros(n * SAMPLES, np.uint64)
    out[np.unique(cell)] = mix(shingles[best] + t[best].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    out = out.reshape(n, SAMPLES)
    drawn = out.copy()
    open_rows = np.flatnonzero((out == 0).any(1) & (out != 0).any(1))
    for turn in range(1, 8 * SAMPLES):
        if not len(open_rows):
            break
        donor = (mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(turn << 20)) % np.uint64(SAMPLES)).astype(np.int64)
        part = out[open_rows]
        part = np.where(part == 0, drawn[open_rows][:, donor], part)
        out[open_rows] = part
        open_rows = open_rows[(part == 0).any(1)]
    for row in open_rows:
        out[row, out[row] == 0] = drawn[row].max()
    return out


def sketch(text: Column, weights: np.ndarray) -> Column:
    """``(bands, samples, plain, weighted)``: hashes of a text's bands of samples, one byte of each sample, and its size.

    Drawn by term frequency alone and, for texts with common shingles, once more with
    ``weights``. Without common shingles the second half of ``samples`` is zero.
    ``bands`` is null for texts without words. The size is the number of shingles,
    and the sum of their weights.
    """

    @F.arrow_udf("struct<bands: array<long>, samples: binary, plain: double, weighted: double>")
    def draw(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(texts), 2, BANDS), np.int64)
        short = np.zeros((len(texts), 2, SAMPLES), np.uint8)
        sizes = np.zeros((2, len(texts)))
        for first, n, text, shingles, counts in _shingle_counts(texts):
            weight = weights[_counter(shingles)]
            sizes[:, first : first + n] = [np.bincount(text, x, minlength=n) for x in (counts, counts * weight)]
            # Without common shingles, both kinds of samples are the same.
            common = (np.bincount(text, weight < 1, minlength=n) > 0)[text]
            weighted = text[common], shingles[common], (counts * weight)[common]
            for kind, drawn_from in enumerate([(text, shingles, counts), weighted]):
                samples = _sample(n, *drawn_from)
                short[first : first + n, kind] = samples >> np.uint64(56)
                samples = samples.reshape(n, BANDS, ROWS)
                band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
                for row in range(ROWS):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + samples[:, :, row])
                out[first : first + n, kind] = np.where(samples[:, :, 0] == 0, np.uint64(0), band).view(np.int64)
        out = out.reshape(len(texts), 2 * BANDS)
        offsets = pa.array(np.append(0, np.cumsum((out != 0).sum(1))), pa.int32())
        found = pa.ListArray.from_arrays(offsets, pa.array(out[out != 0]), mask=pa.array(out[:, 0] == 0))
        ends = np.arange(len(texts) + 1, dtype=np.int32) * (2 * SAMPLES)
        kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(short)])
        return pa.StructArray.from_arrays([found, kept, *map(pa.array, sizes)], ["bands", "samples", "plain", "weighted"])

    return draw(text)


def _unpack(samples: pa.Array) -> np.ndarray:
    """Samples of several texts as an array ``(text, kind, sample)``."""
    flat = np.frombuffer(b"".join(samples.to_pylist()), np.uint8).reshape(len(samples), 2, SAMPLES).copy()
    plain = ~flat[:, 1].any(1)
    flat[plain, 1] = flat[plain, 0]
    return flat


def _least_share(samples: np.ndarray) -> np.ndarray:
    """The share of equal samples under which a text's partner can't be a copy.

    Four standard deviations below ``SIMILARITY``. Short texts have few different samples, so theirs is low.
    """
    ordered = np.sort(samples[:, 0], 1)
    different = 1 + (ordered[:, 1:] != ordered[:, :-1]).sum(1)
    return SIMILARITY - 4 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / different)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two texts, null if it is too low for copies."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = _unpack(left), _unpack(right)
        share = (left == right).mean(2).max(1)
        return pa.array(share, mask=share < np.minimum(_least_share(left), _least_share(right)))

    return compare(a, b)


def similarity(a: Column, b: Column, weights: np.ndarray) -> Column:
    """Weighted Jaccard similarity of two texts' shingles.

    The larger of the values with and without document frequencies: shingles that
    are common only because a text has many near copies must not hide these.
    """

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left))
        for at in range(0, len(left), 32):
            sides = []
            for side in (left.slice(at, 32), right.slice(at, 32)):
                parts = [((text + first).astype(np.uint64) << _ID_BITS | s, n) for first, _, text, s, n in _shingle_counts(side)]
                sides.append([np.concatenate(x) for x in zip(*parts, strict=True)])
            keys, place = np.unique(np.concatenate([sides[0][0], sides[1][0]]), return_inverse=True)
            counts = np.zeros((2, len(keys)))
            split = len(sides[0][0])
            counts[0, place[:split]], counts[1, place[split:]] = sides[0][1], sides[1][1]
            pair, weight = (keys >> _ID_BITS).astype(np.int64), weights[_counter(keys & _ID_MASK)]
            less, more, size = counts.min(0), counts.max(0), len(left.slice(at, 32))
            total = lambda x, pair=pair, size=size: np.bincount(pair, x, minlength=size)
            share = [total(less * w) / np.maximum(total(more * w), 1e-9) for w in (1.0, weight)]
            out[at : at + size] = np.maximum(*share)
        return pa.array(out)

    return compare(a, b)


def shared_sizes(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(node, sizes)`` of texts ``(node, text, plain, weighted)``: what limits their similarity to one another.

    ``sizes`` has the number of shingles, the number of those that some other of the texts
    has too, and both once more by weight. Only sums of shingles are shuffled, no pairs.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            for first, _, text, shingles, counts in _shingle_counts(batch.column("text")):
                weighted = counts * weights[_counter(shingles)]
                columns = [nodes[first + text], shingles.astype(np.int64), counts.astype(np.float32), weighted.astype(np.float32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "shingle", "plain", "weighted"])

    kinds = ("plain", "weighted")
    shingles = texts.select("node", "text").mapInArrow(spread, "node long, shingle long, plain float, weighted float")
    once = shingles.groupBy("shingle").agg(F.count("*").alias("texts"), *(F.min(c).alias(c) for c in ("node", *kinds))).where("texts = 1")
    own = once.groupBy("node").agg(*(F.sum(kind).alias(f"own_{kind}") for kind in kinds))
    sizes = [size for kind in kinds for size in (F.col(kind), F.col(kind) - F.coalesce(f"own_{kind}", F.lit(0.0)))]
    return texts.select("node", *kinds).join(own, "node", "left").select("node", F.array(*sizes).alias("sizes"))


def _most_alike(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The highest similarity that a text can have to each of ``others``, from their ``shared_sizes``."""
    shared = np.minimum(one[1::2], others[:, 1::2])
    return (shared / np.maximum(one[::2] + others[:, ::2] - shared, 1e-9)).max(1)


def _compare_blocks(closest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Likely copies ``(low, high, share)`` of different classes, from rows that hold the members of a block.

    All of them, or only the ``closest`` one of each text that waits for a partner.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("members")
            ends = blocks.offsets.to_numpy() - blocks.offsets[0].as_py()
            waiting, node, group, samples, sizes = blocks.flatten().flatten()
            waiting, node, group = (x.to_numpy(zero_copy_only=False) for x in (waiting, node, group))
            samples = _unpack(samples)
            sizes = sizes.flatten().to_numpy().reshape(len(node), 4)
            least = _least_share(samples)
            found = [np.zeros((3, 0))]
            for begin, end in itertools.pairwise(ends):
                mine = begin + np.flatnonzero(waiting[begin:end])
                others = begin + np.flatnonzero(~waiting[begin:end])
                for one in mine:
                    rest = others[group[others] != group[one]]
                    # Sizes are sums of 32-bit numbers, so a little less than SIMILARITY may be just that.
                    rest = rest[_most_alike(sizes[one], sizes[rest]) >= SIMILARITY - 1e-4]
                    share = (samples[rest] == samples[one]).mean(2).max(1)
                    likely = np.flatnonzero(share >= np.minimum(least[rest], least[one]))
                    if closest and len(likely):
                        likely = likely[[np.argmax(share[likely])]]
                    found.append(np.stack([np.full(len(likely), one), rest[likely], share[likely]]))
            one, other, share = np.concatenate(found, 1)
            one, other = node[one.astype(int)], node[other.astype(int)]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other)), pa.array(share)], ["low", "high", "share"])

    return compare


def join_copies(
    nodes: DataFrame, copies: Callable[[DataFrame], DataFrame], sizes_of: Callable[[DataFrame], DataFrame], work_dir: str
) -> DataFrame:
    """``(component, node)`` of texts joined by links between copies, from ``(node, bands, samples)``.

    ``copies`` keeps those of the pairs ``(low, high)`` that are copies, and ``sizes_of``
    gives the ``shared_sizes`` of some nodes. Each text is first compared with the leaders
    of its bands. After that, texts are compared that share a band and are still in
    different classes: each with its ``PARTNERS`` most similar ones, and then all likely
    pairs whose classes still differ.

    A band's members outside its leader's class are compared with all of its members in
    blocks, so that no task gathers a large group.
    """
    spark = nodes.sparkSession
    samples = nodes.select("node", "samples")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    def in_several_classes(members: DataFrame, labels: DataFrame) -> DataFrame:
        """Members ``(band, node, leader, size, class, main)`` of the bands that have more than one class."""
        classed = members.join(labels, "node", "left").select("band", "node", "leader", F.coalesce("component", "node").alias("class"))
        of_leader = F.max(F.when(F.col("node") == F.col("leader"), F.col("class")))
        bands = classed.groupBy("band").agg(
            F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"),
            F.coalesce(of_leader, F.min("class")).alias("main"),
        )
        return classed.join(bands.where("low != high").select("band", "size", "main"), "band")

    def likely_copies(mixed: DataFrame, described: DataFrame, closest: bool) -> DataFrame:
        """Likely copies ``(low, high, share)`` in different classes of a band."""
        outside = mixed.where("class != main")
        waits = outside.groupBy("band").agg(F.count("*").alias("waiting"))
        blocks = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
        place = lambda size: F.pmod(F.xxhash64("node"), blocks(size)).cast("int")
        every = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
        sides = [
            outside.join(waits, "band").select("band", place("waiting").alias("row"), every("size").alias("column"), F.lit(True).alias("waits"), "node", "class"),
            mixed.join(waits, "band").select("band", every("waiting").alias("row"), place("size").alias("column"), F.lit(False).alias("waits"), "node", "class"),
        ]
        dealt = sides[0].unionByName(sides[1]).join(described, "node")
        dealt = dealt.groupBy("band", "row", "column").agg(F.collect_list(F.struct("waits", "node", "class", "samples", "sizes")).alias("members"))
        return dealt.select("members").mapInArrow(_compare_blocks(closest), "low long, high long, share double").distinct()

    # A text's two kinds of samples can agree in a band.
    rows = nodes.select("node", F.explode(F.array_distinct("bands")).alias("band"))
    leaders = rows.groupBy("band").agg(F.count("*").alias("size"), F.min("node").alias("leader")).where("size > 1")
    members = stored(rows.join(stored(leaders, "leaders"), "band"), "members")
    led = members.where("leader < node").select(F.col("leader").alias("low"), F.col("node").alias("high")).distinct()
    led = led.join(samples.select(F.col("node").alias("low"), F.col("samples").alias("low_samples")), "low")
    led = led.join(samples.select(F.col("node").alias("high"), F.col("samples").alias("high_samples")), "high")
    led = led.select("low", "high", likeness(F.col("low_samples"), F.col("high_samples")).alias("share"))
    led = stored(led.where("share is not null").select("low", "high"), "led")
    links = stored(copies(led), "links")
    labels = connected_components(links, "low", "high", work_dir=work_dir)

    # The only pair of a band of two has been compared by its samples.
    mixed = stored(in_several_classes(members.where("size > 2"), labels), "mixed")
    share = lambda k: F.get("sizes", k + 1) / F.get("sizes", k)
    # No text can be a copy of one whose own shingles make up too much of it.
    can_have_copies = F.greatest(share(F.lit(0)), share(F.lit(2))) >= SIMILARITY - 1e-4
    described = stored(sizes_of(mixed.select("node").distinct()).where(can_have_copies).join(samples, "node"), "described")
    mixed = mixed.select("band", "node", "leader").join(described.select("node"), "node", "left_semi")
    mixed = stored(in_several_classes(mixed, labels), "possible")

    pairs = likely_copies(mixed, described, closest=True).join(led, ["low", "high"], "left_anti")
    pairs = pairs.withColumn("place", F.row_number().over(Window.partitionBy("high").orderBy(F.desc("share"), "low")))
    closest = stored(pairs.where(F.col("place") <= PARTNERS).select("low", "high"), "closest")
    found = stored(copies(closest), "closest-links")
    if not found.isEmpty():
        links = links.unionByName(found)
        labels = connected_components(links, "low", "high", work_dir=work_dir)
        mixed = stored(in_several_classes(mixed.select("band", "node", "leader"), labels), "still-mixed")

    pairs = likely_copies(mixed, described, closest=False).select("low", "high")
    others = stored(pairs.join(led.unionByName(closest), ["low", "high"], "left_anti"), "others")
    found = stored(copies(others), "others-links")
    if not found.isEmpty():
        labels = connected_components(links.unionByName(found), "low", "high", work_dir=work_dir)
    for name in ("leaders", "members", "led", "mixed", "described", "possible", "closest", "still-mixed", "others"):
        storage.remove_own_dir(spark, f"{work_dir}/{name}")
    return labels


def group_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", work_dir: str | None = None
) -> DataFrame:
    """The group of every document: ``(id, class_id, text_key)``, one row per input row.

    ``class_id`` is the smallest id in the group. Equal texts are always in one
    group; null texts count as empty, and texts without words are grouped only
    with their exact copies. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = storage.new_run_dir(spark, "near-duplicates", work_dir)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("text_key"))
    weights = shingle_weights(texts)

    texts.select("id", "text_key").write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    keys.groupBy("text_key").agg(F.min("id").alias("first_id")).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    # One row of each distinct text; rows that repeat both id and text come several times.
    first = nodes.select(F.col("text_key").alias("node_key"), "first_id", "node")
    same = (F.col("text_key") == F.col("node_key")) & F.col("id").eqNullSafe(F.col("first_id"))
    texts.join(first, same).select("node", "text", sketch(F.col("text"), weights).alias("sketch")).write.parquet(f"{path}/texts")
    whole = spark.read.parquet(f"{path}/texts")
    if whole.count() > nodes.count():
        whole = whole.dropDuplicates(["node"])

    def texts_of(some: DataFrame, count: int) -> DataFrame:
        """The texts of at most ``count`` nodes, without a shuffle of all others if they are few."""
        return whole.join(F.broadcast(some) if count <= SENT_NODES else some, "node", "left_semi")

    def copies(pairs: DataFrame) -> DataFrame:
        # Pairs are far smaller than the work they stand for.
        count, stored = pairs.count(), pairs
        pairs = pairs.repartition(1 + count // TASK_PAIRS)
        for end in ("low", "high"):
            # Only texts that are compared are sent to their pairs.
            needed = texts_of(stored.select(F.col(end).alias("node")).distinct(), count)
            pairs = pairs.join(needed.select(F.col("node").alias(end), F.col("text").alias(f"{end}_text")), end)
        links = pairs.withColumn("similarity", similarity(F.col("low_text"), F.col("high_text"), weights))
        return links.where(F.col("similarity") >= SIMILARITY).select("low", "high")

    def sizes_of(some: DataFrame) -> DataFrame:
        return shared_sizes(texts_of(some, some.count()).select("node", "text", "sketch.plain", "sketch.weighted"), weights)

    sketched = whole.where("sketch.bands is not null").select("node", "sketch.bands", "sketch.samples")
    labels = join_copies(sketched, copies, sizes_of, path)

    classed = nodes.select("node", "text_key", "first_id").join(labels, "node", "left")
    classed = classed.withColumn("component", F.coalesce("component", "node"))
    smallest = classed.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classed.join(smallest, "component").select("text_key", "class_id").write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    return keys.join(classes, "text_key").select(F.col("id").alias(id_col), "class_id", "text_key")


def document_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart even if ids are null or repeated: id and text. Null ids come last."""
    text_key = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), text_key.alias("text_key"))


def keep_one(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of copies, the one with the smallest id, all columns kept.

    Different texts with the same id, or without one, are different documents.
    """
    spark = docs.sparkSession
    key = document_key(id_col, text_col)
    groups = group_copies(docs.select(key.alias("key"), F.col(text_col).alias("text")), id_col="key", text_col="text")
    path = storage.new_run_dir(spark, "copies")
    # Stored first, so that Spark knows how few rows there are and need not shuffle the texts.
    groups.where(~F.col("key").eqNullSafe(F.col("class_id"))).select(F.col("key").alias("extra key")).distinct().write.parquet(path)
    kept = docs.join(spark.read.parquet(path), key.eqNullSafe(F.col("extra key")), "left_anti")
    sizes = groups.agg(F.count("*"), F.count_distinct("key")).first()
    # Only rows that repeat both id and text can still be copies of a row that stays.
    return kept if sizes[0] == sizes[1] else kept.withColumn("document key", key).dropDuplicates(["document key"]).drop("document key")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the copies among all ``documents``."""
    return group_copies(table(spark, tables_dir, "documents")).select("doc_id", "class_id")
