"""Near duplicates, packing, personal data, quality and toxicity on small made-up rows."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkgroups.llm import decontaminate, near_duplicates, packing, personal_data, quality, toxicity
from linkgroups.llm.boosting import fit_trees


def prose(seed, n, letters="abcdefghiklmnoprstu"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(n))


def test_near_duplicates(spark):
    base = prose(1, 300).split()
    edited = lambda *at: " ".join("changed" if i in at else w for i, w in enumerate(base))
    half = " ".join(base[:150]) + " " + prose(2, 150)
    texts = [" ".join(base), edited(40), edited(200, 250), half, prose(3, 300), None, "", "...", "one", "one", " ".join(base)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash")], "doc_id long, text string, node string")
    groups = {r[0]: r[1] for r in near_duplicates.group_copies(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8, 10: 0}
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.collect()) == [0, 3, 4, 5, 7, 8]
    assert near_duplicates.group_copies(docs.limit(0)).count() == 0


def test_copies_that_make_up_most_of_the_table_share_bands(spark):
    base = prose(1, 3000).split()
    draw = random.Random(4)
    texts = [" ".join(base)]
    for i in range(60):
        at = set(draw.sample(range(0, 3000, 5), 60))
        texts.append(" ".join(f"changed{i}x{k}" if k in at else w for k, w in enumerate(base)))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *(prose(1000 + i, 60) for i in range(10))])], "doc_id long, text string")
    weights = near_duplicates.shingle_weights(docs)
    original, *copies = docs.where("doc_id <= 60").orderBy("doc_id").select(near_duplicates.sketch(F.col("text"), weights).alias("sketch")).select("sketch.bands").collect()
    assert all(set(original[0]) & set(copy[0]) for copy in copies)


def test_every_pair_of_classes_in_a_band_is_compared(spark, scratch):
    # One band of 80 texts in chains of three, which only links between neighbours hold together.
    samples = bytearray(2 * near_duplicates.SAMPLES)
    rows = [(i, [7], samples) for i in range(80)] + [(i, [8], samples) for i in (100, 101)]
    nodes = spark.createDataFrame(rows, "node long, bands array<long>, samples binary")
    neighbours = (F.abs(F.col("low") - F.col("high")) == 1) & (F.floor(F.col("low") / 3) == F.floor(F.col("high") / 3))
    seen = []

    def copies(pairs):
        seen.extend((r["low"], r["high"]) for r in pairs.collect())
        return pairs.where(neighbours)

    all_shared = lambda some: some.withColumn("sizes", F.array(*[F.lit(1.0)] * 4))
    labels = near_duplicates.join_copies(nodes, copies, all_shared, scratch).collect()
    components = {i: i for i in (*range(80), 100, 101)} | {r["node"]: r["component"] for r in labels}
    assert components == {i: i // 3 * 3 for i in range(80)} | {100: 100, 101: 100}
    assert len(seen) == len(set(seen))


def test_a_text_alone_in_its_band_has_no_group(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates.storage, "remove_own_dir", lambda *_: None)
    samples = bytearray(2 * near_duplicates.SAMPLES)
    # Both kinds of samples of the first text agree in band 7.
    nodes = spark.createDataFrame([(1, [7, 7], samples), (2, [8, 9], samples), (3, [9], samples)], "node long, bands array<long>, samples binary")
    all_shared = lambda some: some.withColumn("sizes", F.array(*[F.lit(1.0)] * 4))
    labels = near_duplicates.join_copies(nodes, lambda pairs: pairs, all_shared, scratch).collect()
    assert {r["node"]: r["component"] for r in labels} == {2: 2, 3: 2}
    members = spark.read.parquet(f"{scratch}/members").select("band", "node").collect()
    assert sorted(map(tuple, members)) == [(9, 2), (9, 3)]


def test_shared_shingles_limit_the_similarity(spark):
    # Made-up texts: one family of copies with edits of their own, and a text of repeated words.
    base = prose(11, 60).split()
    draw = random.Random(12)
    texts = [" ".join(f"own{i}" if draw.random() < i / 200 else w for w in base) for i in range(12)] + ["a b c d e " * 9]
    nodes = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    weights = near_duplicates.shingle_weights(nodes)
    sketched = nodes.withColumn("sketch", near_duplicates.sketch(F.col("text"), weights)).select("node", "text", "sketch.plain", "sketch.weighted")
    sizes = {r["node"]: np.array(r["sizes"]) for r in near_duplicates.shared_sizes(sketched, weights).collect()}
    ends = [nodes.select(F.col("node").alias(a), F.col("text").alias(f"{a}_text")) for a in ("low", "high")]
    pairs = ends[0].join(ends[1], F.col("low") < F.col("high"))
    pairs = pairs.select("low", "high", near_duplicates.similarity(F.col("low_text"), F.col("high_text"), weights).alias("s")).collect()
    limits = [near_duplicates._most_alike(sizes[low], sizes[high][None])[0] for low, high, _ in pairs]
    assert all(limit >= s - 1e-4 for limit, (_, _, s) in zip(limits, pairs, strict=True))
    assert min(limits) < 0.8


def test_near_all_pairs_of_copies_are_joined(spark):
    # Made-up texts: families of edited copies, some of them without their original.
    draw = random.Random(8)
    texts = []
    for family in range(40):
        base = prose(500 + family, draw.choice([12, 40, 150, 400])).split()
        for copy in range(draw.randint(1, 8)):
            words = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 60))):
                words[draw.randrange(len(words))] = f"edit{copy}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_copies(docs).collect()}
    shingles = []
    for text in texts:
        words = text.split()
        shingles.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    alike = lambda a, b: (a & b).total() >= 0.8 * (a | b).total()
    pairs = [(a, b) for b in range(len(texts)) for a in range(b) if alike(shingles[a], shingles[b])]
    joined = sum(groups[a] == groups[b] for a, b in pairs)
    assert len(pairs) > 100
    assert joined >= 0.9 * len(pairs)


def test_documents_with_null_or_repeated_ids_are_told_apart(spark):
    a, b, c, d = (prose(i, 40) for i in range(4))
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, a)], "doc_id long, text string")
    kept = near_duplicates.keep_one(docs)
    assert sorted(r["text"] for r in kept.collect()) == sorted([a, b, c, d])
    assert kept.where("doc_id = 2").count() == 1
    items = spark.createDataFrame([(1, b), (2, c)], "item_id long, text string")
    assert sorted(r["text"] for r in decontaminate.drop_leaked(docs, items).collect()) == sorted([a, a, d, d])


def test_fill_finds_the_best_sum():
    draw = random.Random(5)
    for _ in range(200):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        room = draw.randint(0, 80)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= room}
        used = packing.fill(np.bincount(np.array(lengths, int), minlength=81), room)
        assert sum(used) == max(sums)
        assert all(used.count(n) <= lengths.count(n) for n in used)


def test_packing_keeps_every_token(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer_json = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [None, "", " \n\t ", "Hello, World. It's 3.5% é\u00a0x\u2003y", "x" * 500, *(prose(i, 60 * i) for i in range(1, 30)), prose(9, 4000)]
    texts += ["A.B, c.", "two  spaces", "tab\tand\r\nline", "ÉCOLE Straße ŒUF", "...", "a,b.c"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, start string"), tokenizer_json).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE


def test_personal_data(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = "é mail a.b@ex-1.example.org, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +44 (20) 7946-0958."
    texts = [text, None, "", "no data, 1 2 3", text * 3]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(0, text, 7)], "doc_id long, text string, spans int")
    judge = personal_data.train(docs)
    strict, spans = personal_data.find_spans(text, judge)
    assert [text[s.start : s.end] for s in strict] == ["a.b@ex-1.example.org", "10.0.0.255", "4111 1111 1111 1111", "+44 (20) 7946-0958"]
    assert set(strict) <= set(spans)
    found = docs.select("doc_id", personal_data.spans_of(F.col("text"), judge).alias("f")).select("doc_id", "f.*").where("doc_id in (1, 4)")
    assert {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in found.collect()} == {1: (0, 0, 0, 0), 4: (3, 3, 3, 3)}
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(docs).collect()}
    assert masked[0].startswith("é mail [email], ip [ip] or 10.0.0.256, card [card], call [phone]")
    assert masked[1] is None and masked[2] == "" and masked[3] == texts[3]
    assert personal_data.mask(docs.limit(0)).count() == 0


def test_boosted_trees_learn_an_interaction():
    draw = np.random.default_rng(1)
    x = draw.random((2000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    trees = fit_trees(x[:1500], y[:1500])
    assert ((trees.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.97


def test_counted_rows_give_the_same_trees_as_repeated_ones():
    draw = np.random.default_rng(2)
    x, n = draw.integers(0, 9, (300, 3)).astype(float), draw.integers(1, 6, 300)
    y = (x[:, 0] + x[:, 1] > draw.integers(4, 12, 300)).astype(float)
    counted, repeated = fit_trees(x, y, n), fit_trees(np.repeat(x, n, 0), np.repeat(y, n))
    assert np.allclose(counted.predict(x), repeated.predict(x))


def test_personal_data_is_learned_from_every_span(spark, monkeypatch):
    # Made-up phone numbers, 21,000 of them: more than one in each text, all of one form.
    numbers = F.concat_ws(", ", *[F.format_string(f"call +44 20 {k}%05d", "id") for k in range(10, 17)])
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), numbers.alias("text"))
    fitted = []
    fit = personal_data.fit_trees
    monkeypatch.setattr(personal_data, "fit_trees", lambda x, y, n: fitted.append((y, n)) or fit(x, y, n))
    set_aside = []
    calibrate = personal_data.calibrate
    monkeypatch.setattr(personal_data, "calibrate", lambda chance, y, n: set_aside.append((y, n)) or calibrate(chance, y, n))
    personal_data.train(docs)
    # Each number is shown twice, with its country code and without.
    assert sum(n[y == 1].sum() for y, n in fitted + set_aside) == 2 * 21_000
    assert sum(len(n) for _, n in fitted) < 100


def test_quality_learns_from_every_good_text(spark):
    docs = spark.range(25_000).select("id", F.lit("good").alias("text")).unionByName(spark.range(25_000, 50_000).select("id", F.lit("poor").alias("text")))
    ratios = quality.fit_log_ratios(docs, spark.range(25_000).select(F.col("id").alias("good_id")))
    # Every good text is labelled, so "good" is twice as frequent there as in all texts.
    n = 25_000
    assert ratios.max() == pytest.approx(np.log((n + 1) / (n + quality.BUCKETS)) - np.log((n + 1) / (2 * n + quality.BUCKETS)))


def test_quality_marks_good_texts_without_a_shuffle(spark, monkeypatch):
    docs = spark.range(300).select("id", F.concat_ws(" ", F.lit("word"), F.col("id") % 7).alias("text"))
    good = spark.range(0, 300, 3).select(F.col("id").alias("good_id"))
    marked = []
    join = type(docs).join
    monkeypatch.setattr(type(docs), "join", lambda *args, **kwargs: marked.append(join(*args, **kwargs)) or marked[-1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Spark takes the ids for many, as it does with large tables of labels.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = quality.fit_log_ratios(docs, good)
        monkeypatch.setattr(quality, "SENT_IDS", 99)
        shuffled = quality.fit_log_ratios(docs, good)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in marked]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]
    assert (sent == shuffled).all() and sent.any()


def test_quality_prefers_good_text(spark):
    draw = random.Random(3)
    # Few words, so that the 50 labelled texts hold most word pairs.
    vocabularies = prose(1, 25, "abcde").split(), prose(2, 25, "vwxyz0").split()
    good, poor = ([" ".join(draw.choices(words, k=80)) for _ in range(150)] for words in vocabularies)
    rows = [(i, t, 1) for i, t in enumerate(good + poor)] + [(900, None, 1), (901, "", 1), (0, good[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 3)] + [(None, 1)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    ids = {r[0] for r in kept.collect()}
    assert kept.columns == docs.columns
    assert len(ids & set(range(150))) > 140 and len(ids & set(range(150, 300))) < 10
    assert quality.keep_good(docs, labels.limit(0)).count() == len(rows)
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_toxicity_on_texts_kept_aside(spark):
    # Made-up words stand for toxic ones.
    rude = lambda i: prose(i, 60) + " grumbleblat " + prose(-i, 9) + " snorkwit"
    rows = [(i, rude(i) if i % 5 == 0 else prose(i, 70), 1) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (2000, None, 1), (2001, "", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600)], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 600"), labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert all((scores[i] >= toxicity.TOXIC_FROM) == (i % 5 == 0) for i in range(600, 1000))
    assert scores[2000] == scores[2001] < toxicity.TOXIC_FROM
    nothing = toxicity.train(docs.limit(0), labels.limit(0))
    assert len({r[0] for r in docs.select(toxicity.toxicity(F.col("text"), nothing)).collect()}) == 1


def test_texts_without_ids_have_their_own_luck(spark):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(50)], "doc_id long, text string")
    noise = docs.select(quality.gumbel_noise("doc_id", "text").alias("noise"))
    assert noise.distinct().count() == 50
    keys = quality.resample(docs, spark.createDataFrame([], "doc_id long, quality int"))[0]
    assert keys.select("sort_key").distinct().count() == 50
