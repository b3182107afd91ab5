"""Suffix sorting and removal of repeated passages, against brute force."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from linkgroups.llm.repeated_text import WINDOW, remove_repeats
from linkgroups.llm.suffix_order import suffix_order


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_order(text):
    assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)


def test_removal_equals_brute_force(spark):
    draw = random.Random(7)
    # Made-up words; non-ASCII letters take two bytes.
    word = lambda: "".join(draw.choice("abcdeéü") for _ in range(draw.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(4)] + [prose(33)]
    texts = [None, "", "short", "a" * 700, "ab" * 300, "x" * WINDOW, prose(400)]
    for _ in range(40):
        texts.append(" ".join(draw.choice(shared)[draw.randint(0, 9) :] if draw.random() < 0.4 else prose(30) for _ in range(6)))
    for text in texts[-6:]:  # edited copies
        at = draw.randrange(len(text))
        texts.append(text[:at] + "!" + text[at + 1 :])
    texts += [texts[10], texts[10]]
    rows = [(i if i else None, t, "other") for i, t in enumerate(texts)] + [(10, texts[10], "other")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = Counter((r[0], *r[1:4], bytes(r[4])) for r in remove_repeats(docs).collect())
    assert found == Counter((r[0], *x) for r, x in zip(rows, brute_force([r[1] for r in rows]), strict=True))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
