"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with check digits and ranges find the plain forms, which are always
reported. Looser generators propose further, overlapping spans: numbers without a
country code, addresses spelled with "at" and "dot". Boosted trees judge these by their
form and the words around them. They learn from all strict finds, each also shown
in the disguises that the generators look for, against all other proposals; thresholds
are set on examples kept aside. Spans of one form are counted, not listed, so what the
trees are fitted on grows with the variety of forms and not with the texts.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgroups.jobs.tables import table
from linkgroups.llm.boosting import Trees, fit_trees

KINDS = ("email", "ip", "card", "phone")

# Features tell lengths up to FINE apart, longer ones in steps, and none above COARSE.
FINE, COARSE = 20, 64

# Share of the spans over a threshold that must be right, among those kept aside.
PRECISION = 0.98

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?: ?@ ?| ?[\[(]at[\])] ?| at (?=[A-Za-z0-9-]{1,63} dot ))"
    r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]{1,63}){1,4}"
)
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){7,24}(?![0-9A-Za-z])")
_HINTS = re.compile(r"(?i)\b(?:call|phone|tel|mobile|fax|card|visa|mail|e-?mail|contact|reach|write|ip|host|server)\b")


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    # From each @ outwards, as a search for the local part would try every start of a long word.
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            out.append(Span(start, 0, done))
        at = text.find("@", max(at + 1, done))
    return out


def strict_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check, by start and kind."""
    out = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            out.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        out += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def proposed_spans(text: str) -> list[Span]:
    """Spans that may be personal data; one span can be proposed as several kinds."""
    out = []
    if "@" in text or "dot" in text:
        out += [Span(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)]
    for m in _NUMBER.finditer(text):
        number = _digits(m[0])
        out += [Span(m.start(), 2, m.end())] * (12 <= len(number) <= 19 and luhn(number))
        out += [Span(m.start(), 3, m.end())] * (9 <= len(number) <= 15)
    return out


def _size(n: int) -> float:
    """``n`` as a feature with few different values."""
    return float(n if n <= FINE else min(n - n % 4, COARSE))


def describe(span: str, kind: int, before: str, after: str) -> list[float]:
    """Features of a span's form and of the text around it."""
    digits = _digits(span)
    groups = re.findall("[0-9]+", span)
    return [
        float(kind),
        _size(len(span)),
        _size(len(digits)),
        _size(len(groups)),
        _size(max(map(len, groups), default=0)),
        _size(len(groups[-1]) if groups else 0),
        float(span.startswith("+")),
        float("(" in span),
        _size(span.count("-")),
        _size(span.count(" ")),
        _size(span.count(".")),
        float("/" in span),
        float(luhn(digits)) if digits else 0.0,
        float("@" in span),
        float("dot" in span),
        float(bool(_HINTS.search(before))),
        float(before[-1:].isalnum() or after[:1].isalnum()),
        float(before[-1:] in ("$", "#", "=", '"', "/")),
    ]


def _features(text: str, span: Span) -> list[float]:
    return describe(text[span.start : span.end], span.kind, text[max(0, span.start - 30) : span.start], text[span.end : span.end + 5])


def examples(text: str) -> list[tuple[list[float], bool]]:
    """Features and truth of training spans: strict finds plain and disguised, and what is no strict find."""
    strict = strict_spans(text)
    out = []
    for span in strict:
        found = text[span.start : span.end]
        before, after = text[max(0, span.start - 30) : span.start], text[span.end : span.end + 5]
        disguises = {
            0: [found, found.replace("@", " at ").replace(".", " dot "), found.replace("@", "[at]").replace(".", "[dot]")],
            2: [found, " ".join(re.findall(".{1,4}", _digits(found))), "-".join(re.findall(".{1,4}", _digits(found)))],
            3: [found, re.sub(r"^\+[0-9]{1,3}[ .-]?", "", found)],
        }
        out += [(describe(form, span.kind, before, after), True) for form in disguises.get(span.kind, [])]
        if span.kind == 2:  # the same number with a wrong check digit
            wrong = found[:-1] + str((int(found[-1]) + 5) % 10)
            out.append((describe(wrong, 2, before, after), False))
    taken = {(s.start, s.end) for s in strict}
    for span in proposed_spans(text):
        if not any(s.start < span.end and span.start < s.end for s in strict) and (span.start, span.end) not in taken:
            out.append((_features(text, span), False))
    return out


class Judge(NamedTuple):
    """Trees and, for each kind, the least probability at which a proposed span counts."""

    trees: Trees
    thresholds: tuple[float, ...]


def calibrate(chance: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> float:
    """The least threshold at which the share of right spans reaches ``PRECISION``; above 1 if there is none.

    ``weight`` tells how many spans each entry stands for.
    """
    order = np.argsort(-chance, kind="stable")
    right = np.cumsum((truth * weight)[order]) / np.cumsum(weight[order])
    last = np.append(chance[order][1:] != chance[order][:-1], True)[: len(order)]
    good = np.flatnonzero((right >= PRECISION) & last)
    return float(chance[order][good[-1]]) if len(good) else 2.0


def train(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> Judge:
    """Fit the trees on the spans of all ``docs``, a third of them kept aside by hash for the thresholds."""

    @F.arrow_udf("array<struct<features: array<double>, truth: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"features": f, "truth": t} for f, t in examples(text.as_py() or "")] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("features", pa.list_(pa.float64())), ("truth", pa.bool_())])))

    spans = docs.select(F.col(id_col).alias("id"), F.inline(find(F.col(text_col))))
    aside = F.pmod(F.xxhash64("id", "features"), F.lit(3)) == 0
    counted = spans.groupBy("features", "truth", aside.alias("aside")).agg(F.count("*").alias("n"))
    # In a fixed order, as sums of fractions depend on it.
    rows = sorted(map(tuple, counted.collect()))
    width = len(describe("", 0, "", ""))
    x = np.array([r[0] for r in rows], float).reshape(-1, width)
    y, aside, n = (np.array([r[k] for r in rows], kind) for k, kind in ((1, float), (2, bool), (3, float)))
    trees = fit_trees(x[~aside], y[~aside], n[~aside])
    chance, kind = trees.predict(x[aside]), x[aside][:, 0]
    return Judge(trees, tuple(calibrate(chance[kind == k], y[aside][kind == k], n[aside][kind == k]) for k in range(len(KINDS))))


def find_spans(text: str, judge: Judge) -> tuple[list[Span], list[Span]]:
    """The strict spans of ``text``, and these with the proposed spans that ``judge`` accepts.

    Of accepted spans that overlap, the more probable one stays; none overlaps a strict span.
    """
    strict = strict_spans(text)
    free = [s for s in proposed_spans(text) if not any(t.start < s.end and s.start < t.end for t in strict)]
    if not free:
        return strict, strict
    chance = judge.trees.predict(np.array([_features(text, s) for s in free]))
    spans = list(strict)
    for c, span in sorted(zip(chance.tolist(), free, strict=True), key=lambda x: (-x[0], x[1])):
        if c >= judge.thresholds[span.kind] and not any(t.start < span.end and span.start < t.end for t in spans[len(strict) :]):
            spans.append(span)
    return strict, sorted(spans)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def spans_of(text: Column, judge: Judge) -> Column:
    """Struct of the counts of strict spans by kind, a digest of them, and the list of all spans.

    Null counts as an empty text. Spans are written ``kind:start:end`` in code points.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    @F.arrow_udf(f"struct<{', '.join(f'{c}: long' for c in counts)}, base_sha256: string, spans: string>")
    def find(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in range(len(KINDS) + 2)]
        for text in texts:
            strict, spans = find_spans(text.as_py() or "", judge)
            kinds = [s.kind for s in strict]
            row = [*(kinds.count(k) for k in range(len(KINDS))), hashlib.sha256(_listed(strict).encode()).hexdigest(), _listed(spans)]
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*counts, "base_sha256", "spans"])

    return find(text)


def mask(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind, like ``[email]``; nulls and other columns stay."""
    judge = train(docs, id_col=id_col, text_col=text_col)

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for span in find_spans(text, judge)[1] if text else []:
                if span.end > at:
                    parts += [text[at : max(at, span.start)], f"[{KINDS[span.kind]}]"]
                    at = span.end
            out.append("".join([*parts, text[at:]]) if at else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, replace(F.col(text_col)))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", spans_of(F.col("text"), train(docs)).alias("found")).select("doc_id", "found.*")
