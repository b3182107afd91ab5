"""Fingerprint documents so that two versions show which paragraphs differ.

A fingerprint holds invertible Bloom lookup tables of a text's paragraph digests.
Subtracting the tables of two versions cancels all that they share; peeling off
cells that hold a single digest then recovers the digests that differ.

A table of fixed size can only hold so many differences. The fingerprint therefore
has a ladder of tables, each made of a quarter of the digests of the one before
and so four times as large for what it holds. When peeling fails, the next one is
tried, and the share of equal paragraphs is taken from its sample.

Where both texts are at hand nothing is sampled: a table that can't be peeled is
replaced by one with four times the cells, until all differing digests are recovered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each digest goes to one cell in each of three parts of the table.
PARTS = 3
PART_BITS = 3
CELLS = PARTS << PART_BITS

# Tables in a fingerprint. The last one copes with some 18 * 4**7 differences.
RUNGS = 8

# Two texts with more paragraphs than this start with a larger table: unrelated ones would not fit.
FIRST_TABLE = 48

# Times a table can grow fourfold: each takes two of a digest's upper bits.
GROWTHS = 12

# Rounds of peeling; a table that can be emptied rarely takes more than five.
ROUNDS = 7

# A digest's upper bits are a hash of the lower ones, which tells one digest from a sum of several.
ID_BITS = 40

_CELL = "struct<n: int, digest: long>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _checked(number: Column) -> Column:
    """The digest whose lower bits are those of ``number``."""
    low = number.bitwiseAND(_long((1 << ID_BITS) - 1))
    return F.shiftleft(F.xxhash64(low), ID_BITS).bitwiseOR(low)


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs: its lines, cut after each sentence."""
    parts = F.filter(F.split(text, r"(?<=[.!?])\s+|\n"), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: _checked(F.xxhash64(p))))


def _table(digests: Column) -> Column:
    def cell(place: Column) -> Column:
        xor = lambda ds: F.aggregate(ds, _long(0), lambda x, d: x.bitwiseXOR(d))
        here = F.filter(digests, lambda d: d.bitwiseAND(place["mask"]) == place["bits"])
        return _let(here, lambda ds: F.struct(F.size(ds).alias("n"), xor(ds).alias("digest")))

    # The bits of a digest that choose its cell in a part, and their value for each cell.
    mask = (1 << PART_BITS) - 1
    places = [(mask << part * PART_BITS, at << part * PART_BITS) for part in range(PARTS) for at in range(mask + 1)]
    places = F.array(*(F.struct(_long(m).alias("mask"), _long(bits).alias("bits")) for m, bits in places))
    full = F.transform(places, cell).cast(f"array<{_CELL}>")
    empty = F.array_repeat(F.struct(F.lit(0).alias("n"), _long(0).alias("digest")), CELLS)
    return F.when(F.size(digests) > 0, full).otherwise(empty)


def fingerprint_tables(text: Column) -> Column:
    """The ladder of tables of a text; a null text counts as empty."""
    return _ladder(paragraph_digests(F.coalesce(text, F.lit(""))))


def _ladder(digests: Column) -> Column:
    def sample(ds: Column, rung: Column) -> Column:
        first_bits = lambda d: F.call_function("shiftrightunsigned", d, F.lit(64) - 2 * rung)
        return F.when(rung == 0, ds).otherwise(F.filter(ds, lambda d: first_bits(d) == 0))

    rungs = F.sequence(F.lit(0), F.lit(RUNGS - 1))
    return _let(digests, lambda ds: F.transform(rungs, lambda rung: _let(sample(ds, rung), _table)))


def fingerprint_string(tables: Column) -> Column:
    """The tables that hold anything as text, each cell with its count and digest."""
    return F.filter(tables, lambda t: F.exists(t, lambda c: c["n"] > 0)).cast("string")


def _peel(cells: Column) -> Column:
    """Digests in the subtracted table ``cells`` as ``(digest, n)``, ``n`` 1 or -1 by side; null if some can't be told apart."""
    single = lambda c: (F.abs(c["n"]) == 1) & (_checked(c["digest"]) == c["digest"])
    # Arrays of plain numbers, as distinct structs are much slower to find.
    of_side = lambda cs, n: F.array_distinct(F.transform(F.filter(cs, lambda c: c["n"] == n), lambda c: c["digest"]))

    def peel_once(state: Column, _: Column) -> Column:
        after = lambda new: F.when(
            F.size(new["a"]) + F.size(new["b"]) > 0,
            F.struct(
                _subtract(state["cells"], _subtract(_table(new["a"]), _table(new["b"]))).alias("cells"),
                F.concat(state["a"], new["a"]).alias("a"),
                F.concat(state["b"], new["b"]).alias("b"),
            ),
        ).otherwise(state)
        new = lambda cs: F.struct(of_side(cs, 1).alias("a"), of_side(cs, -1).alias("b"))
        return _let(_let(F.filter(state["cells"], single), new), after)

    none = F.array().cast("array<long>")
    left = lambda c: (c["n"] != 0) | (c["digest"] != 0)
    peeled = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(cells.alias("cells"), none.alias("a"), none.alias("b")),
        peel_once,
        lambda s: F.when(~F.exists(s["cells"], left), F.concat(_with_side(s["a"], 1), _with_side(s["b"], -1))),
    )
    # More differences than cells can't be peeled.
    return F.when(F.aggregate(cells, F.lit(0), lambda n, c: n + F.abs(c["n"])) <= PARTS * CELLS, peeled)


def _with_side(digests: Column, n: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(n).alias("n")))


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(
        a,
        b,
        lambda x, y: F.struct(
            (x["n"] - y["n"]).alias("n"),
            x["digest"].bitwiseXOR(y["digest"]).alias("digest"),
        ),
    )


def differences(a: Column, b: Column) -> Column:
    """What two fingerprints' tables tell of the paragraphs that differ.

    A struct of ``found``, the digests of the first table that can be peeled, with
    ``n`` 1 for paragraphs of ``a`` only and -1 for ``b`` only; ``size``, the number of
    ``a``'s digests in that table; and ``rung``, its place: 0 has all paragraphs. Null
    if no table can be peeled.
    """

    kind = "struct<found: array<struct<digest: long, n: int>>, size: int, rung: int>"

    def rung(k: Column) -> Column:
        total = lambda t: F.aggregate(F.slice(t, 1, 1 << PART_BITS), F.lit(0), lambda n, c: n + c["n"])
        told = lambda found: F.when(
            found.isNotNull(), F.struct(found.alias("found"), total(F.get(a, k)).alias("size"), k.alias("rung"))
        )
        return _let(_let(_subtract(F.get(a, k), F.get(b, k)), _peel), told)

    first = lambda known, k: F.when(known.isNotNull(), known).otherwise(rung(k).cast(kind))
    return F.aggregate(F.sequence(F.lit(0), F.lit(RUNGS - 1)), F.lit(None).cast(kind), first)


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, of all that either has: 1 for equal ones.

    0 for texts that differ in more paragraphs than any table can hold.
    """

    def share(d: Column) -> Column:
        added = F.size(F.filter(d["found"], lambda f: f["n"] < 0))
        removed = F.size(d["found"]) - added
        either = d["size"] + added
        return F.when(either > 0, (d["size"] - removed) / either).otherwise(F.when(d["rung"] == 0, 1.0).otherwise(0.0))

    return F.coalesce(_let(differences(a, b), share), F.lit(0.0))


def all_differences(a: Column, b: Column) -> Column:
    """All digests that only one of two texts has, from the ``paragraph_digests`` of both.

    An array of ``(digest, n)``, ``n`` 1 for paragraphs of ``a`` only and -1 for
    ``b`` only. A larger table is made of four of the old size, each for a quarter of the
    digests; quarters that can be peeled need not grow further. The first table's size
    follows from the number of digests. What can't be peeled after the last growth is
    compared digest by digest.
    """
    found = "array<struct<digest: long, n: int>>"

    def quarters(pair: Column, growth: Column) -> Column:
        place = lambda d: F.call_function("shiftrightunsigned", d, F.lit(62) - 2 * growth).bitwiseAND(_long(3))
        part = lambda ds, q: F.filter(ds, lambda d: place(d) == q)
        return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda q: F.struct(part(pair["a"], q).alias("a"), part(pair["b"], q).alias("b")))

    def grow(state: Column, growth: Column) -> Column:
        fits = lambda p: F.size(p["a"]) + F.size(p["b"]) <= FIRST_TABLE
        peeled = lambda p: F.when(fits(p), _let(_subtract(_table(p["a"]), _table(p["b"])), _peel))
        tried = F.transform(state["open"], lambda p: F.struct(peeled(p).alias("found"), p.alias("pair")))
        told = lambda ts: F.flatten(F.transform(F.filter(ts, lambda t: t["found"].isNotNull()), lambda t: t["found"]))
        left = lambda ts: F.flatten(F.transform(F.filter(ts, lambda t: t["found"].isNull()), lambda t: quarters(t["pair"], growth)))
        return _let(tried, lambda ts: F.struct(F.concat(state["found"], told(ts)).alias("found"), left(ts).alias("open")))

    start = F.struct(F.array().cast(found).alias("found"), F.array(F.struct(a.alias("a"), b.alias("b"))).alias("open"))
    only = lambda x, y, n: _with_side(F.array_except(x, y), n)
    rest = lambda p: F.concat(only(p["a"], p["b"], 1), only(p["b"], p["a"], -1)).cast(found)
    last = lambda s: F.when(F.size(s["open"]) == 0, s["found"]).otherwise(F.concat(s["found"], F.flatten(F.transform(s["open"], rest))))
    return F.aggregate(F.sequence(F.lit(0), F.lit(GROWTHS)), start, grow, last)


def exact_likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two texts have in common, of all that either has, from their ``paragraph_digests``."""

    def share(found: Column) -> Column:
        added = F.size(F.filter(found, lambda f: f["n"] < 0))
        either = F.size(a) + added
        return F.when(either > 0, (either - F.size(found)) / either).otherwise(1.0)

    return _let(all_differences(a, b), share)


def compare_versions(versions: DataFrame, *, text_col: str, other_cols: dict[str, str]) -> DataFrame:
    """Fingerprint ``text_col`` and compare it with other texts of the same row.

    ``other_cols`` maps text columns to the names of the likeness columns added for
    them. Also adds ``<column>_fingerprint`` for every text. Rows, repeated ones too,
    and other columns stay as they are; null texts count as empty.
    """
    texts = [text_col, *other_cols]
    digests = {c: f"{c}_digests" for c in texts}
    made = versions.withColumns({digests[c]: paragraph_digests(F.coalesce(F.col(c), F.lit(""))) for c in texts})
    # A step of its own, or the digests would be computed anew for each use.
    made = made.withColumns({name: exact_likeness(F.col(digests[text_col]), F.col(digests[c])) for c, name in other_cols.items()})
    return made.withColumns({f"{c}_fingerprint": fingerprint_string(_ladder(F.col(digests[c]))) for c in texts}).drop(*digests.values())
