"""Hash the words of many texts at once with numpy.

Texts arrive as an Arrow array, whose bytes numpy reads in place. A word's hash
is the difference of two prefix sums of a polynomial over the bytes, so the work
is a few passes over the bytes, with no loop over words or texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once; the arrays made for them take some 50 times as much.
CHUNK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Hashed words of consecutive texts."""

    first: int  # number of the first text
    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # int64, each text's first word, and the number of words at the end

    @property
    def text_of(self) -> np.ndarray:
        """For each word the number of its text, counted from ``first``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _classes(punctuation: str) -> np.ndarray:
    kind = np.ones(256, np.uint8)
    kind[:33] = 0
    kind[127] = 0
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    kind[marks] = {"keep": 1, "split": 2, "drop": 0}[punctuation]
    return kind


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@functools.cache
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and its inverse for all but very long texts."""
    return _powers(_BASE, CHUNK), _powers(_BASE_INVERSE, CHUNK)


def hash_words(texts: pa.Array, *, punctuation: str = "keep", lower: bool = True) -> Iterator[Words]:
    """Hashes of all words of ``texts``, in chunks of whole texts.

    Words end at white space. Punctuation stays part of them (``keep``), makes
    words of its own (``split``) or separates words like white space (``drop``).
    Nulls count as empty texts.
    """
    texts = texts.cast(pa.large_string())
    if lower:
        texts = pc.utf8_lower(texts)
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    kinds = _classes(punctuation)
    power, inverse = _chunk_powers()
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        begins = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if len(part) > len(power):
            power, inverse = _powers(_BASE, len(part)), _powers(_BASE_INVERSE, len(part))
        kind = kinds[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[begins] = True
        edges = np.flatnonzero(edge)
        is_word = kind[edges[:-1]] > 0 if len(part) else np.zeros(0, bool)
        start, end = edges[:-1][is_word], edges[1:][is_word]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[: len(part)], out=sums[1:])
        yield Words(first, mix((sums[end] - sums[start]) * inverse[start]), np.searchsorted(start, begins))
        first = last


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text of each, counted from ``words.first``.

    A text with fewer words has one shingle of all its words, an empty text none.
    """
    count = np.diff(words.bounds)
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), shingles)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.bounds[text]
    end = words.bounds[text + 1]
    out = np.zeros(len(text), np.uint64)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(begin + k < end, padded[begin + k], np.uint64(0))
    return mix(out), text
