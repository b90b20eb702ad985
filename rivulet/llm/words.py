"""Vectorised word and shingle hashes straight from the UTF-8 bytes of an Arrow text column.

Separators are ASCII, so words are cut on bytes. A word's hash is a polynomial of its bytes modulo
2**64, taken from running sums, then mixed; it depends on nothing but the word, so every task and
every run gives the same values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)
CHUNK = 1 << 19


@dataclass
class Words:
    """All words of some texts: ``hashes``, the ``starts`` and ``ends`` of their bytes in ``data``, and
    ``first``, the number of the first word of each text followed by the number of words."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and where each begins; a null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as they were needed."""

    up = down = np.empty(0, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * CHUNK)
            cls.up, cls.down = (np.cumprod(np.full(size, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
        return cls.up, cls.down


def cut_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACES) -> Words:
    """Words between ``separators`` (a table over byte values), with A-Z lower-cased if ``lower``."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], ~separators[data], [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + CHUNK)))
        up, down = _Powers.of(int(ends[to - 1] - base) + 1)
        part = data[base:ends[to - 1]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * up[:len(part)])])
        a, b = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        at = to
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, text by text, and where each text's hashes begin.

    A text of fewer words, but not none, has its whole word sequence as its only shingle.
    """
    counts = np.diff(words.first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    starts = np.repeat(words.first[:-1] - first[:-1], made) + np.arange(first[-1])
    lengths = np.repeat(np.minimum(counts, size), made)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    values = lengths.astype(np.uint64)
    short = lengths.min(initial=size) < size
    for k in range(size):
        following = values * STEP + padded[starts + k]
        values = np.where(k < lengths, following, values) if short else following
    return mix(values), first
