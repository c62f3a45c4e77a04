"""Vectorised words, shingles and hashes of the texts in an Arrow column.

A word is a maximal run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return. Those six are single bytes in
UTF-8 and occur inside no other character, so words are found on the bytes
and no text is ever turned into Python strings. All functions work on whole
batches; callers bound the batch with :func:`slices`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Text bytes handled at once; working memory is about 50 times this.
SLICE_BYTES = 3 << 20
#: Texts handled at once, for work that needs memory for each.
SLICE_ROWS = 2500

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240607)
_CODES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_CODES_LOWER = _CODES[_LOWER]


class Words(NamedTuple):
    """The words of some texts: byte spans in ``data``, and per text the index of its first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry more than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self._bases = (base, pow(base, -1, 2**64))
        self._tables = [np.ones(1, dtype=np.uint64) for _ in self._bases]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = 1 << max(n - 1, 1).bit_length()
            for k, base in enumerate(self._bases):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                self._tables[k] = np.cumprod(steps, dtype=np.uint64)
        return self._tables[0][:n], self._tables[1][:n]


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15 | 5)
_WORD_POWERS = (_Powers(0xD1342543DE82EF95), _Powers(0xAF251AF3B0F025B5))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offsets in them; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offs[0] : offs[-1]], offs - offs[0]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of at most ``limit`` text bytes and :data:`SLICE_ROWS` texts; a longer text is a piece of its own."""
    if not batch.num_rows:
        return
    _, offs = utf8(batch.column(batch.schema.get_field_index(text)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offs, offs[at] + limit, side="right")) - 1)
        to = min(to, at + SLICE_ROWS)
        yield batch.slice(at, to - at)
        at = to


def find_words(data: np.ndarray, offs: np.ndarray) -> Words:
    """Word spans of the texts that :func:`utf8` returned."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    heads = offs[:-1][offs[:-1] < offs[1:]]  # a word never runs over the border of two texts
    starts[heads] = inside[1:-1][heads]
    tails = heads[1:] - 1
    ends[tails] = inside[1:-1][tails]
    begin = np.flatnonzero(starts)
    return Words(data, begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offs))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word's bytes, with A-Z as a-z if ``lower``."""
    power, inverse = _BYTE_POWERS.upto(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum((_CODES_LOWER if lower else _CODES)[words.data] * power[:-1], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * inverse[words.starts])


def window_hashes(hashes: np.ndarray, size: int, family: int = 0) -> np.ndarray:
    """The hash of each run of ``size`` consecutive word hashes, whatever text they are in."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _WORD_POWERS[family].upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes, 7 + family) * power[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:n], family)


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every shingle in text order; a text of fewer words is one shingle."""
    counts, first = words.counts, words.first
    whole = np.flatnonzero((counts > 0) & (counts < size))
    full = np.maximum(counts - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), full)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full) + first[owner]
    found = window_hashes(hashes, size)[at]
    for n in range(1, size):
        short = whole[counts[whole] == n]
        if len(short):
            owner = np.concatenate([owner, short])
            found = np.concatenate([found, window_hashes(hashes, n)[first[short]] ^ np.uint64(n)])
    return owner, found


def distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``(text, hash)`` pairs, ordered by both."""
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    owner, hashes = owner[order], hashes[order]
    keep = np.ones(len(owner), dtype=bool)
    keep[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[keep], hashes[keep]


def shingle_sets(column: pa.Array, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingles as ``(bounds, hashes)``; text ``k`` has ``hashes[bounds[k]:bounds[k + 1]]``, sorted."""
    words = find_words(*utf8(column))
    owner, hashes = distinct(*shingles(words, word_hashes(words, lower), size))
    return np.searchsorted(owner, np.arange(len(column) + 1)), hashes


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The marked words of every text, joined by one space, as UTF-8 bytes."""
    owner, starts, ends = words.owner[kept], words.starts[kept], words.ends[kept]
    last = np.ones(len(owner), dtype=bool)
    last[:-1] = owner[1:] != owner[:-1]
    data = words.data.copy()
    data[ends[~last]] = 0x20  # a white-space byte follows every word but a text's last
    span = ends - starts + ~last
    at = np.repeat(starts - (np.cumsum(span) - span), span) + np.arange(span.sum())
    n = len(words.first) - 1
    offsets = np.append(0, np.cumsum(np.bincount(owner, span, minlength=n))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data[at])]).cast(pa.binary())
