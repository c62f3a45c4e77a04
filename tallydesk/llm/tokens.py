"""Fast whole-text encoding with a word-based BPE vocabulary.

Tokenizers that drop white space encode each word on its own, so a text's ids
are those of its words put together. Encoding every distinct word once and
copying its ids is several times as fast as encoding texts, with equal results.
"""

from __future__ import annotations

import functools

import numpy as np

from tallydesk.llm.words import find_words, mix, word_hashes

#: Distinct word parts remembered by a task, about 30 bytes each; beyond this it forgets all and goes on.
REMEMBERED = 1_500_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~0123456789")] = True  # not ' < > |, which contractions and special tokens use


def _parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words cut where a Latin letter meets an ASCII mark or digit, which no token spans."""
    letter, mark = _LETTER[data], _MARK[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF, letters but for the signs of multiplication and division
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    return np.union1d(starts, cut), np.union1d(ends, cut)


class WordTokenizer:
    """Encodes texts with a tokenizer definition whose tokens never span white space."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for one in found for i in one), np.uint32, sizes.sum())
        slots = np.arange(len(self._bounds) - 1, len(self._bounds) - 1 + len(hashes))
        self._bounds = np.append(self._bounds, self._bounds[-1] + np.cumsum(sizes))
        self._ids = np.append(self._ids, ids)
        at = np.searchsorted(self._known, hashes)
        self._known, self._slots = np.insert(self._known, at, hashes), np.insert(self._slots, at, slots)

    def encode(self, data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text ``k``, as laid out by :func:`tallydesk.llm.words.utf8`, has ``ids[bounds[k]:bounds[k + 1]]``."""
        words = find_words(data, offs)
        if not len(words.starts):
            return np.zeros(0, np.uint32), np.zeros(len(offs), np.int64)
        starts, ends = _parts(data, words.starts, words.ends)
        parts = words._replace(starts=starts, ends=ends)
        hashes = word_hashes(parts, lower=True)
        opened = np.append(0, np.cumsum(data == 0x3C))
        special = np.flatnonzero(opened[ends] > opened[starts])  # special tokens are written with <, and case matters to them
        if len(special):
            hashes[special] = mix(word_hashes(parts._replace(starts=starts[special], ends=ends[special])), 9)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self._known, distinct), max(len(self._known) - 1, 0))
        new = self._known[at] != distinct if len(self._known) else np.ones(len(distinct), dtype=bool)
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)])
        slot = self._slots[np.searchsorted(self._known, distinct)][which]
        sizes = (self._bounds[1:] - self._bounds[:-1])[slot]
        ends_at = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._bounds[slot] - (ends_at - sizes), sizes) + np.arange(ends_at[-1])]
        return ids, np.append(0, ends_at)[np.searchsorted(starts, offs)]


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per task process, with what it has learned."""
    return WordTokenizer(definition)
