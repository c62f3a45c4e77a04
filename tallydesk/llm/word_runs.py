"""Periodic runs of words: stretches in which a phrase repeats back to back.

Each text is compressed into a grammar that replaces repeated pairs of symbols
by new ones, the frequent pairs first, until no pair occurs twice; what is left is
halved into a tree. A run that lies within a symbol's expansion and in neither of its two
parts crosses the border between them, so looking at the borders finds every run. A symbol's
border is searched once, however often the symbol occurs; the runs found are then carried to all
its places. Runs that were cut off at the edge of a symbol lie within the whole run,
which a larger symbol shows, and fall away at the end.

All texts of a slice are compressed and searched together, one array operation for all.
Words and phrases are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.words import find_words, joined_words, mix, slices, utf8, word_hashes

#: Period candidates that are tested at once.
CANDIDATES = 1 << 21


class Symbols(NamedTuple):
    """Occurrences of grammar symbols: equal names have equal expansions. Places count the words of all texts."""

    name: np.ndarray
    start: np.ndarray
    border: np.ndarray
    end: np.ndarray


def _places_in_rows(goes_on: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, in its row of elements that go on with the one before."""
    at = np.arange(len(goes_on))
    return at - np.maximum.accumulate(np.where(goes_on, 0, at))


def grammar(hashes: np.ndarray, owner: np.ndarray) -> Symbols:
    """All symbols that derive the texts whose words have these hashes."""
    made = []
    name, start, end = hashes, np.arange(len(hashes)), np.arange(1, len(hashes) + 1)
    rest = []
    while len(name):
        inside = owner[1:] == owner[:-1]
        pair = mix(mix(name[:-1], 21) + name[1:], 22)
        mine = mix(pair + owner[:-1].astype(np.uint64), 23)
        _, which, count = np.unique(mine, return_inverse=True, return_counts=True)
        rank = np.where(inside & (count[which] > 1), count[which], 0)
        open_ = np.zeros(owner[-1] + 1, dtype=bool)
        open_[owner[:-1][rank > 0]] = True
        # Neighbouring pairs share a symbol: the more frequent one wins, and in a row of equal pairs every other one.
        same = mine[1:] == mine[:-1]
        nth = _places_in_rows(np.append(False, same)[: len(mine)])
        beats = (rank[1:] > rank[:-1]) | ((rank[1:] == rank[:-1]) & (mine[1:] > mine[:-1]))
        wins = (rank > 0) & (nth % 2 == 0)
        wins[1:] &= same | beats
        wins[:-1] &= same | ~beats
        chosen = np.flatnonzero(wins)

        made.append((pair[chosen], start[chosen], end[chosen], end[chosen + 1]))
        name, end = name.copy(), end.copy()
        name[chosen], end[chosen] = pair[chosen], end[chosen + 1]
        stays = np.ones(len(name), dtype=bool)
        stays[chosen + 1] = False
        done = stays & ~open_[owner]
        rest.append((owner[done], start[done], end[done]))
        stays &= open_[owner]
        name, start, end, owner = name[stays], start[stays], end[stays], owner[stays]
    owner, start, end = map(np.concatenate, zip(*rest, strict=True)) if rest else (owner, start, end)
    order = np.argsort(start)
    owner, start, end = owner[order], start[order], end[order]
    while True:  # what is left has no repeats, so every name is new
        nth = _places_in_rows(np.append(False, owner[1:] == owner[:-1])[: len(owner)])
        left = np.flatnonzero(nth[1:] % 2 == 1)
        if not len(left):
            break
        made.append((mix(start[left].astype(np.uint64) << np.uint64(32) | end[left + 1].astype(np.uint64), 24),
                     start[left], end[left], end[left + 1]))
        end[left] = end[left + 1]
        stays = np.ones(len(owner), dtype=bool)
        stays[left + 1] = False
        owner, start, end = owner[stays], start[stays], end[stays]
    none = np.zeros(0, dtype=np.int64)
    return Symbols(*map(np.concatenate, zip(*made, strict=True))) if made else Symbols(none.astype(np.uint64), none, none, none)


class _Stretches:
    """How far a text agrees with itself at a distance, by hashes of word windows."""

    def __init__(self, hashes: np.ndarray) -> None:
        power = np.full(len(hashes) + 1, 0xD1342543DE82EF95, dtype=np.uint64)
        power[0] = 1
        self.power = np.cumprod(power, dtype=np.uint64)
        self.sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(mix(hashes, 25) * self.power[:-1], out=self.sums[1:])

    def _same(self, at: np.ndarray, size: int, lag: np.ndarray) -> np.ndarray:
        one, other = (self.sums[x + size] - self.sums[x] for x in (at, at + lag))
        return one * self.power[lag] == other

    def ahead(self, at: np.ndarray, lag: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words from ``at`` on, ``most`` at the utmost, that equal those ``lag`` later."""
        return self._extend(at, lag, most, 1)

    def behind(self, at: np.ndarray, lag: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words before ``at``, ``most`` at the utmost, that equal those ``lag`` later."""
        return self._extend(at, lag, most, -1)

    def _extend(self, at: np.ndarray, lag: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        found = np.zeros(len(at), dtype=np.int64)
        size = 1 << int(most.max(initial=0)).bit_length()
        while size := size >> 1:
            fits = np.flatnonzero(found + size <= most)
            from_ = at[fits] + found[fits] if way > 0 else at[fits] - found[fits] - size
            found[fits[self._same(from_, size, lag[fits])]] += size
        return found


def _crossing(hashes: np.ndarray, symbols: Symbols, least: int) -> tuple[np.ndarray, ...]:
    """``(symbol, start, end, period)`` of the runs that cross the border of a symbol, cut off at its edges."""
    _, ids = np.unique(hashes, return_inverse=True)
    ids = ids.astype(np.int32)
    stretches = _Stretches(hashes)
    low, border, high = symbols.start, symbols.border, symbols.end
    out = []
    for left in (True, False):  # the run has a whole period before the border, or one after it
        sizes = np.minimum(border - low if left else high - border, (high - low) // 2)
        total = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            to = max(at + 1, int(np.searchsorted(total, total[at] - sizes[at] + CANDIDATES, side="right")))
            part = sizes[at:to]
            period = np.arange(1, part.sum() + 1) - np.repeat(np.cumsum(part) - part, part)
            place = np.repeat(border[at:to], part) - (period if left else 1)
            hit = np.flatnonzero(ids[place] == ids[place + period])
            which = np.repeat(np.arange(at, to), part)[hit]
            place, period = place[hit], period[hit]
            # A run of this length agrees with itself in six places or more, so in a neighbour of this one too.
            before, after = place > low[which], place + period + 1 < high[which]
            before[before] = ids[place[before] - 1] == ids[(place + period)[before] - 1]
            after[after] = ids[place[after] + 1] == ids[(place + period)[after] + 1]
            near = before | after
            which, place, period = which[near], place[near], period[near]
            start = place - stretches.behind(place, period, place - low[which])
            end = place + period + stretches.ahead(place, period, high[which] - period - place)
            run = end - start >= np.maximum(least, 2 * period)
            out.append((which[run], start[run], end[run], period[run]))
            at = to
    which, start, end, period = map(np.concatenate, zip(*out, strict=True))
    order = np.lexsort((period, end, start, which))
    which, start, end, period = which[order], start[order], end[order], period[order]
    first = np.ones(len(which), dtype=bool)  # of the periods of one stretch, the others are multiples of the smallest
    first[1:] = (which[1:] != which[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return which[first], start[first], end[first], period[first]


def find_runs(hashes: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of every run of at least ``least`` words, by start and period; ``least`` is 8 or more."""
    symbols = grammar(hashes, owner)
    symbols = Symbols(*(column[symbols.end - symbols.start >= least] for column in symbols))
    none = np.zeros(0, dtype=np.int64)
    if not len(symbols.name):
        return none, none, none
    order = np.argsort(symbols.name, kind="stable")
    places = symbols.start[order]
    first = np.flatnonzero(np.append(True, np.diff(symbols.name[order]) != 0))
    times = np.diff(np.append(first, len(order)))
    which, start, end, period = _crossing(hashes, Symbols(*(column[order[first]] for column in symbols)), least)

    many = times[which]
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    moved = places[np.repeat(first[which], many) + nth] - np.repeat(places[first[which]], many)
    start, end, period = np.repeat(start, many) + moved, np.repeat(end, many) + moved, np.repeat(period, many)
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Within a period, a stretch that ends no later than an earlier one is a part of it.
    reach = np.maximum.accumulate(end + period * (len(hashes) + 1))
    whole = np.append(True, reach[1:] > reach[:-1])[: len(end)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _search(least: int):
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run_type)), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(*utf8(part.column(1)))
                start, end, period = find_runs(word_hashes(words), words.owner, least)
                edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, end, -1)
                kept = np.cumsum(edge)[:-1] == 0
                text = np.searchsorted(words.first, start, side="right") - 1
                offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[text]), pa.array(end - start), pa.array(period)], fields=list(run_type))
                yield pa.record_batch([part.column(0), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(offsets), runs),
                                       joined_words(words, kept)], schema=schema)

    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Find every stretch of words that repeats a phrase back to back, and the text without the repeats.

    Words are split at ASCII white space and compared as they are. A run has a
    smallest period ``p``, meaning that words ``p`` apart are equal, spans at least two periods and
    ``least`` words (8 or more), and can't be extended. Returns ``<id_col>, n_words, runs, kept_text`` for every
    row: ``runs`` are structs ``start, length, period`` in words, ordered by start and
    period, and ``kept_text`` joins the words by one space that lie in no run beyond its first
    period. Null texts and texts without words have no runs and an empty ``kept_text``. Rows are
    independent, so repeated ones and those without an id are treated like all others. Other columns are ignored,
    and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(
        _search(least), "id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept binary"
    ).select(F.col("id").alias(id_col), "n_words", "runs", F.col("kept").cast("string").alias("kept_text"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of a document table its number of runs, the longest one, and digests of all runs and of the text without repeats.

    Ties for the longest run go to the smaller start, then the smaller period; without runs its columns are null.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )
