"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each character from the ones before it.
Texts are read as lower-case letters, every run of other characters as one
blank. All labelled texts are counted, in parallel; the models are built from
the counts of distinct character groups, which level off as texts grow. They lie in
sorted arrays of packed character hashes with one column of log
probabilities per language, so that one search scores a character in all languages.
Models too large to be sent to every task stay tables, and joins look up the same estimates.

A text gets the language whose model needs the fewest bits per character. It is
rejected if even that is far more than the model needs for the texts it was
built from, given the text's length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.words import slices, utf8
from tallydesk.plans.storage import Staging

ORDER = 4
#: Models of up to so many distinct groups are sent to every task; larger ones stay tables.
MOST_GROUPS = 4_000_000
UNKNOWN = "und"
#: Standard errors above a model's own cross-entropy at which a text is rejected; neighbouring characters
#: depend on each other, which makes the true standard error about twice the one of independent characters.
REJECT_ERRORS, DEPENDENCE, REJECT_SLACK = 6.0, 2.0, 0.5
#: Characters that count towards the score's certainty.
CERTAIN_AT = 100
_SLICE = 1 << 20


@functools.cache
def _characters() -> np.ndarray:
    """For every code point a 16-bit hash of its lower-case letter, or 1 if it is no letter."""
    codes = np.ones(0x110000, dtype=np.uint16)
    for code in range(0x33480):  # no letters above
        if (char := chr(code)).isalpha():
            low = ord(char.lower()[0])
            codes[code] = low if 1 < low < 0x10000 else (low * 40503) % 65521 + 2
    return codes


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, each text after a blank, and where texts begin."""
    data, offs = utf8(column)
    data = np.insert(data, offs[:-1], 0x0A)
    lead = (data & 0xC0) != 0x80
    begin = np.append(0, np.cumsum(lead))[offs + np.arange(len(offs))]
    codes = _characters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1)
    keep[begin[:-1]] = True
    return codes[keep], np.append(0, np.cumsum(keep))[begin]


def _groups(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each character, it and the three before it, with blanks before a text's start."""
    packed = codes.astype(np.uint64)
    place = np.arange(len(codes)) - np.repeat(begin[:-1], np.diff(begin))
    for back in range(1, ORDER):
        earlier = np.ones(len(codes), dtype=np.uint64)
        earlier[back:] = codes[:-back]
        earlier[place < back] = 1
        packed |= earlier << np.uint64(16 * back)
    return packed


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character groups of each language, added up over a slice."""
    for batch in batches:
        for part in slices(batch, limit=_SLICE):
            names = part.column(1).dictionary_encode()
            which = np.asarray(names.indices)
            for k, name in enumerate(names.dictionary.to_pylist()):
                codes, begin = _letters(part.column(0).filter(pa.array(which == k)))
                groups = np.delete(_groups(codes, begin), begin[:-1])
                found, counts = np.unique(groups, return_counts=True)
                yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                       pa.array(counts)], names=["language", "letters", "n"])


class LanguageModels(NamedTuple):
    """For each order from 1: known groups with log probabilities, and contexts with log back-off weights."""

    languages: list[str]
    keys: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    entropy: np.ndarray
    spread: np.ndarray


class LanguageTables(NamedTuple):
    """The same for models of any size: for each order from 1, every language's own share of a group's probability and its back-off weights.

    Both are tables ``key, of`` with an array of ``(language, value)``. ``summary`` has no groups.
    """

    summary: LanguageModels
    shares: list[DataFrame]
    weights: list[DataFrame]
    letters: int


def _estimate(languages: list[str], which: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Interpolated Kneser-Ney estimates from the counts of the longest groups."""
    names, at = np.unique(keys, return_inverse=True)
    table = np.zeros((len(names), len(languages)))
    np.add.at(table, (at, which), counts)
    levels = [(names, table)]
    for size in range(ORDER - 1, 0, -1):  # shorter groups count the different characters seen before them
        shorter, at = np.unique(levels[0][0] & np.uint64((1 << 16 * size) - 1), return_inverse=True)
        seen = np.zeros((len(shorter), len(languages)))
        np.add.at(seen, at, levels[0][1] > 0)
        levels.insert(0, (shorter, seen))
    chances, contexts, weights = [], [], []
    for size, (names, seen) in enumerate(levels, 1):
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        before, at = np.unique(names >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(before), len(languages)))
        np.add.at(total, at, seen)
        np.add.at(kinds, at, seen > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        lower = 1 / (len(levels[0][0]) + 1) if size == 1 else np.exp(
            chances[-1][np.searchsorted(levels[size - 2][0], names & np.uint64((1 << 16 * (size - 1)) - 1))])
        chance = np.maximum(seen - discount, 0) / np.maximum(total, 1)[at] + weight[at] * lower
        chances.append(np.log(chance))
        contexts.append(before)
        weights.append(np.log(weight))
    share = table / table.sum(axis=0)
    entropy = -(share * chances[-1]).sum(axis=0)
    spread = np.sqrt((share * (chances[-1] + entropy) ** 2).sum(axis=0))
    return LanguageModels(languages, [k for k, _ in levels], [c.astype(np.float32) for c in chances], contexts,
                          [w.astype(np.float32) for w in weights], entropy, spread)


def _shorter(key: str, size: int) -> Column:
    return F.col(key) if size == ORDER else F.col(key).bitwiseAND(F.lit((1 << 16 * size) - 1))


def _estimate_tables(counted: DataFrame) -> LanguageTables:
    """The estimates of :func:`_estimate` as tables."""
    staging = Staging(counted.sparkSession, "language-models")
    languages = sorted(row.language for row in counted.select("language").distinct().collect())
    which = F.array_position(F.array(*map(F.lit, languages)), F.col("language")).cast("int") - 1
    levels = [staging.keep(counted.select(which.alias("k"), F.col("letters").alias("key"), F.col("n").alias("seen")))]
    for size in range(ORDER - 1, 0, -1):
        levels.insert(0, staging.keep(levels[0].groupBy("k", _shorter("key", size).alias("key")).agg(F.count(F.lit(1)).alias("seen"))))
    listed = F.collect_list(F.struct("k", "value")).alias("of")
    shares, weights = [], []
    for level in levels:
        few = {row.k: (row.once, row.twice) for row in level.groupBy("k").agg(
            F.count_if(F.col("seen") == 1).alias("once"), F.count_if(F.col("seen") == 2).alias("twice")).collect()}
        discounts = [min(max(once / max(once + 2 * twice, 1), 0.1), 0.9) for once, twice in (few[k] for k in range(len(languages)))]
        discount = F.array(*map(F.lit, discounts))[F.col("k")]
        level = level.withColumn("before", F.shiftrightunsigned("key", 16))
        before = staging.keep(level.groupBy("k", "before").agg(F.sum("seen").alias("total"), F.count(F.lit(1)).alias("kinds")))
        shares.append(staging.keep(level.join(before, ["k", "before"]).withColumn("value", (F.col("seen") - discount) / F.col("total"))
                                   .groupBy("key").agg(listed)))
        weights.append(staging.keep(before.withColumn("value", discount * F.col("kinds") / F.col("total"))
                                    .groupBy(F.col("before").alias("key")).agg(listed)))
    tables = LanguageTables(LanguageModels(languages, [], [], [], [], np.zeros(0), np.zeros(0)), shares, weights, shares[0].count())
    chance = F.col("chances")[F.col("k")]
    sums = {row.k: row for row in levels[-1].join(_table_chances(tables, shares[-1].select("key")), "key").groupBy("k").agg(
        F.sum("seen").alias("n"), F.sum(F.col("seen") * chance).alias("one"), F.sum(F.col("seen") * chance * chance).alias("two")).collect()}
    n, one, two = np.array([(sums[k].n, sums[k].one, sums[k].two) for k in range(len(languages))]).T
    return tables._replace(summary=tables.summary._replace(entropy=-one / n, spread=np.sqrt(np.maximum(two / n - (one / n) ** 2, 0))))


def _interpolate(languages: int, letters: int):
    def dense(column: pa.Array, missing: float) -> np.ndarray:
        out = np.full((len(column), languages), missing)
        flat = column.flatten()
        sizes = np.asarray(column.value_lengths().fill_null(0))
        out[np.repeat(np.arange(len(column)), sizes), np.asarray(flat.field(0))] = np.asarray(flat.field(1))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = np.full((batch.num_rows, languages), 1 / (letters + 1))
            for size in range(1, ORDER + 1):
                share, weight = (batch.column(batch.schema.get_field_index(f"{name}{size}")) for name in ("share", "weight"))
                chance = dense(share, 0.0) + dense(weight, 1.0) * chance
            at = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * languages)
            yield pa.record_batch([batch.column(batch.schema.get_field_index("key")),
                                   pa.ListArray.from_arrays(at, pa.array(np.log(chance).ravel()))], names=["key", "chances"])

    return run


def _table_chances(tables: LanguageTables, groups: DataFrame) -> DataFrame:
    """``key, chances`` for distinct groups ``key``: what :func:`log_chances` gives."""
    for size in range(1, ORDER + 1):
        for name, table, key in (("share", tables.shares, _shorter("key", size)),
                                 ("weight", tables.weights, F.shiftrightunsigned(_shorter("key", size), 16))):
            known = table[size - 1].select(F.col("key").alias("_key"), F.col("of").alias(f"{name}{size}"))
            groups = groups.withColumn("_at", key).join(known, F.col("_at") == F.col("_key"), "left").drop("_at", "_key")
    return groups.mapInArrow(_interpolate(len(tables.summary.languages), tables.letters), "key bigint, chances array<double>")


def learn_languages(docs: DataFrame, text_col: str = "text",
                    language_col: str = "lang") -> LanguageModels | LanguageTables | None:
    """Models of all languages that label a text with a letter; rows without text or label are left out. None if no row is left."""
    counted = (
        docs.select(F.col(text_col).cast("string").alias("text"), F.col(language_col).cast("string").alias("language"))
        .dropna().mapInArrow(_count, "language string, letters bigint, n bigint")
        .groupBy("language", "letters").agg(F.sum("n").alias("n"))
    )
    staged = counted.persist()
    if staged.count() > MOST_GROUPS:
        tables = _estimate_tables(staged)
        staged.unpersist()
        return tables
    table = staged.toArrow()
    staged.unpersist()
    names = table.column("language").combine_chunks().dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    if not languages:
        return None
    place = np.array([languages.index(x) for x in names.dictionary.to_pylist()])
    return _estimate(languages, place[np.asarray(names.indices)], np.asarray(table.column("letters")).view(np.uint64),
                     np.asarray(table.column("n")))


def log_chances(models: LanguageModels, groups: np.ndarray) -> np.ndarray:
    """The log probability of each group's last character after the others, a column per language."""
    result = np.zeros((len(groups), len(models.languages)), dtype=np.float32)
    todo = np.arange(len(groups))
    for size in range(len(models.keys), 0, -1):
        known, key = models.keys[size - 1], groups[todo] & np.uint64((1 << 16 * size) - 1)
        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
        found = known[at] == key
        if found.all():
            result[todo] += models.chances[size - 1][at]
            return result
        result[todo[found]] += models.chances[size - 1][at[found]]
        todo, key = todo[~found], key[~found] >> np.uint64(16)
        before = models.contexts[size - 1]
        at = np.minimum(np.searchsorted(before, key), len(before) - 1)
        there = before[at] == key
        result[todo[there]] += models.weights[size - 1][at[there]]
    result[todo] -= np.float32(np.log(len(models.keys[0]) + 1))
    return result


_FOUND = pa.schema([("id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                    ("cross_entropy", pa.float64()), ("rejected", pa.bool_())])
_FOUND_DDL = "id bigint, lang_pred string, score double, cross_entropy double, rejected boolean"


def _choose(models: LanguageModels, ids: pa.Array, cross: np.ndarray, size: np.ndarray, lettered: np.ndarray) -> pa.RecordBatch:
    """The result for texts of ``size`` characters with a cross-entropy per language."""
    best = cross.argmin(axis=1)
    least = cross.min(axis=1)
    score = 1 / np.exp((least[:, None] - cross) * np.minimum(size, CERTAIN_AT)[:, None]).sum(axis=1)
    most = models.entropy[best] + REJECT_SLACK + REJECT_ERRORS * DEPENDENCE * models.spread[best] / np.sqrt(size)
    names = np.array([*models.languages, UNKNOWN], dtype=object)
    return pa.record_batch([
        ids, pa.array(names[np.where(lettered, best, len(models.languages))], pa.string()),
        pa.array(np.where(lettered, score, 0.0)), pa.array(least, mask=~lettered),
        pa.array(~lettered | (least > most))], schema=_FOUND)


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each text has each character group."""
    for batch in batches:
        for part in slices(batch, limit=_SLICE):
            codes, begin = _letters(part.column(1))
            table = pa.table({"at": np.delete(np.repeat(np.arange(part.num_rows), np.diff(begin)), begin[:-1]),
                              "key": np.delete(_groups(codes, begin), begin[:-1]).view(np.int64)})
            table = table.group_by(["at", "key"]).aggregate([([], "count_all")]).combine_chunks()
            for found in table.to_batches():
                yield pa.record_batch([part.column(0).take(found.column("at")), found.column("key"), found.column("count_all")],
                                      names=["digest", "key", "n"])


def _identify_by_tables(tables: LanguageTables, texts: DataFrame) -> DataFrame:
    """The same as :func:`_identify`, each distinct text scored once."""
    staging = Staging(texts.sparkSession, "languages")
    languages = len(tables.summary.languages)
    texts = texts.withColumn("digest", F.sha2("text", 256))
    groups = staging.keep(texts.select("digest", "text").dropna().dropDuplicates(["digest"])
                          .mapInArrow(_text_groups, "digest string, key bigint, n bigint"))
    chances = staging.keep(_table_chances(tables, groups.select("key").distinct()))
    sums = groups.join(chances, "key").groupBy("digest").agg(
        F.sum("n").alias("size"), F.array(*(F.sum(F.col("n") * F.col("chances")[k]) for k in range(languages))).alias("sums"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = np.asarray(batch.column(1).is_valid())
            size = np.asarray(batch.column(1).fill_null(1))
            cross = np.zeros((batch.num_rows, languages))
            cross[lettered] = -np.asarray(batch.column(2).flatten()).reshape(-1, languages) / size[lettered, None]
            yield _choose(summary, batch.column(0), cross, size, lettered)

    summary = tables.summary
    return texts.select("id", "digest").join(sums, "digest", "left").select("id", "size", "sums").mapInArrow(run, _FOUND_DDL)


def _identify(models: LanguageModels | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=_SLICE):
                codes, begin = _letters(part.column(1))
                lettered = np.add.reduceat(codes != 1, begin[:-1]) > 0
                if models is None:
                    n = part.num_rows
                    yield pa.record_batch([part.column(0), pa.array([UNKNOWN] * n), pa.array(np.zeros(n)),
                                           pa.nulls(n, pa.float64()), pa.array(np.ones(n, bool))], schema=_FOUND)
                    continue
                chances = log_chances(models, _groups(codes, begin))
                chances[begin[:-1]] = 0  # the blank that was put before the text
                size = np.maximum(np.diff(begin) - 1, 1)
                cross = -np.add.reduceat(chances, begin[:-1], axis=0, dtype=np.float64) / size[:, None]
                yield _choose(models, part.column(0), cross, size, lettered)

    return run


def identify_languages(docs: DataFrame, models: LanguageModels | LanguageTables | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The language of every text: ``<id_col>, lang_pred, score, cross_entropy, rejected``.

    ``score`` is the language's share of the likelihood, from 0 to 1, and
    ``cross_entropy`` its nats per character. A null text, or one without any
    letter, is ``und`` with a score of 0, no cross-entropy, and rejected; so is every text if there
    are no models. Equal scores go to the language that sorts first. Repeated rows get
    equal results, other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = _identify_by_tables(models, texts) if isinstance(models, LanguageTables) else texts.mapInArrow(_identify(models), _FOUND_DDL)
    return found.withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by their ids, that the models don't learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each row of a folder's ``documents`` table, learned from the rows that aren't held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
