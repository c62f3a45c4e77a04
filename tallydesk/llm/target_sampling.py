"""Draws the documents whose wording is closest to a target corpus, by importance resampling.

A text's features are its runs of one to three consecutive words. Each falls
into a bucket by the CRC-32 of its bytes. A bucket's gain is the log ratio of
its share in the target corpus to its share in the documents, and a document's
weight is the sum over its features. Gumbel noise that depends on the id alone makes the
highest scores a draw without replacement in proportion to the weights.

Texts are read by an Aho-Corasick automaton over the distinct words of the
slice at hand, each bounded by delimiters, so that every word of the text ends exactly one match.
A match carries its word's CRC and length. The CRC of longer features follows
from those of adjacent words, so no feature is ever put together as text. No
dictionary leaves its task: tasks exchange bucket counts, of which there is a fixed number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.llm.words import slices, utf8
from tallydesk.plans.storage import Staging

LONGEST_FEATURE = 3

#: Every byte as the automaton reads it: A-Z in lower case, ASCII other than letters and digits as a blank.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

_BYTES = np.arange(256, dtype=np.uint32)
_BYTE_STEP = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], dtype=np.uint32)
#: Lengths whose CRC shift is tabulated; longer ones are put together from powers of two.
_SHORT = 64


def _zero_bytes(longest: int) -> np.ndarray:
    """``[n, k, b]``: what byte ``k`` of a CRC, if it is ``b``, becomes when ``n`` zero bytes follow."""
    rows = [np.stack([_BYTES << np.uint32(8 * k) for k in range(4)])]
    for _ in range(longest):
        rows.append((rows[-1] >> np.uint32(8)) ^ _BYTE_STEP[rows[-1] & np.uint32(255)])
    return np.stack(rows)


_SHIFTS = _zero_bytes(_SHORT)


def _shift(tables: np.ndarray, crcs: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    out = tables[lengths, 0, crcs & np.uint32(255)]
    for k in range(1, 4):
        out = out ^ tables[lengths, k, (crcs >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The share that CRCs keep in the CRC of a longer text, once ``lengths`` more bytes have followed."""
    out = _shift(_SHIFTS, crcs, np.minimum(lengths, _SHORT))
    left = np.where(lengths > _SHORT, lengths - _SHORT, 0)
    power = _SHIFTS[1:2]
    while left.any():
        odd = np.flatnonzero(left & 1)
        out[odd] = _shift(power, out[odd], 0)
        left = left >> 1
        power = _shift(power, power, 0)
    return out


_BLANK = np.array([crc32(b" ")], dtype=np.uint32)


def features(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the text and bucket of each of their features."""
    data, offs = utf8(column)
    data = np.insert(_READ[data], offs, 0x20)
    offs = offs + np.arange(len(offs))
    starts = np.flatnonzero((data[1:] != 0x20) & (data[:-1] == 0x20))
    counts = np.diff(np.searchsorted(starts, offs))
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return counts, none, none
    text = data.tobytes().decode("latin-1")  # one character per byte, so lengths are those in UTF-8
    automaton = ahocorasick.Automaton()
    for word in set(text.split(" ")) - {""}:
        automaton.add_word(f" {word} ", len(word) << 32 | crc32(word.encode("latin-1")))
    automaton.make_automaton()
    payload = np.fromiter(map(itemgetter(1), automaton.iter(text)), np.int64, len(starts))
    crcs, lengths = payload.astype(np.uint32), payload >> 32

    owner = np.repeat(np.arange(len(counts)), counts)
    follows = crcs ^ shifted(np.broadcast_to(_BLANK, crcs.shape), lengths)  # the word after a blank
    run, owners, found = crcs, [owner], [crcs]
    for size in range(1, LONGEST_FEATURE):
        run = shifted(run[:-1], lengths[size:] + 1) ^ follows[size:]
        inside = owner[size:] == owner[:-size]
        owners.append(owner[size:][inside])
        found.append(run[inside])
    return counts, np.concatenate(owners), np.concatenate(found).astype(np.int64) % buckets


def _count(buckets: int):
    schema = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(features(part.column(0), buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], schema=schema)

    return run


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a one-column table ``text`` fall into each bucket."""
    counted = texts.mapInArrow(_count(buckets), "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.collect():  # at most ``buckets`` rows
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target to that in the documents, rounded down."""
    s, t = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(documents.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _weigh(gains: np.ndarray):
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts, owner, found = features(part.column(1), len(gains))
                weight = np.bincount(owner, gains[found], minlength=len(counts))
                yield pa.record_batch([part.column(0), pa.array(counts), pa.array(np.bincount(owner, minlength=len(counts))),
                                       pa.array(weight.astype(np.int64))], schema=schema)

    return run


def sample_like_target(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the drawn ``percent`` of them.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case. ``target`` needs a column ``text``. Returns ``<id_col>, n_features, weight, score, rank`` for every
    row; ``rank`` counts from 1 at the highest score and is null for documents that are not drawn.
    Ties go to the smaller id. Documents of fewer than ``least_words`` words, and those without an id, are
    neither drawn nor counted in the share; without an id there is no score either. Null texts and texts
    without words have no features and the weight 0. Repeated rows are drawn as often as they occur, an empty
    target leaves all weights to the documents' own counts, other columns are ignored, and an empty
    table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "target-sampling")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), buckets),
                         bucket_counts(target.select(F.col("text").cast("string").alias("text")), buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(2.0**32))))
    scored = staging.keep(
        texts.mapInArrow(_weigh(gains), "id bigint, n_words bigint, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + noise)
    )
    eligible = F.coalesce((F.col("n_words") >= least_words) & F.col("id").isNotNull(), F.lit(False))
    drawn = scored.filter(eligible).count() * percent // 100

    # Ranks without one global task: rows go to ranges of scores, and each range knows how many rows lie before it.
    order = [F.desc("score"), F.asc("id")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staging.keep(scored.filter(eligible).repartitionByRange(parts, *order).withColumn("range", F.spark_partition_id()))
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    earlier = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("earlier"))
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return ranged.join(earlier, "range").select(*columns, place.alias("rank")).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank"))
    ).unionByName(scored.filter(~eligible).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twentieth of a folder's ``documents`` table drawn for its likeness to the ``benchmark`` table, among all rows."""
    return sample_like_target(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
