"""Removes passages that occur more than once in a document table, by fixed-block anchors.

A passage is a run of ``window`` words; it is repeated if the same run starts
anywhere else, in the same document or another. Every run of that length
contains a whole block of half the length that starts at a multiple of the block length.

1. *Anchors.* The non-overlapping blocks of all documents form an index, and
   every block-long rolling window of every document is looked up in it. A
   window that meets the block of another place marks a region where a passage may repeat.
2. *Extension.* In marked regions, all full-length windows are hashed and
   compared over the whole table. Runs of windows confirmed there are the maximal exact repeats.
3. *Removal.* Every word that a confirmed window covers is dropped.

Lookups travel packed: a task sends, per hash bucket, arrays of short hashes
and positions, about five bytes for each window. Windows that a task sees
twice are settled there, so a passage that a third of all documents share
reaches its bucket once from each task. Anchors compare 32 bits within a
bucket, which can only add regions to check; the extension compares 64 bits
within a bucket. No pairs of documents are ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.words import find_words, mix, slices, utf8, window_hashes, word_hashes
from tallydesk.plans.storage import Staging

#: Windows that a task gathers before it sends them off.
FLUSH_WINDOWS = 1 << 20

INDEX, PROBE, KNOWN = 0, 1, 2
PACK = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("hashes", pa.binary()), ("low", pa.binary()),
                  ("high", pa.binary()), ("keys", pa.binary()), ("runs", pa.binary())])
PACK_DDL = "bucket int, kind int, hashes binary, low binary, high binary, keys binary, runs binary"


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive pieces of an array as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _pack(kind: int, bucket: np.ndarray, hashes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its windows; they come ordered by key and place."""
    order = np.argsort(bucket, kind="stable")
    bucket, hashes, keys, places = bucket[order], hashes[order], keys[order], places[order]
    new = np.ones(len(bucket), dtype=bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (keys[1:] != keys[:-1]) | (places[1:] < places[:-1])
    gaps = places.astype(np.uint32)
    gaps[1:][~new[1:]] -= places[:-1][~new[1:]].astype(np.uint32)
    run = np.flatnonzero(new)
    names, at = np.unique(bucket, return_index=True)
    bounds, run_bounds = np.append(at, len(bucket)), np.append(np.searchsorted(run, at), len(run))
    return pa.record_batch([
        pa.array(names.astype(np.int32)), pa.array(np.full(len(names), kind, np.int32)), _binary(hashes, bounds),
        _binary(gaps.astype(np.uint8), bounds), _binary(gaps >> np.uint32(8), bounds), _binary(keys[run], run_bounds),
        _binary(np.diff(np.append(run, len(bucket))).astype(np.uint32), run_bounds)], schema=PACK)


def _unpack(row: dict, hash_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes, keys and places of a packed row."""
    gaps = np.frombuffer(row["low"], np.uint8) + (np.frombuffer(row["high"], np.uint32).astype(np.int64) << 8)
    runs = np.frombuffer(row["runs"], np.uint32).astype(np.int64)
    sums = np.cumsum(gaps)
    heads = np.cumsum(runs) - runs
    places = sums - np.repeat(sums[heads] - gaps[heads], runs)
    return np.frombuffer(row["hashes"], hash_type), np.repeat(np.frombuffer(row["keys"], np.int64), runs), places


def _place(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One number for a place in a document."""
    return mix(keys.view(np.uint64)) + places.astype(np.uint64)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _runs_within(words, hashes: np.ndarray, size: int, keys: np.ndarray):
    """Hash, key and place of every window of ``size`` words that lies within one text."""
    full = np.maximum(words.counts - size + 1, 0)
    owner = np.repeat(np.arange(len(full)), full)
    places = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    return window_hashes(hashes, size)[words.first[owner] + places], keys[owner], places


def _repeats(hashes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks the windows whose hash also stands at another place of this flush."""
    order = np.argsort(hashes, kind="stable")
    found, spot = hashes[order], _place(keys, places)[order]
    head = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
    low, high = (np.minimum.reduceat(spot, head), np.maximum.reduceat(spot, head)) if len(head) else (spot, spot)
    marks = np.zeros(len(hashes), dtype=bool)
    marks[order] = np.repeat(low != high, np.diff(np.append(head, len(found))))
    return marks


def _gathered(batches: Iterator[pa.RecordBatch], windows_of) -> Iterator[tuple[np.ndarray, ...]]:
    """The windows of many slices of text at a time."""
    held, count = [], 0
    for batch in batches:
        for part in slices(batch):
            held.append(windows_of(part))
            count += len(held[-1][0])
            if count >= FLUSH_WINDOWS:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _anchors(block: int, buckets: int):
    """Index rows of the aligned blocks, lookups of all rolling windows, and regions already known to repeat."""

    def windows_of(part: pa.RecordBatch):
        words = find_words(*utf8(part.column(1)))
        return _runs_within(words, word_hashes(words), block, np.asarray(part.column(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, keys, places in _gathered(batches, windows_of):
            twice = _repeats(hashes, keys, places)
            bucket, short = _bucket(hashes, buckets), hashes.astype(np.uint32)
            aligned = np.flatnonzero(places % block == 0)
            _, at = np.unique(hashes[aligned], return_index=True)
            once = np.sort(aligned[at])
            yield _pack(INDEX, bucket[once], short[once], keys[once], places[once])
            if not twice.all():
                yield _pack(PROBE, bucket[~twice], short[~twice], keys[~twice], places[~twice])
            if twice.any():
                keys, regions = keys[twice], places[twice] // block
                new = np.append(True, (keys[1:] != keys[:-1]) | (regions[1:] != regions[:-1]))
                keys, regions = keys[new], regions[new]
                yield _pack(KNOWN, (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int32),
                            np.zeros(len(keys), np.uint8), keys, regions)

    return run


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Iterator[dict]]]:
    rows = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
    return groupby(rows, key=lambda row: (row["bucket"], row["kind"]))


def _look_up(block: int):
    """``(key, region)`` of every lookup that meets a block of another place; index rows of a bucket come first."""
    schema = pa.schema([("key", pa.int64()), ("region", pa.int64())])

    def rows_of(keys: np.ndarray, regions: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(keys), pa.array(regions.astype(np.int64))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, index = None, np.zeros(0, np.uint32)
        for (bucket, kind), rows in _by_bucket(batches):
            if bucket != here:
                here, index = bucket, np.zeros(0, np.uint32)
            if kind == INDEX:
                found, keys, places = map(np.concatenate, zip(*(_unpack(r, np.uint32) for r in rows), strict=True))
                spot = _place(keys, places)
                order = np.argsort(found, kind="stable")
                found, spot = found[order], spot[order]
                head = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                index, low, high = found[head], np.minimum.reduceat(spot, head), np.maximum.reduceat(spot, head)
            elif kind == PROBE and len(index):
                for found, keys, places in (_unpack(r, np.uint32) for r in rows):
                    at = np.minimum(np.searchsorted(index, found), len(index) - 1)
                    hit = np.flatnonzero(index[at] == found)
                    at, spot = at[hit], _place(keys[hit], places[hit])
                    hit = hit[(low[at] != spot) | (high[at] != spot)]
                    if len(hit):
                        yield rows_of(keys[hit], places[hit] // block)
            elif kind == KNOWN:
                for _, keys, regions in (_unpack(r, np.uint8) for r in rows):
                    yield rows_of(keys, regions)

    return run


def _candidates(regions: pa.Array, counts: np.ndarray, block: int, window: int) -> np.ndarray:
    """Marks, over the words of all texts, where a full window starts that a marked region touches."""
    first = np.cumsum(counts) - counts
    lists = regions.fill_null([]) if regions.null_count else regions
    owner = np.repeat(np.arange(len(counts)), np.diff(np.asarray(lists.offsets)))
    at = np.asarray(lists.flatten()) * block
    last = counts[owner] - window  # the last place where a window fits
    low, high = np.maximum(at - (window - block), 0), np.minimum(at + block - 1, last)
    fits = low <= high
    edge = np.zeros(counts.sum() + 1, dtype=np.int64)
    np.add.at(edge, (first[owner] + low)[fits], 1)
    np.add.at(edge, (first[owner] + high + 1)[fits], -1)
    return np.cumsum(edge)[:-1] > 0


def _extend(block: int, window: int, buckets: int):
    """Full windows of the marked regions, packed; of those seen twice here, one tells the others."""

    def windows_of(part: pa.RecordBatch):
        words = find_words(*utf8(part.column(1)))
        starts = np.flatnonzero(_candidates(part.column(3), words.counts, block, window))
        owner = words.owner[starts]
        hashes = window_hashes(word_hashes(words), window)
        return hashes[starts], np.asarray(part.column(0))[owner], starts - words.first[owner]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, keys, places in _gathered(batches, windows_of):
            twice = _repeats(hashes, keys, places)
            bucket, inner = _bucket(hashes, buckets), mix(hashes, 5)
            if not twice.all():
                yield _pack(PROBE, bucket[~twice], inner[~twice], keys[~twice], places[~twice])
            if twice.any():
                _, at = np.unique(hashes[twice], return_index=True)
                at = np.sort(np.flatnonzero(twice)[at])
                yield _pack(INDEX, bucket[at], inner[at], keys[at], places[at])

    return run


def _refute():
    """``(key, place)`` of the windows that stand at one place only."""
    schema = pa.schema([("key", pa.int64()), ("place", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, sure = None, np.zeros(0, np.uint64)
        for (bucket, kind), rows in _by_bucket(batches):
            if bucket != here:
                here, sure = bucket, np.zeros(0, np.uint64)
            if kind == INDEX:
                sure = np.unique(np.concatenate([_unpack(r, np.uint64)[0] for r in rows]))
                continue
            hashes, keys, places = map(np.concatenate, zip(*(_unpack(r, np.uint64) for r in rows), strict=True))
            alone = ~_repeats(hashes, keys, places)
            if len(sure):
                at = np.minimum(np.searchsorted(sure, hashes), len(sure) - 1)
                alone &= sure[at] != hashes
            yield pa.record_batch([pa.array(keys[alone]), pa.array(places[alone])], schema=schema)

    return run


def _remove(block: int, window: int):
    """Word counts and the remaining text of every document."""
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(*utf8(part.column(1)))
                repeated = _candidates(part.column(3), words.counts, block, window)
                lists = part.column(4).fill_null([])
                owner = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(lists.offsets)))
                repeated[words.first[owner] + np.asarray(lists.flatten())] = False
                edge = np.zeros(len(repeated) + window, dtype=np.int64)
                edge[: len(repeated)] += repeated
                edge[window:] -= repeated
                kept = np.cumsum(edge)[: len(repeated)] == 0
                counts = np.bincount(words.owner, kept, minlength=part.num_rows).astype(np.int64)

                owner, starts, ends = words.owner[kept], words.starts[kept], words.ends[kept]
                last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
                data = words.data.copy()
                data[ends[~last]] = 0x20  # a white-space byte follows every word but a text's last
                span = ends - starts + ~last
                at = np.repeat(starts - (np.cumsum(span) - span), span) + np.arange(span.sum())
                sizes = np.bincount(owner, span, minlength=part.num_rows).astype(np.int64)
                yield pa.record_batch([part.column(2), pa.array(words.counts), pa.array(words.counts - counts),
                                       _binary(data[at], np.append(0, np.cumsum(sizes)))], schema=schema)

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Drop every word covered by a run of ``window`` words that also starts anywhere else.

    Words are split at ASCII white space and compared as they are. Whether a run repeats is
    judged on the input, so all its places lose it. Returns ``<id_col>, n_words,
    n_removed, kept_text`` for every row, the kept words joined by one space. A null
    text has no words, and texts shorter than ``window`` stay whole. Rows equal in
    id and text are one document and don't repeat each other. Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "repeated-passages")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = (window + 1) // 2
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.select(F.xxhash64("id", "text").alias("key"), "text", "id")

    def by_bucket(packs: DataFrame) -> DataFrame:
        return packs.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "kind")

    regions = staging.keep(
        by_bucket(texts.select("key", "text").mapInArrow(_anchors(block, buckets), PACK_DDL))
        .mapInArrow(_look_up(block), "key bigint, region bigint")
        .groupBy("key").agg(F.collect_set("region").alias("regions"))
    )
    marked = texts.join(regions.hint("shuffle_hash"), "key", "left").select("key", "text", "id", "regions")
    refuted = (
        by_bucket(marked.filter("regions IS NOT NULL").mapInArrow(_extend(block, window, buckets), PACK_DDL))
        .mapInArrow(_refute(), "key bigint, place bigint")
        .groupBy("key").agg(F.collect_set("place").alias("refuted"))
    )
    return (
        marked.join(refuted.hint("shuffle_hash"), "key", "left").select("key", "text", "id", "regions", "refuted")
        .mapInArrow(_remove(block, window), "id bigint, n_words bigint, n_removed bigint, kept binary")
        .select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
    )


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from each row of a folder's ``documents`` table, with a digest of what is left."""
    kept = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
