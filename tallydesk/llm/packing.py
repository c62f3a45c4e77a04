"""Packs documents into sequences of a fixed number of tokens, by repeated length patterns.

How well lengths fit together depends only on how many documents have each
length, at most ``capacity`` numbers however large the table is. From these:

1. patterns of one to three lengths that fill a sequence exactly are listed;
2. non-negative least squares fits how often to repeat each pattern, so that
   together they use up the lengths;
3. the repeats are rounded down, and what remains is packed best-fit, longest first.

Documents then take their places in parallel: the k-th document of a length
takes the k-th place for that length. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.llm.tokens import word_tokenizer
from tallydesk.llm.words import slices, utf8
from tallydesk.plans.storage import Staging

#: Patterns of three lengths listed for each longest length.
TRIPLES = 12
STEPS = 400


def length_patterns(counts: np.ndarray) -> np.ndarray:
    """Triples of lengths in descending order, 0 for none, that exist and sum to the capacity ``len(counts) - 1``."""
    capacity = len(counts) - 1
    there = np.flatnonzero(counts)
    there = there[there > 0]
    exists = counts > 0
    rows = [np.array([[capacity, 0, 0]])] if exists[capacity] else []
    for longest in there[there < capacity][::-1]:
        rest = capacity - longest
        if rest <= longest and exists[rest]:
            rows.append(np.array([[longest, rest, 0]]))
        middle = there[(there <= min(longest, rest - 1)) & (2 * there >= rest)]
        middle = middle[exists[rest - middle]]
        if len(middle):
            middle = middle[np.unique(np.linspace(0, len(middle) - 1, TRIPLES).astype(int))]
            rows.append(np.stack([np.full(len(middle), longest), middle, rest - middle], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 3), dtype=np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative repeats that bring the patterns' lengths closest to ``counts`` in least squares."""
    size = len(counts)
    target = counts.astype(float)
    target[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], x, minlength=size) for k in range(3))
        total[0] = 0
        return total

    def back(y: np.ndarray) -> np.ndarray:
        return y[patterns].sum(axis=1)

    x = ahead = np.zeros(len(patterns))
    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = back(used(probe))
        steepest = np.linalg.norm(probe)
        probe /= steepest
    pace = 1.0
    for _ in range(steps):  # accelerated projected gradient
        new = np.maximum(0, ahead - back(used(ahead) - target) / (1.05 * steepest))
        new_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / new_pace * (new - x)
        x, pace = new, new_pace
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """``(((length, how many), ...), repeats)`` for groups of sequences filled alike.

    ``counts[n]`` documents have ``n`` tokens; ``len(counts) - 1`` is the capacity.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64)
    left[0] = 0
    plan = []
    patterns = length_patterns(left)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left) + 1e-6).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            lengths, many = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            times = min(repeats[k], (left[lengths] // many).min())
            if times > 0:
                left[lengths] -= times * many
                plan.append((tuple(zip(lengths.tolist(), many.tolist(), strict=True)), int(times)))
    room: dict[int, list] = defaultdict(list)  # free tokens -> [pattern, repeats]
    free = np.zeros(capacity + 1, dtype=bool)

    def leave(space: int, pattern: tuple, times: int) -> None:
        if times:
            room[space].append((pattern, times))
            free[space] = True

    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            fits = np.flatnonzero(free[length:])
            if not len(fits):
                each = min(capacity // length, todo)
                leave(capacity - each * length, ((length, each),), todo // each)
                todo %= each
                continue
            space = length + int(fits[0])
            pattern, times = room[space].pop()
            free[space] = bool(room[space])
            each = min(space // length, todo)
            taken = min(times, todo // each)
            leave(space, pattern, times - taken)
            leave(space - each * length, (*pattern, (length, each)), taken)
            todo -= taken * each
    return plan + [group for groups in room.values() for group in groups]


def _places(plan: list) -> tuple[np.ndarray, ...]:
    """For runs of ranks within a length: length and first rank, first sequence, offset, and documents per sequence."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for pattern, times in plan:
        offset = 0
        for length, many in pattern:
            rows.append((length, ranks[length], sequence, offset, many))
            ranks[length] += times * many
            offset += length * many
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)


def _encode(definition: str, capacity: int, end: int):
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = tokenizer.encode(*utf8(part.column(1)))
                ids = np.insert(ids, bounds[1:], end).astype("<u4")
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                raw, at = memoryview(ids.tobytes()), 4 * ((np.cumsum(sizes) - sizes)[owner] + start)
                checks = [zlib.crc32(raw[a : a + n]) for a, n in zip(at.tolist(), (4 * length).tolist(), strict=True)]
                yield pa.record_batch([part.column(0).take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start),
                                       pa.array(length), pa.array(checks, pa.int64())], schema=schema)

    return run


def _assign(places: tuple[np.ndarray, ...]):
    lengths, ranks, sequences, offsets, many = places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(batch.schema.get_field_index(c))) for c in ("length", "rank"))
            at = np.zeros(len(length), dtype=np.int64)
            for value in np.unique(length):
                low, high = np.searchsorted(lengths, [value, value + 1])
                mine = length == value
                at[mine] = low + np.searchsorted(ranks[low:high], rank[mine], side="right") - 1
            nth = rank - ranks[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + nth // many[at]), pa.array(offsets[at] + length * (nth % many[at]))],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by the id ``end``; a null or empty text
    is that one id. Documents longer than ``capacity`` are cut into full pieces and a
    rest. Returns one row per piece: ``<id_col>, piece, start`` (ids of the document
    before it), ``length, ids_crc32`` (of the ids as unsigned little-endian 32-bit
    numbers), ``sequence_id, offset`` (place in the sequence, without gaps). Repeated
    rows are packed as often as they occur. Other columns are ignored, and an empty
    table gives an empty result. The tokenizer must drop white space.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    staging = Staging(spark, "packing")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = staging.keep(texts.mapInArrow(
        _encode(definition, capacity, end), "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").agg(F.count(F.lit(1))).collect():  # at most ``capacity`` rows
        counts[length] = n
    places = _places(plan_sequences(counts))

    # Ranks within a length: counted per share of the ids first, so that a common length is no single task's work.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    earlier = shared.groupBy("share", "length").agg(F.count(F.lit(1)).alias("n")).select(
        "share", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("share", "length").orderBy("id", "piece", "start", "ids_crc32"))
    ranked = shared.withColumn("within", within).join(earlier, ["share", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("within") - 1).alias("rank"))
    return ranked.mapInArrow(
        _assign(places), "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A folder's ``documents`` table packed into sequences of 2048 tokens of the word-based vocabulary.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), file)
