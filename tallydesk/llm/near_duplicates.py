"""Near-duplicate documents by MinHash signatures with correlated ranks.

Every shingle of a document deals its random values to the registers of the
signature in an order of its own: the k-th value it deals carries the rank k
and goes to a register that none of its earlier values went to. Low ranks win
a register, so ranks are correlated across registers, which spreads the winners more evenly than
independent hashes do and lowers the variance of the estimated similarity.
Dealing stops as soon as every register holds a rank that later values cannot
beat, after one to four values per shingle for a text of ordinary length.

Documents that share a band of five registers are candidates. A link counts
only after its similarity has been confirmed on the full shingle sets, and
documents joined by links form a group. Sets are compared as 64-bit hashes.

How the work stays small:

* Documents with equal shingle sets are one class with one representative;
  only representatives are banded, however many copies there are.
* Members of a band are compared with the smallest id in it, one comparison each,
  which joins most copies at once.
* Documents that met in bands, directly or through others, are a cluster. Where a cluster still
  has several groups, a task finds all links that are left. It compares only documents that share one of
  their rarest shingles, as linked ones must. A cluster too large for a task is
  split into parts, of which every two meet in one.
* A comparison of two documents is skipped only if their set sizes rule a link
  out, or if their whole signatures agree so little that a link is
  :data:`SKETCH_MARGIN` away from the threshold, seven standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.words import distinct, mix, shingle_sets, slices
from tallydesk.operators.components import connected_components
from tallydesk.plans.storage import Staging

REGISTERS = 256
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
#: Standard deviation of the estimate at similarity 0.8 is about 0.022.
SKETCH_MARGIN = 0.16
#: Text of a cluster that one task takes.
CLUSTER_BYTES = 24 << 20


def signatures(bounds: np.ndarray, hashes: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """One row of ``registers`` values per set; set ``k`` is ``hashes[bounds[k]:bounds[k + 1]]``.

    The share of equal values in two rows estimates the sets' Jaccard
    similarity without bias. ``registers`` is a power of two. An empty set
    keeps the largest value everywhere.
    """
    n = len(bounds) - 1
    rows = np.full(n * registers, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    last = np.uint64(registers - 1)
    for rank in range(registers):
        if not len(owner):
            break
        register = ((hashes >> np.uint64(8)) + (hashes | np.uint64(1)) * np.uint64(rank)) & last
        value = (mix(hashes, 11 + rank) >> np.uint64(16)) | np.uint64(rank << 48)
        np.minimum.at(rows, owner * registers + register.astype(np.int64), value)
        worst = rows.reshape(n, registers).max(axis=1) >> np.uint64(48)
        open_ = worst[owner] > rank
        owner, hashes = owner[open_], hashes[open_]
    return rows.reshape(n, registers)


def _describe(size: int):
    """Per document its set size, the set's 128-bit fingerprint, its band keys and a byte per register."""
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                bounds, hashes = shingle_sets(part.column(1), size)
                counts = np.diff(bounds)
                rows = signatures(bounds, hashes)
                bands = np.zeros((len(counts), BANDS), dtype=np.uint64)
                for k in range(BAND_ROWS):
                    bands = mix(bands ^ rows[:, k : BANDS * BAND_ROWS : BAND_ROWS], k)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64), BAND_ROWS)
                sums = np.zeros((2, len(hashes) + 1), dtype=np.uint64)
                for k in range(2):
                    np.cumsum(mix(hashes, 3 + k), out=sums[k, 1:])
                set_a, set_b = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
                filled = np.flatnonzero(counts)
                offsets = np.zeros(len(counts) + 1, dtype=np.int32)
                offsets[1:] = np.cumsum(np.where(counts > 0, BANDS, 0))
                low = rows.astype(np.uint8).tobytes()
                yield pa.record_batch([
                    part.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(set_a.view(np.int64)),
                    pa.array(set_b.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[filled].ravel().view(np.int64))),
                    pa.Array.from_buffers(pa.binary(), len(counts), [
                        None, pa.py_buffer(np.arange(len(counts) + 1, dtype=np.int32) * REGISTERS), pa.py_buffer(low)]),
                ], schema=schema)

    return run


def _similar_sketches(least: float):
    """Keep pairs whose registers agree often enough for a link to be possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                              for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((one == other).mean(axis=1) >= least))

    return run


def _confirm(size: int, percent: int):
    """Keep pairs with ``100 * intersection >= percent * union`` of their whole shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                for pairs in slices(part, "text_b"):
                    (at_a, one), (at_b, other) = (shingle_sets(pairs.column(k), size) for k in (2, 3))
                    pair = np.arange(pairs.num_rows)
                    owner = np.concatenate([np.repeat(pair, np.diff(at_a)), np.repeat(pair, np.diff(at_b))])
                    union = np.bincount(distinct(owner, np.concatenate([one, other]))[0], minlength=len(pair))
                    both = np.diff(at_a) + np.diff(at_b) - union
                    yield pairs.select([0, 1]).filter(pa.array(100 * both >= percent * union))

    return run


def _rarest(bounds: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each set the shingles of which two linked sets must share one, as ``(bounds, shingles)``.

    Linked sets share ``percent`` of either, so the rarest remainder and one more can't all be missing from the other.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((shingles, np.bincount(shingles)[shingles], owner))
    many = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
    first = np.arange(len(shingles)) - np.repeat(bounds[:-1], sizes) < np.repeat(many, sizes)
    return np.append(0, np.cumsum(many)), shingles[order][first]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _link_rest(size: int, percent: int):
    """Links between documents of a cluster that are in different groups so far, found by the rare shingles they share."""

    def run(cluster: pa.Table) -> pa.Table:
        ids, groups = (np.asarray(cluster.column(name)) for name in ("id", "group"))
        bounds, hashes = shingle_sets(cluster.column("text").combine_chunks(), size)
        sizes = np.diff(bounds)
        known, shingles = np.unique(hashes, return_inverse=True)
        at, rare = _rarest(bounds, shingles, percent)
        order = np.argsort(rare, kind="stable")
        holders = np.repeat(np.arange(len(ids)), np.diff(at))[order]
        listed = np.searchsorted(rare[order], np.arange(len(known) + 1))
        _, group = np.unique(groups, return_inverse=True)
        largest = np.bincount(group).argmax()
        own = np.zeros(len(known), dtype=bool)
        links = []
        for doc in np.flatnonzero(group != largest):
            keys = rare[at[doc] : at[doc + 1]]
            near = np.unique(holders[_ranges(listed[keys], listed[keys + 1] - listed[keys])])
            near = near[(group[near] != group[doc]) & (100 * np.minimum(sizes[near], sizes[doc]) >= percent * np.maximum(sizes[near], sizes[doc]))]
            if not len(near):
                continue
            own[shingles[bounds[doc] : bounds[doc + 1]]] = True
            held = own[shingles[_ranges(bounds[near], sizes[near])]]
            both = np.add.reduceat(held, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            own[shingles[bounds[doc] : bounds[doc + 1]]] = False
            linked = near[100 * both >= percent * (sizes[near] + sizes[doc] - both)]
            joined, first = np.unique(group[linked], return_index=True)  # one link ties a whole group
            links += [(ids[doc], ids[other]) for other in linked[first]]
            group[np.isin(group, joined)] = group[doc]
        found = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"id_a": found[:, 0], "id_b": found[:, 1]})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space and compared with A-Z in lower case.
    Returns ``<id_col>, n_shingles, component_id, kept`` for every row:
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row of that id. A text of fewer than ``size`` words is one shingle. A null
    text, and one without words, has no shingles and stays alone. Rows that
    repeat an id belong to the same document, whose links are those of all its
    texts. A row without an id is linked with nothing, has no component and is kept. Other columns are ignored, and an empty table gives an empty result.

    A link at the threshold is missed with a probability of 2 in 10**9, closer
    copies with less.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = staging.keep(texts.mapInArrow(
        _describe(size), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary"))

    same = ["set_a", "set_b", "n_shingles"]
    copies = staging.keep(
        described.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("_last"))
        .filter("first < _last").drop("_last")
    )
    slim = described.select("id", *same)
    repeats = staging.keep(slim.join(copies, same).filter("id <> first").select("id", "first", *same))
    single = described.filter("n_shingles > 0").join(repeats.select("id", *same), ["id", *same], "left_anti")

    keys = staging.keep(single.select("id", F.explode("bands").alias("band")))
    shared = staging.keep(keys.groupBy("band").agg(F.min("id").alias("lowest"), F.max("id").alias("_last"))
                          .filter("lowest < _last").drop("_last"))
    members = staging.keep(keys.join(shared, "band").select("band", "id", "lowest"))
    staging.drop(keys, shared)
    involved = members.select("id").distinct()
    sketches = staging.keep(described.join(involved, "id", "left_semi").select("id", "n_shingles", "sketch"))
    involved_texts = staging.keep(texts.join(involved, "id", "left_semi"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.select(*(F.col(c).alias(f"{c}_{s}") for c in sketches.columns)) for s in "ab")
        likely = (
            pairs.join(a, "id_a").join(b, "id_b")
            .filter(f"100 * least(n_shingles_a, n_shingles_b) >= {percent} * greatest(n_shingles_a, n_shingles_b)")
            .select("id_a", "id_b", "sketch_a", "sketch_b")
            .mapInArrow(_similar_sketches(percent / 100 - SKETCH_MARGIN), "id_a bigint, id_b bigint")
        )
        likely = staging.keep(likely)
        one, other = (involved_texts.select(F.col("id").alias(f"id_{s}"), F.col("text").alias(f"text_{s}")) for s in "ab")
        return (
            likely.join(one, "id_a").join(other, "id_b").select("id_a", "id_b", "text_a", "text_b")
            .mapInArrow(_confirm(size, percent), "id_a bigint, id_b bigint")
        )

    met = staging.keep(members.filter("id <> lowest").select(F.col("lowest").alias("id_a"), F.col("id").alias("id_b")).distinct())
    staging.drop(members)
    # A repeated set ties its document to the representative, and a repeated id ties its texts together.
    links = staging.keep(confirmed(met).unionByName(repeats.select(F.col("id").alias("id_a"), F.col("first").alias("id_b"))))
    groups = staging.keep(connected_components(links, staging))

    clusters = connected_components(met, staging).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    placed = staging.keep(clusters.join(groups, clusters.id == groups.node, "left").select(
        "id", "cluster", F.coalesce("component", "id").alias("group")))
    sizes = staging.keep(involved_texts.select("id", F.octet_length("text").alias("bytes")))
    mixed = staging.keep(
        placed.join(sizes, "id").groupBy("cluster").agg(F.min("group").alias("_a"), F.max("group").alias("_b"), F.sum("bytes").alias("_bytes"))
        .filter("_a < _b").select("cluster", F.ceil(F.col("_bytes") / CLUSTER_BYTES).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    pairs_of_parts = F.expr("CASE WHEN parts <= 1 THEN array(0L) ELSE transform(filter(sequence(0L, parts - 1L), p -> p <> part), "
                            "p -> least(p, part) * parts + greatest(p, part)) END")
    rest = (
        placed.join(mixed, "cluster").withColumn("part", part).withColumn("task", F.explode(pairs_of_parts)).select("id", "cluster", "group", "task")
        .join(involved_texts, "id").groupBy("cluster", "task").applyInArrow(_link_rest(size, percent), "id_a bigint, id_b bigint")
    )
    rest = staging.keep(rest)
    if not rest.isEmpty():
        groups = connected_components(groups.toDF("id_a", "id_b").unionByName(rest), staging)
    return (
        described.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def document_groups(spark, source_dir: str) -> DataFrame:
    """Near-duplicate groups of a folder's ``documents`` table at a similarity of 0.8 over word pairs."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), size=2)
