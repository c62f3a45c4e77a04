"""Near-duplicate vectors by range joins in low-dimensional blocks.

Unit vectors with cosine ``c`` lie at a squared distance of ``2 - 2c``. If their
coordinates are split into blocks, at least one block takes no more than its share of
that distance, in proportion to its dimensions. So each block is joined on its own: vectors whose
blocks are within the share are candidates. Rotating the vectors first spreads any distance evenly, which
brings about every second block of a close pair within its share, and several rotations give several chances.

How a block is joined: its cell is the set of its largest coordinates with their signs. Only vectors
of one cell are compared, first inside each task, then across tasks. Whoever is within reach of another one
follows it and is not compared again in that cell, so a crowd of copies leaves a task as one row.

Candidates, directly or through others, form a cluster, and the exact cosines decide within it. Vectors
within half the allowed angle of the cluster's centre are all linked with each other and need no
comparison, however many they are. Only the others are compared with every member, in parts of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallydesk.llm.words import mix
from tallydesk.operators.components import connected_components
from tallydesk.plans.storage import Staging

BLOCK = 16
ROTATIONS = 5
#: Coordinates that name a block's cell: about 29,000 cells for 16 dimensions.
LARGEST = 4
#: Vectors of a cluster that meet in one task, from either side.
PART = 2048

ROWS = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("reach", pa.float32()), ("block", pa.binary()), ("other", pa.int64())])
ROWS_DDL = "key bigint, id bigint, reach float, block binary, other bigint"
#: Steps of a coordinate between -1 and 1 in a row's block.
STEPS = 127


def _unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and normalised vectors, for each length that occurs."""
    sizes = np.diff(np.asarray(column.offsets))
    values = np.asarray(column.flatten()).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = values[starts[rows][:, None] + np.arange(size)]
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _smallest_linked(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that links lead to."""
    lowest = np.arange(n)
    while True:
        low = np.minimum(lowest[one], lowest[other])
        before = lowest.copy()
        np.minimum.at(lowest, one, low)
        np.minimum.at(lowest, other, low)
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def _links(ids: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    """As few links as hold the same vectors together."""
    names, ends = np.unique(np.concatenate([ids, others]), return_inverse=True)
    lowest = _smallest_linked(len(names), *ends.reshape(2, -1))
    far = np.flatnonzero(lowest != np.arange(len(names)))
    return pa.record_batch([pa.array(mix(names[far].view(np.uint64)).view(np.int64)), pa.array(names[far]), pa.nulls(len(far), pa.float32()),
                            pa.nulls(len(far), pa.binary()), pa.array(names[lowest[far]])], schema=ROWS)


def _within_cells(keys: np.ndarray, ids: np.ndarray, reach: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of vectors to those they follow, and the rows of vectors that follow none."""
    order = np.lexsort((mix(ids.view(np.uint64) ^ keys.view(np.uint64)), keys))
    followers, leaders, heads = [], [], []
    while len(order):
        head = np.append(True, keys[order[1:]] != keys[order[:-1]])
        lead = order[head][np.cumsum(head) - 1]
        heads.append(order[head])
        order, lead = order[~head], lead[~head]
        apart = np.square(blocks[order].astype(np.float32) - blocks[lead]).sum(axis=1)
        near = apart <= reach[order]
        followers.append(order[near])
        leaders.append(lead[near])
        order = order[~near]
    return ids[np.concatenate(followers)], ids[np.concatenate(leaders)], np.concatenate(heads)


def _cells(cosine: float):
    """Rows for the cells of each vector's blocks, and links of vectors that met here already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.asarray(batch.column(0))
            for rows, vectors in _unit_vectors(batch.column(1)) if len(names) else ():
                size, found = vectors.shape[1], []
                for turn in range(ROTATIONS):
                    axes = np.linalg.qr(np.random.default_rng([size, turn]).normal(size=(size, size)))[0]
                    turned = vectors @ axes
                    for at in range(0, size, BLOCK):
                        block = turned[:, at : at + BLOCK]
                        width = block.shape[1]
                        largest = np.sort(np.argsort(-np.abs(block), axis=1)[:, :LARGEST], axis=1)
                        signs = np.take_along_axis(block, largest, axis=1) > 0
                        key = np.full(len(rows), size << 32 | turn << 24 | at, dtype=np.uint64)
                        for place in (2 * largest + signs).T:
                            key = mix(key + place.astype(np.uint64))
                        # Rounding moves two blocks by less than one step for every dimension.
                        reach = (STEPS * math.sqrt((2 - 2 * cosine) * width / size) + math.sqrt(width)) ** 2
                        coded = np.zeros((len(rows), BLOCK), dtype=np.int8)
                        coded[:, :width] = np.rint(STEPS * block)
                        found.append((key.view(np.int64), names[rows], np.full(len(rows), reach, np.float32), coded))
                keys, ids, reach, blocks = map(np.concatenate, zip(*found, strict=True))
                followers, leaders, heads = _within_cells(keys, ids, reach, blocks)
                yield _links(followers, leaders)
                yield pa.record_batch([
                    pa.array(keys[heads]), pa.array(ids[heads]), pa.array(reach[heads]),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(BLOCK), len(heads), [None, pa.py_buffer(blocks[heads])]).cast(pa.binary()),
                    pa.nulls(len(heads), pa.int64())], schema=ROWS)

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between vectors of different tasks; rows come ordered by key, and a cell may go on in the next batch."""
    waiting: list[pa.RecordBatch] = []

    def settled(rows: pa.Table) -> pa.RecordBatch:
        linked = np.asarray(rows.column("other").is_valid())
        cells = rows.filter(pa.array(~linked))
        blocks = np.frombuffer(b"".join(cells.column("block").to_pylist()), np.int8).reshape(-1, BLOCK)
        keys, ids, reach = (np.asarray(cells.column(c)) for c in ("key", "id", "reach"))
        followers, leaders, _ = _within_cells(keys, ids, reach, blocks) if len(keys) else (keys, keys, keys)
        links = rows.filter(pa.array(linked))
        return _links(np.concatenate([followers, np.asarray(links.column("id"))]),
                      np.concatenate([leaders, np.asarray(links.column("other"))])).select(["id", "other"])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column(0)[-1].as_py()
        goes_on = int(np.searchsorted(np.asarray(batch.column(0)), last))
        if goes_on or (waiting and waiting[-1].column(0)[-1].as_py() != last):
            yield settled(pa.Table.from_batches([*waiting, batch.slice(0, goes_on)], schema=ROWS))
            waiting = []
        waiting.append(batch.slice(goes_on))
    if waiting:
        yield settled(pa.Table.from_batches(waiting, schema=ROWS))


def _central(angle: float, schema: pa.Schema):
    """Mark the vectors so near their cluster's centre that all of them are linked with each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            central = np.zeros(batch.num_rows, dtype=bool)
            if batch.num_rows:
                for (rows, vectors), (_, centres) in zip(_unit_vectors(batch.column(2)), _unit_vectors(batch.column(3)), strict=True):
                    central[rows] = (vectors * centres).sum(axis=1) >= math.cos(angle)
            yield pa.record_batch([*batch.columns[:3], pa.array(central)], schema=schema)

    return run


def _compare(cosine: float):
    """Exact links between two parts of a cluster, or within one: how many each vector has, and the smallest id they lead to."""

    def run(task: pa.Table) -> pa.Table:
        task = task.sort_by("id").combine_chunks()
        ids, part = np.asarray(task.column("id")), np.asarray(task.column("part"))
        ((_, vectors),) = _unit_vectors(task.column("vector").chunk(0))
        one, other = np.flatnonzero(part == part.min()), np.flatnonzero(part == np.asarray(task.column("far"))[0])
        linked = vectors[one] @ vectors[other].T >= cosine
        linked[one[:, None] == other] = False
        count = np.zeros(len(ids), dtype=np.int64)
        count[one] = linked.sum(axis=1)
        count[other] = linked.sum(axis=0)
        a, b = np.nonzero(linked)
        return pa.table({"id": ids, "n": count, "lowest": ids[_smallest_linked(len(ids), one[a], other[b])]})

    return run


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more and group them by their links.

    Returns ``<id_col>, n_links, component_id, kept`` for every row: ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the row of that id. Vectors that are null, zero or hold
    null or non-finite values have no links, nor have rows without an id, whose ``component_id`` is null.
    Vectors of different lengths are never linked. Rows that repeat an id are one vector, the smallest of theirs.
    Other columns are ignored, and an empty table gives an empty result.

    No link is ever reported below the threshold. One just at the threshold, between two vectors without other
    links, is missed with a probability of about 3 %, one at 0.97 with less than 0.1 %.
    """
    spark = rows.sparkSession
    staging = Staging(spark, "vector-duplicates")
    vectors = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = vectors.filter(F.col("id").isNotNull() & finite)

    met = staging.keep(
        usable.mapInArrow(_cells(cosine), ROWS_DDL).repartition("key").sortWithinPartitions("key")
        .mapInArrow(_meet, "id bigint, other bigint").distinct()
    )
    clusters = connected_components(met, staging).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    members = staging.keep(usable.join(clusters, "id").groupBy("id", "cluster").agg(F.min("vector").alias("vector")))
    centres = members.groupBy("cluster").agg(vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("centre"))
    columns = members.select("id", "cluster", "vector", F.lit(True).alias("central")).schema
    placed = staging.keep(
        members.join(centres, "cluster").select("id", "cluster", "vector", "centre")
        .mapInArrow(_central(math.acos(cosine) / 2 - 1e-6, to_arrow_schema(columns)), columns)
    )
    sizes = placed.groupBy("cluster").agg(
        F.count_if("central").alias("n_central"), F.count_if(~F.col("central")).alias("n_outer"), F.min(F.when(F.col("central"), F.col("id"))).alias("first"))
    central = placed.filter("central").join(sizes, "cluster").select("id", (F.col("n_central") - 1).alias("n"), F.col("first").alias("lowest"))

    # Outer vectors fill the first parts of a cluster and central ones the rest; each outer part meets every part.
    spread = F.pmod(F.xxhash64("id"), F.ceil(F.when(F.col("central"), F.col("n_central")).otherwise(F.col("n_outer")) / PART))
    outer_parts, parts = F.ceil(F.col("n_outer") / PART), F.ceil(F.col("n_outer") / PART) + F.ceil(F.col("n_central") / PART)
    partners = F.sequence(F.lit(0), F.when(F.col("central"), outer_parts).otherwise(parts) - 1)
    tasks = (
        placed.join(sizes.filter("n_outer > 0"), "cluster")
        .select("id", "cluster", "vector", F.when(F.col("central"), outer_parts + spread).otherwise(spread).alias("part"), F.explode(partners).alias("partner"))
        .select("id", "cluster", "vector", "part", F.least("part", "partner").alias("near"), F.greatest("part", "partner").alias("far"))
    )
    compared = tasks.groupBy("cluster", "near", "far").applyInArrow(_compare(cosine), "id bigint, n bigint, lowest bigint")
    found = staging.keep(central.unionByName(compared))
    groups = connected_components(found.select("id", "lowest"), staging)
    return (
        vectors.select("id").join(found.groupBy("id").agg(F.sum("n").alias("n_links")), "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
    )


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of a folder's ``embeddings`` table at a cosine of 0.95, whatever the labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
