"""Finds documents that contain benchmark items, by SimHash over item-sized windows.

Everything is DataFrame expressions. A window is a run of as many word shingles as an item has.

1. *Windows.* An item and a window whose similarity reaches the threshold share
   shingles, the first of them near the window's start. So windows are laid around
   places where a document has a shingle of some item, at every start and
   item size that could reach the threshold. No other window can match.
2. *Fingerprints.* Each window and item gets three independent 64-bit SimHashes: a bit is
   set if it is set in most of the shingles' hashes.
3. *Lookup.* Fingerprints that differ in at most 15 bits agree in at least one of 16 blocks of
   four bits. So each block of a window's fingerprints is looked up among the same blocks
   of the items of its size. A pair within reach in any of the three fingerprints is a candidate.
4. *Verification.* Candidates are compared exactly: shingles weighted by how often
   they occur, the common weight over the total weight.

The benchmark is small next to the documents. It is broadcast after its size has been
counted; a larger one is joined by shuffles. So are the ids of the documents with a place to check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.plans.storage import Staging

PRINTS = 3
#: Blocks of a fingerprint; those of a candidate may differ in one bit less.
BLOCKS = 16
#: Shingles of a benchmark that may be broadcast, 16 bytes each.
BROADCAST_SHINGLES = 2_000_000
#: Document ids that may be broadcast.
BROADCAST_IDS = 2_000_000


def _shingled(table: DataFrame, size: int) -> DataFrame:
    """``id, shingles``: hashes of each run of ``size`` words, in order, or NULL for a text with fewer words."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    runs = ", ".join(f"get(words, i + {k})" for k in range(size))
    return table.select("id", words.alias("words")).select("id", F.expr(
        f"CASE WHEN size(words) >= {size} THEN transform(sequence(0, size(words) - {size}), i -> xxhash64({runs})) END").alias("shingles"))


def _fingerprints(shingles: str) -> Column:
    """Independent SimHashes of an array of hashes. Each running sum holds the counts of two bits."""
    sums = ("transform(sequence(0, 31), k -> aggregate(mixed, 0L, (total, h) -> total + (shiftright(h, k) & 4294967297L)))")
    bits = (f"aggregate(sequence(0, 63), named_struct('bits', 0L, 'sums', {sums}), (f, b) -> named_struct('bits', f.bits | "
            "shiftleft(CAST(2 * (shiftright(f.sums[b % 32], 32 * (b DIV 32)) & 4294967295L) > size(mixed) AS BIGINT), b), "
            "'sums', f.sums), f -> f.bits)")
    return F.expr(f"transform(transform(sequence(1, {PRINTS}), n -> transform({shingles}, h -> xxhash64(h, n))), mixed -> {bits})")


def _blocks(prints: str) -> Column:
    """Every block of every fingerprint, with the fingerprint itself."""
    width = 64 // BLOCKS
    return F.expr(f"flatten(transform({prints}, (print, n) -> transform(sequence(0, {BLOCKS - 1}), b -> named_struct("
                  f"'block', {BLOCKS} * n + b, 'value', shiftright(print, {width} * b) & {2**width - 1}L, 'print', print))))")


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``<id_col>, <item_col>, similarity, start`` for each document that holds an item or a near copy of it.

    Words are runs of letters and digits in lower case, so punctuation, case and
    line breaks don't hide a copy. ``similarity`` is that of the best window, at least
    ``percent`` / 100, and ``start`` its first word; ties go to the earliest. Items and documents
    of fewer than ``size`` words, and null texts, match nothing. Rows that repeat
    an id are one document or item as to the result. Other columns are ignored; if either
    table is empty, so is the result. At the default threshold, about one window in 10,000 has all its fingerprints
    out of reach; closer copies are missed less often still.
    """
    staging = Staging(docs.sparkSession, "benchmark-leaks")
    known = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    known = staging.keep(_shingled(known, size).dropna().distinct())
    known = staging.keep(known.select(
        F.col("id").alias("item"), "shingles", F.size("shingles").alias("span"), _fingerprints("shingles").alias("prints")))
    small = (known.agg(F.sum("span")).first()[0] or 0) <= BROADCAST_SHINGLES
    sent = F.broadcast if small else lambda table: table

    spans = known.select(F.explode("shingles").alias("shingle"), "span").distinct()
    # A window of n shingles with u of them not in the item has a similarity of at most (n - u) / (n + u).
    lead = f"CAST(span * {100 - percent} / {100 + percent} AS INT)"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # The shingles of all documents are looked up one by one; only documents with a place to check are hashed again as a whole.
    places = staging.keep(
        _shingled(texts, size).select("id", F.posexplode_outer("shingles").alias("at", "shingle"))
        .join(sent(spans), "shingle")
        .select("id", "span", F.explode(F.expr(f"sequence(greatest(0, at - {lead}), at)")).alias("start"))
        .groupBy("id").agg(F.collect_set(F.struct("start", "span")).alias("places"))
    )
    some = F.broadcast if places.count() <= BROADCAST_IDS else lambda table: table
    windows = (
        _shingled(texts.join(some(places.select("id")), "id", "left_semi"), size).join(places, "id")
        .select("id", F.explode(F.expr("transform(places, p -> named_struct('start', p.start, 'span', p.span, "
                                       "'window', slice(shingles, p.start + 1, p.span)))")).alias("w"))
        .select("id", "w.*").filter("size(window) > 0").distinct()
    )
    windows = staging.keep(windows.withColumn("prints", _fingerprints("window")))
    index = known.select("item", "span", F.explode(_blocks("prints")).alias("known")).select("item", "span", "known.block", "known.value", "known.print")
    candidates = (
        windows.select("id", "span", "start", F.explode(_blocks("prints")).alias("found"))
        .select("id", "span", "start", "found.block", "found.value", F.col("found.print").alias("own"))
        .join(sent(index), ["span", "block", "value"])
        .filter(F.bit_count(F.col("own").bitwiseXOR(F.col("print"))) < BLOCKS)
        .select("id", "item", "span", "start").distinct().join(windows.drop("prints"), ["id", "span", "start"])
    )
    weights = known.select("item", "span", F.explode("shingles").alias("shingle")).groupBy("item", "span", "shingle").agg(
        F.count(F.lit(1)).alias("item_weight"))
    common = (
        candidates.select("id", "item", "span", "start", F.size("window").alias("length"), F.explode("window").alias("shingle"))
        .groupBy("id", "item", "span", "start", "length", "shingle").agg(F.count(F.lit(1)).alias("weight"))
        .join(sent(weights), ["item", "span", "shingle"])
        .groupBy("id", "item", "span", "start", "length").agg(F.sum(F.least("weight", "item_weight")).alias("common"))
    )
    total = F.col("span") + F.col("length") - F.col("common")
    return (
        common.filter(100 * F.col("common") >= percent * total).withColumn("similarity", F.col("common") / total)
        .groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.before")).alias("start"))
    )


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of a folder's ``benchmark`` table that its ``documents`` table contains."""
    return benchmark_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
