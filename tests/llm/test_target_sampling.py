"""Importance resampling against a direct count of every word run."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tallydesk.llm.target_sampling import documents_like_benchmark, sample_like_target, shifted


def grams(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def expected(rows: list[tuple[int, str | None]], target: list[str | None]) -> dict[int, tuple]:
    found = {doc: grams(text) for doc, text in rows}
    s, t = (Counter(b for _, buckets in texts for b in buckets) for texts in (found.values(), map(grams, target)))
    big_s, big_t = sum(s.values()), sum(t.values())
    out = {}
    for doc, (n, buckets) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = (n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    long = sorted((d for d in out if out[d][0] >= 20), key=lambda d: (-out[d][3], d))
    ranks = {d: k + 1 for k, d in enumerate(long[: 5 * len(long) // 100])}
    return {d: (*row[1:], ranks.get(d)) for d, row in out.items()}


def result(df) -> dict[int, tuple]:
    return {r[0]: tuple(r[1:5]) for r in df.collect()}


def test_equals_direct_count(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        assert result(documents_like_benchmark(spark, folder)) == expected(docs, target)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " -- \x00"), (4, "Ä b2 ÄB"), (5, "x" * 70_000 + " y " + "z" * 300), (6, "a b\u0085c d"),
            (7, "word " * 200_000), (-8, "ONE two\x7fthree")] + [(100 + k, f"same words {k % 3} " * 9) for k in range(40)]
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, bucket int, score string")
    target = spark.createDataFrame([("two three",), (None,), ("same words 1",)], "text string")
    want = expected(rows, [r.text for r in target.collect()])
    assert sum(row[3] is not None for row in want.values()) == 2
    assert result(sample_like_target(docs, target)) == want
    assert result(sample_like_target(docs, target.limit(0))) == expected(rows, [])
    assert sample_like_target(docs.limit(0), target).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(1, text)] * 20 + [(None, text)] * 40, "doc_id long, text string")
    rows = sample_like_target(docs, docs.select("text")).collect()
    assert len(rows) == 60
    assert [(r.doc_id, r["rank"]) for r in rows if r["rank"]] == [(1, 1)]
    assert all(r.score is None for r in rows if r.doc_id is None)


def test_checksum_of_joined_texts():
    one, lengths = b"first", [0, 1, 63, 64, 65, 1000, 70_000]
    kept = shifted(np.full(len(lengths), crc32(one), dtype=np.uint32), np.array(lengths))
    assert kept.tolist() == [crc32(one + b"q" * n) ^ crc32(b"q" * n) for n in lengths]
