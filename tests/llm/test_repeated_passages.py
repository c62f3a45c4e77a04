"""Removed passages against a direct count of every window."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from tallydesk.llm.repeated_passages import document_passages, remove_repeated_passages


def expected(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for doc, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        out[doc] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_equals_direct_count(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        want = {d: (n, m, hashlib.sha256(t.encode()).hexdigest()) for d, (n, m, t) in expected(rows, 35).items()}
        assert {r[0]: tuple(r[1:]) for r in document_passages(spark, folder).collect()} == want


def test_odd_rows(spark):
    passage = " ".join(f"p{k}" for k in range(12))
    rows = [(1, None), (2, ""), (3, "\t \n"), (4, passage), (5, f"x\x0b{passage}  y"), (6, f"é {passage} 語 {passage}"),
            (7, "a b c d e f g h"), (8, "z " * 50_000), (9, passage.upper()), (10, "b c d e f g h i"),
            (11, " ".join(f"p{k}" for k in range(11, 30)))]
    rows += [(100 + k, " ".join(f"q{j}" for j in range(k, k + 14))) for k in range(20)]
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, id string, key int")
    for window in (1, 2, 7, 8):
        got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs, window=window).collect()}
        assert got == expected(rows, window)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs, window=5).collect()] == [0, 0]
