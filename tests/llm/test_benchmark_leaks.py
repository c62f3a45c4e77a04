"""Leaked benchmark items against a comparison of every window."""

from __future__ import annotations

import re
from collections import Counter

from tallydesk.llm.benchmark_leaks import benchmark_leaks, document_leaks


def shingles(text: str | None, size: int = 5) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]


def expected(docs, items, percent: int = 80) -> dict[tuple, float]:
    known = [(item, shingles(text), Counter(shingles(text))) for item, text in items]
    out = {}
    for doc, text in docs:
        runs = shingles(text)
        there = set(runs)
        for item, span, weights in known:
            if not span or not there & set(span):
                continue
            for start in range(len(runs)):
                window = Counter(runs[start : start + len(span)])
                common = (window & weights).total()
                total = window.total() + len(span) - common
                if 100 * common >= percent * total:
                    out[doc, item] = max(out.get((doc, item), 0), round(common / total, 6))
    return out


def test_equals_comparison_of_all_windows(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs, items = (list(map(tuple, spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()))
                       for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
        got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in document_leaks(spark, folder).collect()}
        assert got == expected(docs, items) and len(got) > 5


def test_odd_rows(spark):
    item = " ".join(f"w{k}" for k in range(40))
    changed = item.replace("w20 ", "other ").upper().replace(" ", ",\n")
    docs = [(1, f"x y {item} z"), (2, changed), (3, None), (4, ""), (5, "w1 w2 w3"), (6, item[:60]), (7, "a " * 100_000), (8, f"{item} {item}"),
            (9, " ".join(f"w{k}" for k in range(4, 60)))]
    items = [(1, item), (2, None), (3, ""), (4, "too short"), (5, "a a a a a a a a"), (6, item)]
    frame = spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id long, text string, start int, item string")
    known = spark.createDataFrame([(d, t, 0) for d, t in items], "item_id long, text string, id int")
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in benchmark_leaks(frame, known, percent=70).collect()}
    assert got == expected(docs, items, 70) and (2, 1) in got
    assert benchmark_leaks(frame.limit(0), known).count() == 0 == benchmark_leaks(frame, known.limit(0)).count()


def test_copies_at_the_threshold(spark):
    """One changed word in the midst of 49 leaves 40 of 45 runs, a similarity of just 0.8."""
    items = [(k, " ".join(f"w{k}x{n}" for n in range(49))) for k in range(400)]
    docs = [(k, text.replace(f"w{k}x20 ", "other ")) for k, text in items]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.similarity) for r in found.collect()} == {(k, k, 0.8) for k, _ in items}
