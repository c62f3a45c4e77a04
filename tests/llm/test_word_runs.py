"""Periodic runs against a direct search at every period."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.llm.word_runs import find_runs, periodic_runs, run_digests
from tallydesk.llm.words import mix


def expected_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)``: at each period, smallest first, the stretches that agree with themselves."""
    ids = np.unique(np.array(words, dtype=object).astype(str), return_inverse=True)[1] if words else np.zeros(0, int)
    found = {}
    for period in range(1, len(ids) // 2 + 1):
        agrees = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        starts, ends = (np.flatnonzero(x) for x in (agrees[1:] & ~agrees[:-1], agrees[:-1] & ~agrees[1:]))
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            if b - a + period >= max(least, 2 * period):
                found.setdefault((a, b - a + period), period)
    return sorted((a, n, p) for (a, n), p in found.items())


def expected(text: str | None) -> tuple[list, str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = expected_runs(words)
    gone = {k for a, n, p in runs for k in range(a + p, a + n)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def test_every_row_of_the_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        want = sorted((str(r.doc_id), *expected(r.text)) for r in docs.select("doc_id", "text").collect())
        got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.kept_text) for r in periodic_runs(docs).collect())
        assert got == want


def test_odd_rows(spark):
    rng = np.random.default_rng(3)
    nested = "a b a b a b a b a b a b c " * 4
    texts = [None, "", " \t\n", "one", "x " * 11, "x " * 12, nested, "é\x0b語\x0c" * 9, "a b c d e f " * 2, "a b c d e f " * 2 + "a",
             "z " * 120_000, " ".join(map(str, rng.integers(0, 2, 1500))), " ".join(map(str, rng.integers(0, 400, 3000))) + " " + "k l m " * 50]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "q " * 20, "", 0)] * 2,
                                 "doc_id long, text string, runs string, start int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.kept_text) for r in periodic_runs(docs).collect()}
    texts[10] = None  # too long for the direct search
    assert got.pop(10) == ([(0, 120_000, 1)], "z")
    assert got.pop(None) == ([(0, 20, 1)], "q")
    assert got == {k: expected(t) for k, t in enumerate(texts) if k != 10}
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b " * 7 + "c " * 14), (2, "plain text"), (3, None)], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r) for r in run_digests(docs).orderBy("doc_id").collect()] == [
        (1, 2, 0, 14, 2, 7000, sha("0,14,2\n14,14,1\n"), sha("a b c")),
        (2, 0, None, None, None, None, sha(""), sha("plain text")),
        (3, 0, None, None, None, None, sha(""), sha("")),
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=4), st.integers(8, 12), st.integers(1, 4))
def test_random_texts(texts, least, times):
    texts = [text * times for text in texts]
    hashes = mix(np.array([x for text in texts for x in text], dtype=np.uint64))
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    start, end, period = find_runs(hashes, owner, least)
    want, at = [], 0
    for text in texts:
        want += [(at + a, at + a + n, p) for a, n, p in expected_runs(text, least)]
        at += len(text)
    assert list(zip(start.tolist(), end.tolist(), period.tolist(), strict=True)) == want
