"""Quality counts against plain Python, and the guarantee on false rejections."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import numpy as np

from tallydesk.llm.quality_rules import LEVELS, binomial_upper_bound, document_quality, quality_rules, strictest_cutoff


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
        rows = document_quality(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(texts[r.doc_id]), r.doc_id
            assert not (r.base_failed and r.kept)


def test_learned_cutoffs_reject_bad_and_keep_good(spark):
    rng = np.random.default_rng(2)
    good = [(k, " ".join(f"w{x}" + "#" * int(x % 40 == 0) for x in rng.integers(0, 10_000, 40)), "a", "x") for k in range(3000)]
    bad = [(k, " ".join(f"w{x}###" for x in rng.integers(0, 10_000, 40)), "a", "x") for k in range(3000, 3100)]
    rare = [(k, t, None, "x") for k, (_, t, _, _) in zip(range(4000, 4100), bad, strict=True)]
    docs = spark.createDataFrame(good + bad + rare, "doc_id long, text string, lang string, stratum string")
    labels = spark.createDataFrame([(k, 1) for k in range(3000)] + [(5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules(docs, labels).collect()}
    assert np.mean([kept[k] for k in range(3000)]) >= 0.98
    assert not any(kept[k] for k in range(3000, 3100))
    assert all(kept[k] for k in range(4000, 4100))  # no labels in that stratum: no cutoffs
    assert all(r.kept for r in quality_rules(docs, labels.limit(0)).collect())
    assert quality_rules(docs.limit(0), labels).count() == 0


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: "\n\n \n", 4: "a\na\n a\na", 5: "é " * 100_000, 6: "x\x0by\n" * 30, 7: "one two\x0c\rthree"}
    docs = spark.createDataFrame([(d, t, None) for d, t in texts.items()], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality_rules(docs, labels).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(texts[r.doc_id])


def test_bound_is_exact():
    for failures, trials in ((0, 10), (3, 50), (7, 40)):
        bound = binomial_upper_bound(failures, trials, 0.05)
        tail = sum(comb(trials, k) * bound**k * (1 - bound) ** (trials - k) for k in range(failures + 1))
        assert abs(tail - 0.05) < 1e-6
    assert binomial_upper_bound(5, 5, 0.05) == 1
    assert strictest_cutoff(np.zeros(LEVELS + 1), 10, 0.01, 0.05) is None
