"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import re
import time
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallydesk.llm.near_duplicates import document_groups, near_duplicates, signatures


def expected_groups(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    holders = defaultdict(list)
    for doc, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(doc)
    common = defaultdict(int)
    for docs in holders.values():
        for pair in combinations(sorted(docs), 2):
            common[pair] += 1
    parent = {doc: doc for doc in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), both in common.items():
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


def result(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_equals_all_pairs_comparison(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert result(document_groups(spark, folder)) == expected_groups(rows, 2)


def test_odd_rows(spark):
    base = [f"w{k}" for k in range(60)]
    rows = [(9, None), (8, ""), (7, " \t\n"), (6, "one"), (5, "One"), (4, "one two"), (3, "two one"),
            (12, " ".join(base)), (11, " ".join(base[:-2] + ["x", "y"])), (10, " ".join(base[5:] + ["x", "y"])),
            (13, "long " * 200_000), (-4, "long " * 150_000)]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, id long, band string")
    assert result(near_duplicates(docs, size=2)) == expected_groups(rows, 2)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_chain_of_unlinked_ends_and_repeated_rows(spark):
    # Each text shares its words with the next one only, so the ends are linked through the whole chain.
    rows = [(100 - k, " ".join(f"v{j}" for j in range(4 * k, 4 * k + 80))) for k in range(30)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    assert near_duplicates(docs, size=2).count() == 33
    assert result(near_duplicates(docs, size=2)) == expected_groups(rows, 2)


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_signatures_estimate_similarity_with_less_spread_than_independent_ones(share):
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(200):
        union = rng.integers(0, 2**63, 500, dtype=np.uint64)
        both = int(500 * share)
        half = (500 - both) // 2
        one, other = union[: both + half], np.concatenate([union[:both], union[both + half :]])
        rows = signatures(np.array([0, len(one), len(one) + len(other)]), np.concatenate([one, other]))
        errors.append((rows[0] == rows[1]).mean() - share)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < (share * (1 - share) / 256) ** 0.5


def test_copies_around_the_threshold_in_split_clusters(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = []
    for k in range(150):
        words = [f"w{j}" for j in range(120)]
        for j in rng.integers(0, 120, rng.integers(3, 12)):
            words[j] = f"x{rng.integers(10**9)}"
        rows.append((k, " ".join(words)))
    want = expected_groups(rows, 2)
    assert 5 < len({group for _, group in want.values()}) < 145
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicates(docs, size=2)) == want
    monkeypatch.setattr("tallydesk.llm.near_duplicates.CLUSTER_BYTES", 20_000)
    assert result(near_duplicates(docs, size=2)) == want


def test_an_id_with_several_texts_keeps_all_its_links(spark):
    one, other = (" ".join(f"{name}{k}" for k in range(60)) for name in "ab")
    rows = [(1, one), (5, one), (5, other + " end"), (9, other), (None, one), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (5, 1, False), (5, 1, False), (9, 1, False)]


def test_form_letters_are_compared_only_by_their_own_words():
    import pyarrow as pa

    from tallydesk.llm import near_duplicates as module

    # Letters share 75 of 105 words; every 100th is a copy of the one before with one more word.
    form = " ".join(f"f{k}" for k in range(75))
    texts = [form + " " + " ".join(f"n{k - (k % 100 == 99)}x{j}" for j in range(30)) + " end" * (k % 100 == 99) for k in range(20_000)]
    ids = list(range(len(texts)))
    table = pa.table({"id": ids, "group": ids, "text": texts})
    start = time.process_time()
    links = module._link_rest(5, 80)(table).to_pylist()
    assert sorted(tuple(sorted(r.values())) for r in links) == [(k - 1, k) for k in range(99, 20_000, 100)]
    assert time.process_time() - start < 60  # comparing all pairs takes over ten times as long
