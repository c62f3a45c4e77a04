"""Linked vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from tallydesk.llm.vector_duplicates import embedding_groups, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, part string"


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    ids = np.array([r[0] for r in rows])
    vectors = [r[1] if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all() else [] for r in rows]
    size = max(map(len, vectors))
    matrix = np.array([v if len(v) == size else [0.0] * size for v in vectors], dtype=np.float32).astype(np.float64)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    linked = matrix @ matrix.T >= 0.95
    np.fill_diagonal(linked, False)
    lowest = ids.copy()
    while True:
        low = np.minimum(lowest, np.where(linked, lowest, ids.max()).min(axis=1))
        if (low == lowest).all():
            return {i: (n, c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), lowest.tolist(), strict=True)}
        lowest = low


def result(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def crowd(rng, size: int, spread: float, first: int) -> list[tuple]:
    """Vectors around one of their own, at angles that vary."""
    centre = rng.normal(size=64)
    away = rng.normal(size=(size, 64)) * rng.uniform(0, spread, size=(size, 1))
    return [(first + k, v, 0, "") for k, v in enumerate((centre + away).tolist())]


def test_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
        assert result(embedding_groups(spark, folder)) == expected(rows)


def test_crowds_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = crowd(rng, 400, 0.05, 1000) + crowd(rng, 300, 0.3, 5000) + crowd(rng, 200, 0.45, 0) + crowd(rng, 50, 0.0, 9000)
    rows += [(20_000 + k, v, 0, "") for k, v in enumerate(rng.normal(size=(500, 64)).tolist())]
    want = expected(rows)
    assert 100 < want[5000][0] < 299
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert result(near_duplicate_vectors(docs)) == want
    monkeypatch.setattr("tallydesk.llm.vector_duplicates.PART", 64)
    assert result(near_duplicate_vectors(docs)) == want


def test_lone_pairs_near_the_threshold(spark):
    rng = np.random.default_rng(6)
    one, away = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away -= (one * away).sum(axis=1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    for cosine, least in ((0.9501, 0.95), (0.97, 0.998)):
        other = cosine * one + (1 - cosine**2) ** 0.5 * away
        rows = [(k, v, 0, "") for k, v in enumerate(np.concatenate([one, other]).tolist())]
        found = result(near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)))
        assert np.mean([found[k] == (1, k) and found[3000 + k] == (1, k) for k in range(3000)]) >= least


def test_odd_rows(spark):
    v, w = [float(k) for k in range(1, 21)], [1.0, -1.0] * 10
    rows = [(9, v), (8, [2 * x for x in v]), (7, None), (6, []), (5, [0.0] * 20), (4, [None, *v[1:]]), (3, [float("nan"), *v[1:]]),
            (2, [float("inf"), *v[1:]]), (1, v[:19]), (12, w), (11, w), (11, w), (None, v), (None, None)]
    df = spark.createDataFrame([(i, x, 1, "x") for i, x in rows], SCHEMA)
    found = near_duplicate_vectors(df).collect()
    assert sorted((tuple(r) for r in found if r.vec_id is not None)) == [
        *((k, 0, k, True) for k in range(1, 8)), (8, 1, 8, True), (9, 1, 8, False), (11, 1, 11, True), (11, 1, 11, True), (12, 1, 11, False)]
    assert [tuple(r) for r in found if r.vec_id is None] == [(None, 0, None, False)] * 2
    assert near_duplicate_vectors(df.limit(0)).count() == 0
