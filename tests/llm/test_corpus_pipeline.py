"""The corpus pipeline: each stage's effect on a small table, and a whole run."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, sf_dir).toArrow())
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").distinct().count() == kept.count()
        docs = kept
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[1] >= 0.99 * sizes[0] and sizes[-1] > 0.8 * sizes[0]
    assert sizes[2] < sizes[1] and sizes[4] < sizes[3]


def test_run(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir)
    assert pieces.count() > 0 and pieces.agg({"offset": "min"}).first()[0] == 0


def test_repeated_and_missing_ids(spark, tmp_path):
    """Rows that share an id, or have none, are dropped and cut like any other. All texts are made up for the test."""
    def prose(name: str, n: int) -> str:
        return " ".join(f"{name}{'abcdefghij'[k // 10]}{'klmnopqrst'[k % 10]}" for k in range(n))

    def kept(stage, rows: list[tuple]) -> list[tuple]:
        docs = spark.createDataFrame([(d, t, "en", len(t)) for d, t in rows], "doc_id long, text string, lang string, n_chars long")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    one, two, item = prose("one", 60), prose("two", 60), prose("item", 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert kept(corpus_pipeline.known_language, [(None, "123"), (None, one), (1, "456"), (1, two)]) == [(1, two), (None, one)]
    assert kept(corpus_pipeline.one_of_each_group, [(None, one), (7, one), (7, one), (None, two), (None, two)]) == [(7, one), (None, two)]
    repeated = [(d, f"{start} {one}") for d, start in ((3, "first"), (3, "second"), (None, "third"))]
    assert [(d, t.split()) for d, t in kept(corpus_pipeline.without_repeated_passages, repeated)] == [
        (3, ["first"]), (3, ["second"]), (None, ["third"])]
    assert kept(corpus_pipeline.without_benchmark_items, [(None, f"a {item}"), (None, one), (4, item), (4, two)]) == [(4, two), (None, one)]
