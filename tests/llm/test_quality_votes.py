"""Quality votes: accuracy on held-out labels, and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallydesk.llm.quality_votes import NEIGHBOURS, SHARPNESS, describe, document_scores, learn_voters, quality_votes


def test_held_out_accuracy(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    rows = document_scores(spark, sf_dir).filter("held_out").join(labels, "doc_id").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "a", 4: "LOUD!! " * 50_000, 5: "calm words here", 6: "\n", 7: "calm words here", 8: "CRY!! OUT!!"}
    docs = spark.createDataFrame([(d, t, "x", 9) for d, t in texts.items()], "doc_id long, text string, label string, id int")
    labels = spark.createDataFrame([(4, 0), (5, 1), (5, 1), (7, None), (8, 7), (99, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_votes(docs, learn_voters(docs, labels)).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert got[5] == got[7] > got[8]
    assert learn_voters(docs, labels.limit(0)) is None
    assert {r.score for r in quality_votes(docs, None).collect()} == {0.5}
    assert quality_votes(docs.limit(0), None).count() == 0


def test_description_ignores_neighbouring_texts():
    together = describe(pa.array(["Ab b b\nx\nx", None, "#1 | ok", "Ab b b\nx\nx"]))
    assert (together[0] == describe(pa.array(["Ab b b\nx\nx"]))[0]).all() and (together[0] == together[3]).all()


def test_votes_equal_a_plain_search_and_repeated_ids_vote_once(spark):
    # Invented texts: good ones speak of rivers, bad ones of prizes, in words of the same lengths.
    rng = np.random.default_rng(3)
    subjects = (["prize", "money", "quick", "click"], ["river", "stone", "water", "trees"])
    rows = [(k, " ".join(rng.choice([*subjects[k % 2], "today", "there"], 40))) for k in range(120)]
    docs = spark.createDataFrame(rows + rows[:40] * 3, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)] * 2, "doc_id long, quality int")
    assert len(learn_voters(docs, labels, voters=30).labels) == 30
    model = learn_voters(docs, labels)
    assert len(model.labels) == 80
    got = {r.doc_id: r.score for r in quality_votes(docs, model).collect()}
    for doc, text in rows:
        vector = (describe(pa.array([text])) @ model.projection)[0]
        cosines = [float(vector @ v / np.linalg.norm(vector)) for v in model.vectors]
        nearest = sorted(zip(cosines, model.labels.tolist()), reverse=True)[:NEIGHBOURS]
        want = sum(c**SHARPNESS * label for c, label in nearest) / sum(c**SHARPNESS for c, _ in nearest)
        assert abs(got[doc] - want) < 1e-3
        assert (got[doc] > 0.5) == (doc % 2 == 1)
