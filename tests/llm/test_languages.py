"""Language identification: held-out accuracy, probabilities that sum to one, and odd texts."""

from __future__ import annotations

import numpy as np
import pytest

from tallydesk.llm import languages
from tallydesk.llm.languages import document_languages, identify_languages, learn_languages, log_chances


def test_held_out_accuracy(spark, sf_dir):
    found = document_languages(spark, sf_dir)
    rows = found.filter("held_out").join(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.99
    assert sum(r.rejected for r in rows) == 0


@pytest.fixture(scope="module")
def models(spark):
    texts = [("the cat and the dog sat on the mat", "en"), ("der hund und die katze sind im haus", "de"), (None, "de"), ("x", None),
             ("123", "no letters")]
    return learn_languages(spark.createDataFrame(texts * 5, "text string, lang string"))


def test_chances_sum_to_one(models):
    assert models.languages == ["de", "en"]
    letters = models.keys[0]
    for before in (models.contexts[3][0], models.contexts[3][5], np.uint64(0x0041_0042_0043), np.uint64(0x0001_0001_0001)):
        total = np.exp(log_chances(models, (before << np.uint64(16)) | letters)).sum(axis=0)
        assert (total <= 1 + 1e-5).all() and (total > 0.9).all()


def test_odd_rows(spark, models):
    rows = [(1, None), (2, ""), (3, "12 ... !"), (4, "THE CAT"), (5, "Die Katze, der Hund " * 30_000), (6, "语言" * 200), (7, "\x00"), (8, "𐐀a")]
    docs = spark.createDataFrame([(d, t, "en", 1) for d, t in rows], "doc_id long, text string, lang string, id int")
    got = {r.doc_id: r for r in identify_languages(docs, models).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert [got[k].lang_pred for k in (1, 2, 3, 4, 5, 7)] == ["und", "und", "und", "en", "de", "und"]
    assert [got[k].rejected for k in (1, 2, 3, 4, 5, 6)] == [True, True, True, False, False, True]
    assert identify_languages(docs.limit(0), models).count() == 0
    assert learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_large_models_give_the_same_results(spark, monkeypatch):
    texts = [("the cat and the dog sat on the mat", "en"), ("der hund und die katze sind im haus", "de"), ("le chat et le chien", "fr")]
    labelled = spark.createDataFrame(texts * 2, "text string, lang string")
    rows = [(1, None), (2, ""), (3, "12 !"), (4, "THE CAT"), (5, "Die Katze, der Hund"), (5, "le chien"), (6, "语言" * 200), (None, "the dog"), (4, "THE CAT")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def found() -> list[tuple]:
        got = identify_languages(docs, learn_languages(labelled)).collect()
        return sorted(((r.doc_id or 0, r.lang_pred, r.rejected, round(r.score, 4), round(r.cross_entropy or 0, 4)) for r in got))

    small = found()
    monkeypatch.setattr(languages, "MOST_GROUPS", 10)
    assert found() == small and len(small) == len(rows)
