"""Quality scores by the votes of the most similar labelled documents.

A text is described by its words and by how it is written: how often it uses each word, how often each kind of
character follows each other, and how often words and lines are repeated. A singular value decomposition of a sample of labelled texts, weighted by
how rare a term is, gives the latent directions; all texts are projected onto them. The labelled
vectors go to every task, a megabyte at most, and each document is compared with all of them, block by block.
Its score is the mean label of its nearest neighbours, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.words import find_words, slices, utf8, word_hashes

#: Labelled documents that vote, those with the lowest hashes of their ids; the model's size is bounded by it.
VOTERS = 6000
DIRECTIONS, NEIGHBOURS, SHARPNESS = 32, 25, 8
#: Documents compared at once.
COMPARED = 512

_KINDS = np.zeros(256, dtype=np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b"\n", b" \t\r\x0b\x0c", *(bytes([b]) for b in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))):
    _KINDS[list(_bytes)] = _kind + 1
_KINDS[128:] = 1  # letters of other alphabets and accented ones count as small letters
N_KINDS = int(_KINDS.max()) + 1
#: Terms that words are hashed to.
WORD_TERMS = 1024
STYLE_TERMS = N_KINDS * N_KINDS + 2
TERMS = STYLE_TERMS + WORD_TERMS


def describe(column: pa.Array) -> np.ndarray:
    """One row of term frequencies per text: pairs of character kinds, words that follow themselves, repeated lines, and words."""
    data, offs = utf8(column)
    n = len(column)
    terms = np.zeros((n, TERMS), dtype=np.float32)
    if len(data) > 1:
        owner = np.repeat(np.arange(n), np.diff(offs))
        kinds = _KINDS[data]
        inner = owner[1:] == owner[:-1]
        pair = owner[1:] * (N_KINDS * N_KINDS) + kinds[:-1] * N_KINDS + kinds[1:]
        terms[:, : STYLE_TERMS - 2] = np.bincount(pair[inner], minlength=n * N_KINDS * N_KINDS).reshape(n, -1)
        terms[:, : STYLE_TERMS - 2] /= np.maximum(np.diff(offs), 1)[:, None]
        words = find_words(data, offs)
        hashes, of = word_hashes(words), words.owner
        again = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
        terms[:, STYLE_TERMS - 2] = np.bincount(of[1:][again], minlength=n) / np.maximum(words.counts, 1)
        used = of * WORD_TERMS + (word_hashes(words, lower=True) % np.uint64(WORD_TERMS)).astype(np.int64)
        terms[:, STYLE_TERMS:] = np.bincount(used, minlength=n * WORD_TERMS).reshape(n, -1)
        terms[:, STYLE_TERMS:] /= np.maximum(words.counts, 1)[:, None]
        starts = np.union1d(offs[:-1], np.flatnonzero(data == 0x0A) + 1)
        starts = starts[starts < len(data)]
        lines = word_hashes(words._replace(starts=starts, ends=np.append(starts[1:], len(data))))
        of = np.searchsorted(offs, starts, side="right") - 1
        order = np.lexsort((lines, of))
        same = (of[order][1:] == of[order][:-1]) & (lines[order][1:] == lines[order][:-1])
        terms[:, STYLE_TERMS - 1] = np.bincount(of[order][1:][same], minlength=n) / np.maximum(np.bincount(of, minlength=n), 1)
    return np.sqrt(terms)


class Voters(NamedTuple):
    """Projection of terms onto latent directions, and the labelled documents there as unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows = describe(part.column(0)).astype(np.float16)
            yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary()), part.column(1)], names=["terms", "label"])


def learn_voters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                 voters: int = VOTERS) -> Voters | None:
    """Fit on the ``voters`` labelled documents with the lowest id hashes; None if no document has a label of 0 or 1.

    An id votes once, with the highest of its labels and the text that sorts first.
    """
    rated = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    chosen = rated.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(voters)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    voting = texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
    table = voting.select("text", "label").mapInArrow(_described, "terms binary, label double").toArrow()
    if not table.num_rows:
        return None
    terms = np.frombuffer(b"".join(table.column("terms").to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    labels_ = np.asarray(table.column("label")).astype(np.float32)
    rarity = 1 + np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0)))
    _, directions = np.linalg.eigh((terms * rarity).T @ (terms * rarity))
    projection = (rarity[:, None] * directions[:, ::-1][:, :DIRECTIONS]).astype(np.float32)
    return Voters(projection, _unit(terms @ projection), labels_)


def _vote(model: Voters | None):
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = np.full(part.num_rows, 0.5)
                if model is not None:
                    vectors, k = _unit(describe(part.column(1)) @ model.projection), min(NEIGHBOURS, len(model.labels))
                    for at in range(0, len(vectors), COMPARED):
                        near = vectors[at : at + COMPARED] @ model.vectors.T
                        best = np.argpartition(near, -k, axis=1)[:, -k:]
                        weight = np.clip(np.take_along_axis(near, best, axis=1), 1e-3, 1).astype(float) ** SHARPNESS
                        score[at : at + COMPARED] = (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)
                yield pa.record_batch([part.column(0), pa.array(np.clip(score, 0, 1))], schema=schema)

    return run


def quality_votes(docs: DataFrame, model: Voters | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` from 0 to 1 for every row, higher if similar documents are labelled 1.

    A null text counts as an empty one, which is as similar to all voters. Without a model every score is
    0.5. Repeated rows get equal scores, other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_vote(model), "id bigint, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by their ids, whose labels nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of a folder's ``documents`` table, learned from its ``labels`` table."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality_votes(docs, learn_voters(docs, labels.filter(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
