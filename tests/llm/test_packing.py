"""Packing against plain encoding, and how full the sequences are."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tallydesk.llm.packing import pack_documents, packed_documents, plan_sequences
from tallydesk.llm.tokens import WordTokenizer
from tallydesk.llm.words import utf8

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts: dict, capacity: int) -> int:
    """Every piece holds the right ids and sequences have no gaps; returns how many sequences there are."""
    plain = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, r in enumerate(sorted(pieces[doc], key=lambda r: r.piece)):
            part = ids[k * capacity : (k + 1) * capacity]
            assert (r.piece, r.start, r.length, r.ids_crc32) == (k, k * capacity, len(part), zlib.crc32(part.tobytes()))
        assert (k + 1) * capacity >= len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_documents(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
        rows = packed_documents(spark, folder).collect()
        least = math.ceil(sum(r.length for r in rows) / 2048)
        assert check(rows, texts, 2048) <= least + 2


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "word", 5: "a b c d e f g", 6: "long " * 40_000, 7: "<|endoftext|> x", 8: "b c a",
             **{k: "" for k in range(20, 60)}}
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in texts.items()], "doc_id long, text string, length int, id string")
    assert check(pack_documents(docs, FILE, capacity=8).collect(), texts, 8) > 0
    assert pack_documents(docs.limit(0), FILE).count() == 0
    assert pack_documents(docs.union(docs), FILE).count() == 2 * pack_documents(docs, FILE).count()


def test_words_encode_like_whole_texts():
    odd = ["It's", "DON'T", "a.'s", "x'.s", "é.", "İ×a", "…!", "“Hi”.", "4.8%", "<|endoftext|>", "<|ENDOFTEXT|>", "a<|endoftext|>b.",
           "ΑΣ", "ΑΣ.Α", " b", "語、x", "!!é!!", "a1b2", "가", "q̣̇", "x y", "'ll", "ñ'RE", "😀😀a"]
    rng = random.Random(3)
    texts = ["".join(rng.choice(odd) + rng.choice(["", " ", "\n", "\t ", ""]) for _ in range(rng.randrange(12))) for _ in range(3000)]
    import pyarrow as pa

    with open(FILE, encoding="utf-8") as file:
        fast = WordTokenizer(file.read())
    plain = Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)
    ids, bounds = fast.encode(*utf8(pa.array(texts)))
    for k, one in enumerate(plain):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == one.ids, texts[k]


def test_plan_uses_every_length_once_and_few_sequences():
    rng = np.random.default_rng(1)
    for sizes in (rng.integers(1, 2049, 5000), rng.geometric(0.004, 20_000).clip(1, 2048), np.full(999, 1025), np.array([3])):
        counts = np.bincount(sizes, minlength=2049)
        plan = plan_sequences(counts)
        used = np.zeros(2049, dtype=int)
        for pattern, times in plan:
            assert times > 0 and sum(n * many for n, many in pattern) <= 2048
            for n, many in pattern:
                used[n] += times * many
        assert (used == counts).all()
        least = max(math.ceil(sizes.sum() / 2048), (sizes > 1024).sum())
        assert sum(times for _, times in plan) <= 1.01 * least + 1
