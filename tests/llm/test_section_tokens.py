"""Tokens per section against the plain encoding of the whole text."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import tiktoken

from tallydesk.llm.section_tokens import PATTERN, document_line_tokens, section_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding():
    with open(FILE, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def expected(text: str, starts: list[int], plain) -> list[tuple]:
    starts = sorted({0, *(s for s in starts if 0 < s < len(text))})
    counts = defaultdict(int)
    at = 0
    for token in plain.encode_ordinary(text):
        char = len(text.encode()[: at + 1].decode(errors="ignore")) if at else 0
        char = max(char - 1, 0) if len(text.encode()[: at + 1].decode(errors="ignore").encode()) == at + 1 else char
        counts[max(s for s in starts if s <= char)] += 1
        at += len(plain.decode_single_token_bytes(token))
    ends = [*starts[1:], len(text)]
    return [(k, a, b - a, counts[a]) for k, (a, b) in enumerate(zip(starts, ends, strict=True))]


def by_doc(rows) -> dict:
    out = defaultdict(list)
    for r in rows:
        out[r.doc_id].append((r.section, r.start, r.n_chars, r.n_tokens))
    return {k: sorted(v) for k, v in out.items()}


def test_totals_of_documents(spark, odd_dir):
    plain = encoding()
    texts = dict(map(tuple, spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()))
    got = by_doc(document_line_tokens(spark, odd_dir).collect())
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        assert sum(s[3] for s in got[doc]) == len(plain.encode_ordinary(text or ""))
        assert sum(s[2] for s in got[doc]) == len(text or "")


def test_sections_of_odd_texts(spark):
    plain = encoding()
    texts = {1: "a b\n\n\nc d\n", 2: None, 3: "", 4: "\n", 5: "é語😀😀\n語", 6: "no break", 7: "tail  \n  x"}
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, section string")
    want = {d: expected(t or "", [k + 1 for k, c in enumerate(t or "") if c == "\n"], plain) for d, t in texts.items()}
    assert by_doc(section_tokens(docs, FILE).collect()) == want
    starts = spark.createDataFrame([(1, "title and body", [6, None, 2, 6, 99, -1]), (2, "語語 é x", [1, 3]), (3, "x", None)],
                                   "doc_id long, text string, fields array<int>")
    want = {1: expected("title and body", [6, 2], plain), 2: expected("語語 é x", [1, 3], plain), 3: [(0, 0, 1, 1)]}
    assert by_doc(section_tokens(starts, FILE, starts_col="fields").collect()) == want
    assert section_tokens(docs.limit(0), FILE).count() == 0


def test_very_long_text(spark):
    text = "word " * 100_000 + " " * 50_000 + "\n" + "a" * 50_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert sum(r.n_tokens for r in section_tokens(docs, FILE).collect()) == len(encoding().encode_ordinary(text))


def test_long_white_space(spark):
    plain = encoding()
    blanks = [" " * 20_000, "\n\t" * 9_000, "　" * 12_000, "\x1c" * 11_000, " " * 10_000 + "\n"]
    texts = {k: start + run + end for k, (run, (start, end)) in enumerate((r, e) for r in blanks for e in (("", ""), ("x", "y"), ("é ", "'s\n"), ("", "1 a")))}
    texts[100] = " " * 5_000_000  # too long for the plain encoding
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {doc: sum(s[3] for s in sections) for doc, sections in by_doc(section_tokens(docs, FILE).collect()).items()}
    assert got.pop(100) > 0
    assert got == {doc: len(plain.encode_ordinary(text)) for doc, text in texts.items() if doc != 100}
