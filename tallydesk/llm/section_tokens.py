"""Token counts per section of a document, from one encoding of the whole document.

Counting sections one by one gives other totals than the document as a model
reads it, since tokens form across their borders. Here each text is encoded
once and its tokens are laid over its sections by position. A token that crosses a border
belongs to the section in which it begins, so the counts of a document's sections add up to its tokens.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.words import slices, utf8

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    """The byte-level encoding of a rank file, and the number of bytes of each token."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


#: Runs of white space that the pattern would track back through character by character, beyond what its engine can hold.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def _tokens(encoding, text: str) -> np.ndarray:
    """The text's tokens. The pattern takes a run of white space as one piece, but for its last character if text follows."""
    parts, at = [], 0
    for run in _LONG_BLANKS.finditer(text):
        stop = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : stop]), dtype=np.uint32))
        at = stop
    parts.append(encoding.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(parts)


def _borders(part: pa.RecordBatch, data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the first byte of every section."""
    if part.num_columns == 2:
        breaks = np.flatnonzero(data == 0x0A) + 1
        owner = np.searchsorted(offs, breaks - 1, side="right") - 1
        breaks, owner = breaks[breaks < offs[owner + 1]], owner[breaks < offs[owner + 1]]  # a last line break opens no section
    else:
        starts = part.column(2).fill_null([])
        owner = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(starts.offsets)))
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first = np.searchsorted(chars, offs)
        at = np.asarray(starts.flatten().fill_null(0)).astype(np.int64)
        inside = (at > 0) & (at < (first[1:] - first[:-1])[owner])
        owner, breaks = owner[inside], chars[first[owner[inside]] + at[inside]]
    owner, begin = np.concatenate([np.arange(part.num_rows), owner]), np.concatenate([offs[:-1], breaks])
    found = np.unique(np.stack([owner, begin]), axis=1)
    return found[0], found[1]


def _count(ranks: bytes):
    schema = pa.schema([("id", pa.int64()), ("section", pa.int32()), ("start", pa.int64()), ("n_chars", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks)
        for batch in batches:
            for part in slices(batch):
                data, offs = utf8(part.column(1))
                owner, begin = _borders(part, data, offs)
                first = np.searchsorted(owner, np.arange(part.num_rows + 1))
                counts = np.zeros(len(owner), dtype=np.int64)
                for k, text in enumerate(part.column(1).to_pylist()):
                    if text:
                        spans = sizes[_tokens(encoding, text)]
                        at = np.searchsorted(begin[first[k] : first[k + 1]], offs[k] + np.cumsum(spans) - spans, side="right") - 1
                        counts[first[k] : first[k + 1]] = np.bincount(at, minlength=first[k + 1] - first[k])
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                end = np.append(begin[1:], len(data))
                yield pa.record_batch([
                    part.column(0).take(pa.array(owner)), pa.array((np.arange(len(owner)) - first[owner]).astype(np.int32)),
                    pa.array(chars[begin] - chars[offs[owner]]), pa.array(chars[end] - chars[begin]), pa.array(counts)], schema=schema)

    return run


def section_tokens(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   starts_col: str | None = None) -> DataFrame:
    """``<id_col>, section, start, n_chars, n_tokens`` for every section of every document.

    Sections are lines, or begin at the characters that the array column ``starts_col``
    lists, in any order: so fields that were joined to one text are told apart by where each begins.
    Text before the first start is a section too. Starts that are null, repeated or outside the text
    are passed over. A null or empty text is one section without
    tokens. Repeated rows are counted each, other columns are ignored, and an empty table gives an empty result.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    columns = [F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")]
    if starts_col:
        columns.append(F.col(starts_col).cast("array<bigint>").alias("starts"))
    return docs.select(*columns).mapInArrow(
        _count(ranks), "id bigint, section int, start bigint, n_chars bigint, n_tokens bigint").withColumnRenamed("id", id_col)


def document_line_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each line of a folder's ``documents`` table in a byte-level vocabulary of 50,000.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), file)
