"""From raw documents to training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, with
all their columns; the last one returns packed pieces instead. :func:`run` writes
every stage's result to the shared work folder and reads it back for the next.

Stages number the rows and decide by these numbers, so documents that repeat an id or
have none are treated like all others. Documents read from Parquet files are numbered by
their place there, which every later reading finds again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.llm.benchmark_leaks import benchmark_leaks
from tallydesk.llm.languages import held_out, identify_languages, learn_languages
from tallydesk.llm.near_duplicates import near_duplicates
from tallydesk.llm.packing import pack_documents
from tallydesk.llm.repeated_passages import remove_repeated_passages
from tallydesk.plans.storage import Staging


#: More rows than any one file holds.
FILE_ROWS = 1 << 33


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``, the same for every reader.

    Rows of files need no copy: only the names of the files are listed and numbered. Others are written once.
    """
    staging = Staging(spark, "corpus-rows")
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:  # the rows don't come from files
        return staging.keep(docs.withColumn("_row", F.monotonically_increasing_id()))
    files = placed.select("_file").distinct().withColumn("_nth", F.row_number().over(Window.orderBy("_file")))
    return placed.join(staging.keep(files), "_file").select(*docs.columns, (F.col("_nth") * FILE_ROWS + F.col("_at")).alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text no language model accepts."""
    rows = _numbered(spark, docs)
    found = identify_languages(rows, learn_languages(rows.filter(F.coalesce(~held_out(), F.lit(True)))), id_col="_row")
    return rows.join(found.filter("rejected").select("_row"), "_row", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id; those without an id come last."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows, id_col="_row").select("_row", "component_id")
    first = (
        rows.select("_row", "doc_id").join(groups, "_row")
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("first"))
    )
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; documents with nothing left go."""
    rows = _numbered(spark, docs)
    changed = remove_repeated_passages(rows, id_col="_row").filter("n_removed > 0").select("_row", "n_words", "n_removed", "kept_text")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (
        rows.join(changed, "_row", "left").filter("n_removed IS NULL OR n_removed < n_words")
        .withColumns({"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text").cast("bigint")).otherwise(F.col("n_chars"))})
        .select(docs.columns)
    )


def without_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    rows = _numbered(spark, docs)
    leaks = benchmark_leaks(rows, spark.read.parquet(f"{source_dir}/benchmark.parquet"), id_col="_row")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_repeated_passages", without_repeated_passages),
    ("without_benchmark_items", without_benchmark_items),
    ("packed", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over a folder's ``documents`` table."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, source_dir))
    return docs
