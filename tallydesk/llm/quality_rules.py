"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule rejects documents in which some share, such as that of symbols among
the characters, is above a cutoff. Cutoffs are chosen per stratum from documents labelled good: going
from the loosest cutoff to stricter ones, a cutoff is accepted as long as the exact
binomial upper bound on its rate of false rejections stays within the rule's part of the allowed
risk, and the first failure ends the search. Going in a fixed order keeps the error rate of the
search that of one test; across rules and strata it is divided by their number. So with
the stated confidence, no stratum loses more than ``risk`` of its good documents to these
rules. A stratum with too few labels for that gets no cutoffs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.words import distinct, find_words, slices, utf8, window_hashes, word_hashes
from tallydesk.plans.storage import Staging

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS, REPEAT_WINDOW, MOST_REPEATED_PERCENT = 20, 8, 30
#: Each rule's share, as numerator and denominator.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
#: Cutoffs tried are multiples of one in so many.
LEVELS = 200
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol, capital = np.zeros((2, 256), dtype=bool)
    symbol[list(SYMBOLS.encode())] = True
    capital[65:91] = True
    for batch in batches:
        for part in slices(batch):
            data, offs = utf8(part.column(1))
            words = find_words(data, offs)
            n = part.num_rows

            def total(marks: np.ndarray, offs: np.ndarray = offs) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(marks))[offs])

            lead = (data & 0xC0) != 0x80
            inside = np.zeros(len(data) + 1, dtype=np.int8)
            inside[words.starts] += 1
            inside[words.ends] -= 1
            inside = np.cumsum(inside[:-1], dtype=np.int8) > 0 if len(data) else inside[:-1] > 0
            inside[words.starts] = True

            breaks = np.flatnonzero(data == 0x0A)
            starts, ends = np.union1d(offs[:-1], breaks + 1), np.union1d(offs[1:], breaks)
            holding = np.unique(np.searchsorted(starts, words.starts, side="right") - 1)  # lines with a word
            starts = starts[holding]
            ends = ends[np.searchsorted(ends, starts, side="right")] if len(starts) else starts
            of = np.searchsorted(offs, starts, side="right") - 1
            lines = word_hashes(words._replace(starts=starts, ends=ends))
            n_lines = np.bincount(of, minlength=n)
            n_dup = n_lines - np.bincount(distinct(of, lines)[0], minlength=n)

            full = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
            owner = np.repeat(np.arange(n), full)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full) + words.first[owner]
            windows = window_hashes(word_hashes(words), REPEAT_WINDOW)[at]
            order = np.lexsort((windows, owner))
            same = (owner[order][1:] == owner[order][:-1]) & (windows[order][1:] == windows[order][:-1])
            twice = order[np.append(same, False) | np.append(False, same)] if len(order) else order
            edge = np.zeros(len(words.starts) + REPEAT_WINDOW + 1, dtype=np.int64)
            edge[at[twice]] += 1
            edge[at[twice] + REPEAT_WINDOW] -= 1
            covered = np.cumsum(edge)[: len(words.starts)] > 0
            n_repeat = np.bincount(words.owner, covered, minlength=n).astype(np.int64)

            counts = [words.counts, total(lead & inside), total(symbol[data]), n_dup, n_repeat, n_lines, total(capital[data])]
            yield pa.record_batch([part.column(0), part.column(2), *(pa.array(c.astype(np.int64)) for c in counts)],
                                  names=["id", "stratum", *COUNTS])


def binomial_upper_bound(failures: int, trials: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper confidence bound on a rate after ``failures`` in ``trials``."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    ways = np.array([lgamma(trials + 1) - lgamma(i + 1) - lgamma(trials - i + 1) for i in k])
    low, high = failures / trials, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        terms = ways + k * np.log(rate) + (trials - k) * np.log1p(-rate)
        if np.exp(terms.max()) * np.exp(terms - terms.max()).sum() > error:
            low = rate
        else:
            high = rate
    return high


def strictest_cutoff(levels: np.ndarray, trials: int, risk: float, error: float) -> float | None:
    """The lowest cutoff whose false rejections are within ``risk``; ``levels[k]`` good documents have a share of about ``k / LEVELS``."""
    above, best = 0, None
    for cutoff in range(LEVELS, -1, -1):
        if binomial_upper_bound(above, trials, error) > risk:
            break
        best = cutoff / LEVELS
        above += int(levels[cutoff])
    return best


def _choose(risk: float, error: float):
    def run(key: tuple, good: pd.DataFrame) -> pd.DataFrame:
        levels = np.bincount(good["level"], good["n"], minlength=LEVELS + 1)
        cutoff = strictest_cutoff(levels, int(levels.sum()), risk, error)
        return pd.DataFrame({"stratum": [key[0]], "rule": [key[1]], "cutoff": [cutoff]}).astype({"cutoff": "float64"})

    return run


def _share(rule: str):
    """The share that a rule looks at, rounded up to a level; 0 where there is nothing to count."""
    part, whole = RULES[rule]
    return F.coalesce(F.least(F.ceil(LEVELS * F.col(part) / F.nullif(F.col(whole), F.lit(0))), F.lit(LEVELS)), F.lit(0)).cast("int")


def quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
                  label_col: str = "quality", risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Counts of every document, whether fixed rules fail it, and whether it is kept.

    Returns ``<id_col>``, the counts in :data:`COUNTS`, ``base_failed`` (fewer than 20 words, or more than
    30 percent of them in eight-word windows that occur again in the text) and ``kept``. ``labels`` has
    ``<id_col>`` and ``label_col``, 1 for good; null and other labels are not used. A null text has no
    words and fails. Documents without a stratum form one. Without labels only the fixed rules apply. Rows that repeat an id are judged each by its own text.
    """
    staging = Staging(docs.sparkSession, "quality-rules")
    columns = [F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"),
               F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum")]
    measured = staging.keep(docs.select(*columns).mapInArrow(
        _measure, "id bigint, stratum string, " + ", ".join(f"{c} bigint" for c in COUNTS)))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumns({f"level_{rule}": _share(rule) for rule in RULES})

    good = labels.filter(F.col(label_col) == 1).select(F.col(id_col).cast("bigint").alias("id")).distinct()
    pairs = ", ".join(f"'{rule}', level_{rule}" for rule in RULES)
    levels = staging.keep(judged.filter("NOT base_failed").join(good, "id", "left_semi")
                          .select("stratum", F.expr(f"stack({len(RULES)}, {pairs}) AS (rule, level)"))
                          .groupBy("stratum", "rule", "level").agg(F.count(F.lit(1)).alias("n")))
    tests = max(levels.select("stratum", "rule").distinct().count(), 1)
    cutoffs = (
        levels.groupBy("stratum", "rule")
        .applyInPandas(_choose(risk / len(RULES), (1 - confidence) / tests), "stratum string, rule string, cutoff double")
        .groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))
    )
    broken = F.lit(False)
    for rule in RULES:
        broken = broken | F.coalesce(F.col(f"level_{rule}") > F.round(F.col(rule) * LEVELS), F.lit(False))
    return judged.join(cutoffs, "stratum", "left").select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", (~F.col("base_failed") & ~broken).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules on a folder's ``documents`` table, with cutoffs per language from its ``labels`` table."""
    return quality_rules(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
