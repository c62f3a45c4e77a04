"""Label reports: daily label uses, leading labels and their concentration, waits per label."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallydesk.functions.expressions import EXACT, bucket_day, exact_mean, pct
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.sources.tables import HelpDesk

_SCOPE = "NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')"


def _trim_spaces(c: Column) -> Column:
    return F.trim(c, F.lit(" "))


def distinct_label_set(labels: Column) -> Column:
    """Trimmed, non-empty labels of a list, each once; case and Unicode form are kept."""
    tokens = F.transform(F.split(F.coalesce(labels, F.lit("")), ","), _trim_spaces)
    return F.array_distinct(F.filter(tokens, lambda t: t != F.lit("")))


def label_uses(hd: HelpDesk) -> DataFrame:
    """One row per label use of in-scope conversations with a non-empty list: ``created_at, label``.

    Repeated labels in one list count twice and empty tokens are the label ''.
    """
    conv = in_scope_conversations(hd).filter(
        F.col("cached_label_list").isNotNull() & (F.col("cached_label_list") != "")
    )
    exploded = conv.select("created_at", F.explode(F.split(F.col("cached_label_list"), ",")).alias("_tok"))
    return exploded.select("created_at", _trim_spaces(F.col("_tok")).alias("label"))


def daily_label_counts(hd: HelpDesk) -> DataFrame:
    """Uses of each label per UTC creation day among in-scope conversations."""
    return (
        label_uses(hd)
        .groupBy(bucket_day(F.col("created_at"), hd.config.bucket_tz).alias("day"), "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


_USES_CTE = f"""u AS (SELECT c.created_at, trim(t.tok, ' ') AS label
  FROM support_conversations c, unnest(string_split(c.cached_label_list, ',')) AS t(tok)
  WHERE {_SCOPE} AND c.cached_label_list IS NOT NULL AND c.cached_label_list <> '')"""

DAILY_LABEL_COUNTS_SQL = f"""
WITH {_USES_CTE}
SELECT CAST(created_at AS DATE) AS day, label, count(*)::BIGINT AS n FROM u GROUP BY 1, 2
"""


def label_totals(daily_labels: DataFrame) -> DataFrame:
    """Uses per label over all days."""
    return daily_labels.groupBy("label").agg(F.sum("n").cast("bigint").alias("n"))


def _leading(daily_labels: DataFrame, k: int) -> tuple[DataFrame, object]:
    """The ``k`` leading labels, ranked, and the total of all uses as a scalar subquery.

    ``orderBy().limit(k)`` runs as a partial top-k in every partition, so only
    ``k`` rows per partition travel to the final ranking.
    """
    totals = label_totals(daily_labels)
    everything = daily_labels.agg(F.sum("n")).scalar()
    top = totals.orderBy(F.desc("n"), F.asc("label")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("label"))
    return top.withColumn("rank", F.row_number().over(order)), everything


def top_labels(daily_labels: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` most used labels with their share of all label uses; ties by label in binary order."""
    top, everything = _leading(daily_labels, k)
    return top.select("rank", "label", "n", pct(F.col("n"), everything).alias("pct"))


TOP_LABELS_SQL = f"""
WITH {_USES_CTE},
t AS (SELECT label, count(*) AS n FROM u GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY n DESC, label)::INT AS rank, label, n::BIGINT AS n,
             round((100.0 * n / sum(n) OVER ())::DECIMAL(28,9), 1)::DOUBLE AS pct FROM t)
SELECT * FROM r WHERE rank <= 7
"""


def label_concentration(daily_labels: DataFrame, k: int = 7) -> DataFrame:
    """Cumulative share of all label uses held by the leading ``k`` labels."""
    top, everything = _leading(daily_labels, k)
    running = F.sum("n").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return top.select("rank", "label", pct(running, everything).alias("cumulative_pct"))


LABEL_CONCENTRATION_SQL = f"""
WITH {_USES_CTE},
t AS (SELECT label, count(*) AS n FROM u GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY n DESC, label)::INT AS rank, label,
             round((100.0 * sum(n) OVER (ORDER BY n DESC, label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    / sum(n) OVER ())::DECIMAL(28,9), 1)::DOUBLE AS cumulative_pct FROM t)
SELECT * FROM r WHERE rank <= 7
"""


def label_service_times(hd: HelpDesk, first_responses: DataFrame) -> DataFrame:
    """Per label: in-scope conversations carrying it, how many were answered, and their mean first response."""
    conv = in_scope_conversations(hd).select(
        F.col("id").alias("conversation_id"), distinct_label_set(F.col("cached_label_list")).alias("_labels")
    )
    replies = first_responses.select("conversation_id", "first_response_seconds")
    return (
        conv.join(replies, "conversation_id", "left")
        .select(F.explode("_labels").alias("label"), "first_response_seconds")
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count("first_response_seconds").alias("answered"),
            F.round(exact_mean(F.col("first_response_seconds")), 0).cast("double").alias("avg_first_response_seconds"),
        )
    )


def label_heavy_hitters(daily_labels: DataFrame, share: float = 0.01) -> DataFrame:
    """Labels holding at least ``share`` of all label uses.

    Counts come from the daily table, itself a partial-then-final aggregate,
    so they are exact: every label at or above the share is returned and
    none below it.
    """
    everything = daily_labels.agg(F.sum("n")).scalar()
    totals = label_totals(daily_labels)
    return totals.filter(F.col("n").cast(EXACT) >= everything.cast(EXACT) * F.lit(share)).select("label", "n")


_LABEL_SET_CTE = f"""ls AS (SELECT DISTINCT c.id, trim(t.tok, ' ') AS label
  FROM support_conversations c, unnest(string_split(c.cached_label_list, ',')) AS t(tok)
  WHERE {_SCOPE} AND c.cached_label_list IS NOT NULL AND trim(t.tok, ' ') <> '')"""

LABEL_SERVICE_TIMES_SQL = f"""
WITH {_LABEL_SET_CTE},
m AS (SELECT m.conversation_id, m.created_at,
             row_number() OVER (PARTITION BY m.conversation_id ORDER BY m.created_at, m.id) AS rn
      FROM messages m WHERE m.message_type = 1 AND m.sender_id IN (SELECT id FROM users WHERE id <> 1)),
f AS (SELECT c.id, date_diff('microsecond', c.created_at, m.created_at) / 1e6 AS s
      FROM support_conversations c JOIN m ON m.conversation_id = c.id AND m.rn = 1)
SELECT ls.label, count(*)::BIGINT AS conversations, count(f.s)::BIGINT AS answered,
       round(avg(f.s::DECIMAL(28,9))::DECIMAL(28,9), 0)::DOUBLE AS avg_first_response_seconds
FROM ls LEFT JOIN f ON f.id = ls.id GROUP BY 1
"""

APPROX_LABEL_HEAVY_HITTERS_SQL = f"""
WITH {_USES_CTE}, t AS (SELECT label, count(*) AS n FROM u GROUP BY 1)
SELECT label, n::BIGINT AS n FROM t WHERE n >= 0.01 * (SELECT sum(n) FROM t)
"""


def monthly_label_trend(daily_labels: DataFrame) -> DataFrame:
    """Uses per calendar month and label, the label's share of the month's uses and the change from the month before.

    ``prev_n`` is the label's uses in the previous calendar month, 0 when it
    had none, and ``change`` is ``n - prev_n``. Only labels used in a month
    have a row for it. Both steps work on the monthly totals, a few rows per
    label, never on label uses.
    """
    monthly = daily_labels.groupBy(F.trunc("day", "month").alias("month"), "label").agg(
        F.sum("n").cast("bigint").alias("n")
    )
    previous = monthly.select(
        F.add_months("month", 1).alias("month"), "label", F.col("n").alias("_prev")
    )
    prev_n = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return monthly.join(previous, ["month", "label"], "left").select(
        "month",
        "label",
        "n",
        pct(F.col("n"), F.sum("n").over(Window.partitionBy("month"))).alias("share_pct"),
        prev_n.alias("prev_n"),
        (F.col("n") - prev_n).alias("change"),
    )


MONTHLY_LABEL_TREND_SQL = f"""
WITH {_USES_CTE},
m AS (SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, label, count(*) AS n
      FROM u GROUP BY 1, 2)
SELECT a.month, a.label, a.n::BIGINT AS n,
       round((100.0 * a.n / sum(a.n) OVER (PARTITION BY a.month))::DECIMAL(28,9), 1)::DOUBLE AS share_pct,
       coalesce(b.n, 0)::BIGINT AS prev_n, (a.n - coalesce(b.n, 0))::BIGINT AS change
FROM m a LEFT JOIN m b ON b.label = a.label AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


@F.pandas_udf(StringType())
def _subject(label: pd.Series) -> pd.Series:
    return label.map(lambda text: unicodedata.normalize("NFC", text.strip().lower()))


#: Code points of white space.
_BLANKS = (*range(9, 14), *range(28, 33), 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
_NOT_BLANK = "[^" + "".join(f"\\x{{{c:x}}}" for c in _BLANKS) + "]"
_WHITE_SPACE = " || ".join(f"chr({c})" for c in _BLANKS)


def label_canonical_map(daily_labels: DataFrame) -> DataFrame:
    """Each label's ``canonical`` spelling: the most used one of its subject, ties to the first in binary order.

    Labels are one subject if they differ only in outer white space, letter case or Unicode
    composition; accents and inner white space count. Blank labels are left out. Spark has no
    function for composition, so Python finds the subject, once for each distinct label. Blank labels
    are found without it: a test of the subject would be moved ahead of the aggregation, and Python with it.
    """
    subject = Window.partitionBy("_subject")
    return (
        label_totals(daily_labels).filter(F.col("label").rlike(_NOT_BLANK))
        .select("label", F.col("n").alias("uses")).withColumn("_subject", _subject("label"))
        .select("label", F.min(F.struct(-F.col("uses"), "label")).over(subject)["label"].alias("canonical"), "uses",
                F.sum("uses").over(subject).alias("subject_uses"))
    )


LABEL_CANONICAL_MAP_SQL = f"""
WITH {_USES_CTE},
t AS (SELECT label, count(*)::BIGINT AS uses, nfc_normalize(lower(trim(label, {_WHITE_SPACE}))) AS subject FROM u GROUP BY label)
SELECT label, first_value(label) OVER (PARTITION BY subject ORDER BY uses DESC, label) AS canonical, uses,
  (sum(uses) OVER (PARTITION BY subject))::BIGINT AS subject_uses
FROM t WHERE subject <> ''
"""
