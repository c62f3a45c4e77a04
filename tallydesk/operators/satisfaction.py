"""Satisfaction (CSAT) reports over the survey answers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallydesk.functions.expressions import (
    EXACT,
    bucket_day,
    exact_mean,
    mean_parts,
    merged_mean,
    pct,
    round_half_up,
    to_zone,
    round_exact,
    weighted_mean,
)
from tallydesk.operators.labels import distinct_label_set
from tallydesk.operators.scope import in_scope_conversations, keep_in_scope
from tallydesk.sources.tables import HelpDesk

_SCOPE = "NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')"
# In-scope answers: orphans kept, excluded conversations removed.
_ANSWERS_CTE = f"""a AS (SELECT s.* FROM csat_survey_responses s
  WHERE NOT EXISTS (SELECT 1 FROM support_conversations c WHERE c.id = s.conversation_id AND NOT ({_SCOPE})))"""


def in_scope_answers(hd: HelpDesk) -> DataFrame:
    """Survey answers whose conversation is not excluded; orphans and repeated answers stay."""
    return keep_in_scope(hd.csat, hd)


def _rated_agent(hd: HelpDesk, answers: DataFrame) -> DataFrame:
    names = hd.lookup("users").select(F.col("id").alias("assigned_agent_id"), F.col("name").alias("_agent"))
    return answers.join(names, "assigned_agent_id", "left").withColumn(
        "agent", F.coalesce(F.col("_agent"), F.lit(hd.config.unknown_agent_name))
    )


def daily_agent_csat(hd: HelpDesk) -> DataFrame:
    """Mean rating (2 places) and answer count per UTC answer day and rated agent; the system user is kept.

    Ratings are summed per day and agent id before the name lookup, and the
    exact mean is formed after merging namesakes.
    """
    cfg = hd.config
    per_id = (
        in_scope_answers(hd)
        .groupBy(bucket_day(F.col("created_at"), cfg.bucket_tz).alias("day"), "assigned_agent_id")
        .agg(*mean_parts(F.col("rating"), "_r"), F.count(F.lit(1)).alias("_rows"))
    )
    names = hd.lookup("users").select(F.col("id").alias("assigned_agent_id"), F.col("name").alias("_agent"))
    return (
        per_id.join(names, "assigned_agent_id", "left")
        .groupBy("day", F.coalesce(F.col("_agent"), F.lit(cfg.unknown_agent_name)).alias("agent"))
        .agg(F.round(merged_mean("_r"), 2).cast("double").alias("avg_rating"), F.sum("_rows").cast("bigint").alias("n"))
    )


DAILY_AGENT_CSAT_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT CAST(a.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent,
       round(avg(a.rating)::DECIMAL(28,9), 2)::DOUBLE AS avg_rating, count(*)::BIGINT AS n
FROM a LEFT JOIN users u ON u.id = a.assigned_agent_id GROUP BY 1, 2
"""


def csat_distribution(hd: HelpDesk) -> DataFrame:
    """Histogram of in-scope ratings, ascending, a NULL rating last as its own row."""
    return (
        in_scope_answers(hd)
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.asc_nulls_last("rating"))
    )


CSAT_DISTRIBUTION_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT rating, count(*)::BIGINT AS n FROM a GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def csat_responses(hd: HelpDesk) -> DataFrame:
    """Every in-scope answer in the desk's local time, with agent, customer, rating and comment, newest first."""
    cfg = hd.config
    answers = in_scope_answers(hd)
    # Contacts grow with the business, so this join is left to the planner.
    contacts = hd.contacts.select(F.col("id").alias("contact_id"), F.col("name").alias("_contact"))
    local = to_zone(F.col("created_at"), cfg.display_tz)
    return (
        _rated_agent(hd, answers)
        .join(contacts, "contact_id", "left")
        .orderBy(F.desc_nulls_first("created_at"), F.desc("id"))
        .select(
            F.to_date(local).alias("day"),
            F.date_format(local, "HH:mm").alias("time"),
            "agent",
            F.coalesce(F.col("_contact"), F.lit(cfg.unknown_contact_name)).alias("contact"),
            "rating",
            F.coalesce(F.col("feedback_message"), F.lit("")).alias("feedback"),
            "conversation_id",
        )
    )


CSAT_RESPONSES_SQL = f"""
WITH {_ANSWERS_CTE},
l AS (SELECT a.*, timezone('America/Sao_Paulo', timezone('UTC', a.created_at)) AS t FROM a)
SELECT CAST(l.t AS DATE) AS day, strftime(l.t, '%H:%M') AS time, coalesce(u.name, 'N/A') AS agent,
       coalesce(ct.name, 'Cliente') AS contact, l.rating, coalesce(l.feedback_message, '') AS feedback,
       l.conversation_id
FROM l LEFT JOIN users u ON u.id = l.assigned_agent_id LEFT JOIN contacts ct ON ct.id = l.contact_id
ORDER BY l.created_at DESC, l.id DESC
"""


def negative_feedback(responses: DataFrame, max_rating: int = 3) -> DataFrame:
    """The answers rated at most ``max_rating``, in the same order as the responses."""
    return responses.filter(F.col("rating").isNotNull() & (F.col("rating") <= max_rating))


NEGATIVE_FEEDBACK_SQL = f"""
WITH {_ANSWERS_CTE},
l AS (SELECT a.*, timezone('America/Sao_Paulo', timezone('UTC', a.created_at)) AS t FROM a)
SELECT CAST(l.t AS DATE) AS day, strftime(l.t, '%H:%M') AS time, coalesce(u.name, 'N/A') AS agent,
       coalesce(ct.name, 'Cliente') AS contact, l.rating, coalesce(l.feedback_message, '') AS feedback,
       l.conversation_id
FROM l LEFT JOIN users u ON u.id = l.assigned_agent_id LEFT JOIN contacts ct ON ct.id = l.contact_id
WHERE l.rating <= 3
ORDER BY l.created_at DESC, l.id DESC
"""


def overall_csat(daily_csat: DataFrame) -> DataFrame:
    """Count-weighted mean of the rounded daily means, 2 places; 0 when there are none."""
    return daily_csat.agg(
        F.coalesce(round_exact(weighted_mean(F.col("avg_rating"), F.col("n")), 2), F.lit(0.0)).alias("avg_rating")
    )


OVERALL_CSAT_SQL = f"""
WITH {_ANSWERS_CTE},
d AS (SELECT CAST(a.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent,
             round(avg(a.rating)::DECIMAL(28,9), 2) AS m, count(*) AS n
      FROM a LEFT JOIN users u ON u.id = a.assigned_agent_id GROUP BY 1, 2)
SELECT coalesce(round((sum(m * n) FILTER (WHERE m IS NOT NULL)
                       / sum(n) FILTER (WHERE m IS NOT NULL))::DECIMAL(28,9), 2), 0)::DOUBLE AS avg_rating
FROM d
"""


def survey_response_rate(distribution: DataFrame, totals: DataFrame) -> DataFrame:
    """In-scope answers per in-scope conversation, in percent; both sides are one-row scalar subqueries."""
    responses = distribution.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    one = totals.sparkSession.range(1)
    return one.select(responses.alias("responses"), total.alias("total")).select(
        "responses", "total", pct(F.col("responses"), F.col("total")).alias("pct")
    )


SURVEY_RESPONSE_RATE_SQL = f"""
WITH {_ANSWERS_CTE},
r AS (SELECT count(*)::BIGINT AS responses FROM a),
t AS (SELECT count(*)::BIGINT AS total FROM support_conversations c WHERE {_SCOPE})
SELECT responses, total,
       CASE WHEN total = 0 THEN NULL ELSE round((100.0 * responses / total)::DECIMAL(28,9), 1)::DOUBLE END AS pct
FROM r, t
"""


def csat_rating_shares(distribution: DataFrame) -> DataFrame:
    """Each rating's count and its share of all in-scope answers."""
    total = F.sum("n").over(Window.partitionBy())
    return distribution.select("rating", "n", pct(F.col("n"), total).alias("pct"))


CSAT_RATING_SHARES_SQL = f"""
WITH {_ANSWERS_CTE},
d AS (SELECT rating, count(*) AS n FROM a GROUP BY 1)
SELECT rating, n::BIGINT AS n, round((100.0 * n / sum(n) OVER ())::DECIMAL(28,9), 1)::DOUBLE AS pct FROM d
"""


def csat_polarity(distribution: DataFrame) -> DataFrame:
    """Positive (4-5) against negative (3 or lower) ratings, with the positive share."""
    r, n = F.col("rating"), F.col("n")
    agg = distribution.agg(
        F.coalesce(F.sum(F.when(r.between(4, 5), n)), F.lit(0)).cast("bigint").alias("positive"),
        F.coalesce(F.sum(F.when(r <= 3, n)), F.lit(0)).cast("bigint").alias("negative"),
    )
    return agg.select(
        "positive", "negative", pct(F.col("positive"), F.col("positive") + F.col("negative")).alias("positive_pct")
    )


CSAT_POLARITY_SQL = f"""
WITH {_ANSWERS_CTE},
p AS (SELECT count(*) FILTER (WHERE rating BETWEEN 4 AND 5)::BIGINT AS positive,
             count(*) FILTER (WHERE rating <= 3)::BIGINT AS negative FROM a)
SELECT positive, negative,
       CASE WHEN positive + negative = 0 THEN NULL
            ELSE round((100.0 * positive / (positive + negative))::DECIMAL(28,9), 1)::DOUBLE END AS positive_pct
FROM p
"""


def monthly_csat(daily_csat: DataFrame) -> DataFrame:
    """Weighted satisfaction per calendar month, its change from the month before and the worst month(s)."""
    monthly = daily_csat.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.round(weighted_mean(F.col("avg_rating"), F.col("n")), 2).cast("double").alias("avg_rating"),
        F.sum("n").cast("bigint").alias("n"),
    )
    order = Window.orderBy("month")
    prev = F.lag("avg_rating").over(order)
    lowest = F.min("avg_rating").over(Window.partitionBy())
    return monthly.select(
        "month",
        "avg_rating",
        "n",
        F.round((F.col("avg_rating").cast(EXACT) - prev.cast(EXACT)), 2).cast("double").alias("change"),
        F.coalesce(F.col("avg_rating") == lowest, F.lit(False)).alias("is_lowest"),
    )


def csat_by_team(hd: HelpDesk) -> DataFrame:
    """Mean rating per team of the answered conversation; orphan answers fall under the no-team name."""
    cfg = hd.config
    conv = hd.conversations.select(F.col("id").alias("conversation_id"), "team_id")
    teams = hd.lookup("teams").select(F.col("id").alias("team_id"), F.col("name").alias("_team"))
    return (
        in_scope_answers(hd)
        .select("conversation_id", "rating")
        .join(conv, "conversation_id", "left")
        .join(teams, "team_id", "left")
        .groupBy(F.coalesce(F.col("_team"), F.lit(cfg.no_team_name)).alias("team"))
        .agg(
            F.round(exact_mean(F.col("rating")), 2).cast("double").alias("avg_rating"),
            F.count(F.lit(1)).alias("n"),
        )
    )


CSAT_BY_TEAM_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT coalesce(t.name, 'Sem equipe') AS team, round(avg(a.rating)::DECIMAL(28,9), 2)::DOUBLE AS avg_rating,
       count(*)::BIGINT AS n
FROM a LEFT JOIN support_conversations c ON c.id = a.conversation_id LEFT JOIN teams t ON t.id = c.team_id
GROUP BY 1
"""


def label_csat(hd: HelpDesk) -> DataFrame:
    """Satisfaction per conversation label: answers, mean rating and low ratings, orphans left out.

    Each conversation carries each of its trimmed, non-empty labels once.
    """
    conv = in_scope_conversations(hd).select(
        F.col("id").alias("conversation_id"), distinct_label_set(F.col("cached_label_list")).alias("_labels")
    )
    return (
        hd.csat.select("conversation_id", "rating")
        .join(conv, "conversation_id")
        .select("rating", F.explode("_labels").alias("label"))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.round(exact_mean(F.col("rating")), 2).cast("double").alias("avg_rating"),
            F.count_if(F.col("rating") <= 3).alias("negative"),
        )
    )


LABEL_CSAT_SQL = f"""
WITH l AS (SELECT DISTINCT c.id, trim(t.tok, ' ') AS label
           FROM support_conversations c, unnest(string_split(c.cached_label_list, ',')) AS t(tok)
           WHERE {_SCOPE} AND c.cached_label_list IS NOT NULL AND trim(t.tok, ' ') <> '')
SELECT l.label, count(*)::BIGINT AS n, round(avg(s.rating)::DECIMAL(28,9), 2)::DOUBLE AS avg_rating,
       count(*) FILTER (WHERE s.rating <= 3)::BIGINT AS negative
FROM csat_survey_responses s JOIN l ON l.id = s.conversation_id GROUP BY 1
"""


def survey_coverage_by_agent(hd: HelpDesk) -> DataFrame:
    """Per assignee id: in-scope conversations, how many got a survey answer, and the share."""
    cfg = hd.config
    answered = hd.csat.select(F.col("conversation_id").alias("id")).distinct().withColumn("_answered", F.lit(True))
    names = hd.lookup("users").select(F.col("id").alias("assignee_id"), F.col("name").alias("_name"))
    per_agent = (
        in_scope_conversations(hd)
        .select("id", "assignee_id")
        .join(answered, "id", "left")
        .groupBy("assignee_id")
        .agg(F.count(F.lit(1)).alias("conversations"), F.count_if(F.col("_answered")).alias("answered"))
    )
    return per_agent.join(names, "assignee_id", "left").select(
        "assignee_id",
        F.coalesce(F.col("_name"), F.lit(cfg.unassigned_name)).alias("agent"),
        "conversations",
        "answered",
        pct(F.col("answered"), F.col("conversations")).alias("pct"),
    )


SURVEY_COVERAGE_BY_AGENT_SQL = f"""
WITH c AS (SELECT c.id, c.assignee_id,
                  EXISTS (SELECT 1 FROM csat_survey_responses s WHERE s.conversation_id = c.id) AS answered
           FROM support_conversations c WHERE {_SCOPE})
SELECT c.assignee_id, coalesce(u.name, 'Nao atribuido') AS agent, count(*)::BIGINT AS conversations,
       count(*) FILTER (WHERE answered)::BIGINT AS answered,
       round((100.0 * count(*) FILTER (WHERE answered) / count(*))::DECIMAL(28,9), 1)::DOUBLE AS pct
FROM c LEFT JOIN users u ON u.id = c.assignee_id GROUP BY 1, 2
"""


MONTHLY_CSAT_SQL = f"""
WITH {_ANSWERS_CTE},
d AS (SELECT CAST(a.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent,
             round(avg(a.rating)::DECIMAL(28,9), 2) AS m, count(*) AS n
      FROM a LEFT JOIN users u ON u.id = a.assigned_agent_id GROUP BY 1, 2),
mo AS (SELECT date_trunc('month', day)::DATE AS month,
              round((sum(m * n) FILTER (WHERE m IS NOT NULL) / sum(n) FILTER (WHERE m IS NOT NULL))::DECIMAL(28,9), 2)
                ::DOUBLE AS avg_rating,
              sum(n)::BIGINT AS n
       FROM d GROUP BY 1)
SELECT month, avg_rating, n,
       round((avg_rating - lag(avg_rating) OVER (ORDER BY month))::DECIMAL(28,9), 2)::DOUBLE AS change,
       coalesce(avg_rating = min(avg_rating) OVER (), FALSE) AS is_lowest
FROM mo
"""


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def feedback_words(hd: HelpDesk) -> DataFrame:
    """Each word of the rated comments with how many answers use it, how many of those rate 3 or lower, and their mean rating.

    Words are runs of letters, marks and digits in lower case; an answer counts once for each of its
    words. Spark has no function for Unicode composition, so Python brings the comments to one form.
    """
    answers = in_scope_answers(hd).filter(F.col("rating").isNotNull() & F.col("feedback_message").rlike(r"[\p{L}\p{Nd}]"))
    words = F.regexp_extract_all(_composed(F.lower("feedback_message")), F.lit(r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"), F.lit(0))
    return answers.select("rating", F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("rating") <= 3).alias("negative"), F.avg("rating").alias("avg_rating"))


FEEDBACK_WORDS_SQL = f"""
WITH {_ANSWERS_CTE},
w AS (SELECT a.rating, unnest(list_distinct(regexp_extract_all(nfc_normalize(lower(a.feedback_message)),
        '[\\p{{L}}\\p{{Nd}}][\\p{{L}}\\p{{M}}\\p{{Nd}}]*'))) AS word FROM a WHERE a.rating IS NOT NULL)
SELECT word, count(*)::BIGINT AS answers, count(*) FILTER (WHERE rating <= 3)::BIGINT AS negative, avg(rating) AS avg_rating FROM w GROUP BY 1
"""
