"""Conversation volume: per day and agent, per hour, per status, team, inbox and week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import bucket_day, decode_status, micros_between, ntz_literal, pct, to_zone, weekday_sunday0
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.sources.tables import HelpDesk


def daily_agent_volume(hd: HelpDesk) -> DataFrame:
    """In-scope conversations per UTC creation day and assignee name, with the currently resolved ones.

    The system user's conversations are left out; unassigned ones stay. Agents
    are keyed by name, so namesakes share a row and every unknown or nameless
    assignee shares the unassigned placeholder. Counts are taken per day and
    assignee id first, so the name lookup joins a few rows per agent and day,
    never the conversations themselves.
    """
    cfg = hd.config
    per_id = (
        in_scope_conversations(hd)
        .filter(~F.col("assignee_id").eqNullSafe(cfg.system_user_id))
        .groupBy(bucket_day(F.col("created_at"), cfg.bucket_tz).alias("day"), "assignee_id")
        .agg(F.count(F.lit(1)).alias("_total"), F.count_if(F.col("status") == 1).alias("_resolved"))
    )
    names = hd.lookup("users").select(F.col("id").alias("assignee_id"), F.col("name").alias("_name"))
    return (
        per_id.join(names, "assignee_id", "left")
        .groupBy("day", F.coalesce(F.col("_name"), F.lit(cfg.unassigned_name)).alias("agent"))
        .agg(F.sum("_total").cast("bigint").alias("total"), F.sum("_resolved").cast("bigint").alias("resolved"))
    )


DAILY_AGENT_VOLUME_SQL = """
SELECT CAST(c.created_at AS DATE) AS day, coalesce(u.name, 'Nao atribuido') AS agent,
       count(*)::BIGINT AS total, count(*) FILTER (WHERE c.status = 1)::BIGINT AS resolved
FROM support_conversations c LEFT JOIN users u ON u.id = c.assignee_id
WHERE NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')
  AND c.assignee_id IS DISTINCT FROM 1
GROUP BY 1, 2
"""


def total_conversations(daily_volume: DataFrame) -> DataFrame:
    """Headline total: the sum of the daily agent volume, so without system-user conversations."""
    return daily_volume.agg(F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("n"))


TOTAL_CONVERSATIONS_SQL = """
SELECT count(*)::BIGINT AS n FROM support_conversations c
WHERE NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')
  AND c.assignee_id IS DISTINCT FROM 1
"""


def daily_hourly_volume(hd: HelpDesk) -> DataFrame:
    """In-scope arrivals per UTC day and hour, with the weekday (Sunday 0); every assignee counts."""
    cfg = hd.config
    local = to_zone(F.col("created_at"), cfg.bucket_tz)
    return (
        in_scope_conversations(hd)
        .groupBy(F.to_date(local).alias("day"), F.hour(local).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("day", "hour", weekday_sunday0(F.col("day")).alias("dow"), "n")
    )


DAILY_HOURLY_VOLUME_SQL = """
SELECT CAST(created_at AS DATE) AS day, hour(created_at)::INT AS hour,
       dayofweek(CAST(created_at AS DATE))::INT AS dow, count(*)::BIGINT AS n
FROM support_conversations
WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso')
GROUP BY 1, 2, 3
"""


def status_totals(hd: HelpDesk) -> DataFrame:
    """In-scope conversations per decoded current status; absent statuses have no row."""
    return (
        in_scope_conversations(hd)
        .groupBy(decode_status(F.col("status")).alias("status"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


STATUS_TOTALS_SQL = """
SELECT CASE status WHEN 0 THEN 'open' WHEN 1 THEN 'resolved' WHEN 2 THEN 'pending' WHEN 3 THEN 'snoozed'
            ELSE coalesce(CAST(status AS VARCHAR), 'None') END AS status,
       count(*)::BIGINT AS n
FROM support_conversations
WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso')
GROUP BY 1
"""


def team_volume(hd: HelpDesk) -> DataFrame:
    """In-scope conversations per team name, largest first; NULL, unknown and nameless teams share a row."""
    cfg = hd.config
    teams = hd.lookup("teams").select(F.col("id").alias("team_id"), F.col("name").alias("_team"))
    per_team = in_scope_conversations(hd).groupBy("team_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_team.join(teams, "team_id", "left")
        .groupBy(F.coalesce(F.col("_team"), F.lit(cfg.no_team_name)).alias("team"))
        .agg(F.sum("_n").cast("bigint").alias("n"))
        .orderBy(F.desc("n"), F.asc("team"))
    )


TEAM_VOLUME_SQL = """
SELECT coalesce(t.name, 'Sem equipe') AS team, count(*)::BIGINT AS n
FROM support_conversations c LEFT JOIN teams t ON t.id = c.team_id
WHERE NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')
GROUP BY 1 ORDER BY n DESC, team
"""


def resolution_rate(totals: DataFrame) -> DataFrame:
    """Resolved share of in-scope conversations, from the status totals."""
    agg = totals.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("status") == "resolved", F.col("n"))), F.lit(0)).cast("bigint").alias("resolved"),
    )
    return agg.select("total", "resolved", pct(F.col("resolved"), F.col("total")).alias("pct"))


RESOLUTION_RATE_SQL = """
WITH s AS (SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE status = 1)::BIGINT AS resolved
           FROM support_conversations
           WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso'))
SELECT total, resolved,
       CASE WHEN total = 0 THEN NULL ELSE round((100.0 * resolved / total)::DECIMAL(28,9), 1)::DOUBLE END AS pct
FROM s
"""


def backlog(totals: DataFrame) -> DataFrame:
    """Unresolved in-scope conversations per status, plus a total row whose status is NULL."""
    open_rows = totals.filter(F.col("status") != "resolved").select("status", "n")
    total = open_rows.agg(F.lit(None).cast("string").alias("status"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
    return open_rows.unionByName(total)


BACKLOG_SQL = """
WITH s AS (
  SELECT CASE status WHEN 0 THEN 'open' WHEN 1 THEN 'resolved' WHEN 2 THEN 'pending' WHEN 3 THEN 'snoozed'
              ELSE coalesce(CAST(status AS VARCHAR), 'None') END AS status, count(*)::BIGINT AS n
  FROM support_conversations
  WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso')
  GROUP BY 1)
SELECT status, n FROM s WHERE status <> 'resolved'
UNION ALL
SELECT NULL, coalesce(sum(n), 0)::BIGINT FROM s WHERE status <> 'resolved'
"""


def unassigned_rate(hd: HelpDesk) -> DataFrame:
    """In-scope conversations with no assignee, as a count and a share; unknown ids count as assigned."""
    agg = in_scope_conversations(hd).agg(
        F.count_if(F.col("assignee_id").isNull()).alias("unassigned"), F.count(F.lit(1)).alias("total")
    )
    return agg.select("unassigned", "total", pct(F.col("unassigned"), F.col("total")).alias("pct"))


UNASSIGNED_RATE_SQL = """
WITH s AS (SELECT count(*) FILTER (WHERE assignee_id IS NULL)::BIGINT AS unassigned, count(*)::BIGINT AS total
           FROM support_conversations
           WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso'))
SELECT unassigned, total,
       CASE WHEN total = 0 THEN NULL ELSE round((100.0 * unassigned / total)::DECIMAL(28,9), 1)::DOUBLE END AS pct
FROM s
"""


def inbox_volume(hd: HelpDesk) -> DataFrame:
    """In-scope conversations and currently resolved ones per inbox, with the inbox's name and channel."""
    inboxes = hd.lookup("inboxes").select(
        F.col("id").alias("inbox_id"), F.col("name").alias("inbox"), "channel_type"
    )
    per_inbox = in_scope_conversations(hd).groupBy("inbox_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == 1).alias("resolved")
    )
    return per_inbox.join(inboxes, "inbox_id", "left").select("inbox_id", "inbox", "channel_type", "n", "resolved")


INBOX_VOLUME_SQL = """
SELECT c.inbox_id, i.name AS inbox, i.channel_type, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE c.status = 1)::BIGINT AS resolved
FROM support_conversations c LEFT JOIN inboxes i ON i.id = c.inbox_id
WHERE NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')
GROUP BY 1, 2, 3
"""


def weekly_volume(hd: HelpDesk) -> DataFrame:
    """In-scope conversations opened per week (starting Monday) and how many are currently resolved."""
    day = F.to_date(to_zone(F.col("created_at"), hd.config.bucket_tz))
    return (
        in_scope_conversations(hd)
        .groupBy(F.date_trunc("week", day).cast("date").alias("week"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == 1).alias("resolved"))
        .select("week", "n", "resolved", pct(F.col("resolved"), F.col("n")).alias("resolved_pct"))
    )


WEEKLY_VOLUME_SQL = """
SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE status = 1)::BIGINT AS resolved,
       round((100.0 * count(*) FILTER (WHERE status = 1) / count(*))::DECIMAL(28,9), 1)::DOUBLE AS resolved_pct
FROM support_conversations
WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso')
GROUP BY 1
"""


def local_hourly_volume(hd: HelpDesk, zone: str | None = None) -> DataFrame:
    """In-scope arrivals by local hour and weekday (Sunday 0) in the desk's time zone."""
    local = to_zone(F.col("created_at"), zone or hd.config.display_tz)
    return (
        in_scope_conversations(hd)
        .groupBy(F.hour(local).alias("hour"), weekday_sunday0(F.to_date(local)).alias("dow"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


LOCAL_HOURLY_VOLUME_SQL = """
WITH l AS (SELECT timezone('America/Sao_Paulo', timezone('UTC', created_at)) AS t
           FROM support_conversations
           WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso'))
SELECT hour(t)::INT AS hour, dayofweek(t)::INT AS dow, count(*)::BIGINT AS n FROM l GROUP BY 1, 2
"""


def contact_repeat_rate(hd: HelpDesk) -> DataFrame:
    """How often customers come back: contacts and conversations per bucket of conversations per contact."""
    per_contact = (
        in_scope_conversations(hd)
        .filter(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    k = F.col("k")
    bucket = (
        F.when(k == 1, "1").when(k == 2, "2").when(k <= 5, "3-5").when(k <= 20, "6-20").otherwise(">20")
    )
    return per_contact.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("contacts"), F.sum("k").cast("bigint").alias("conversations")
    )


CONTACT_REPEAT_RATE_SQL = """
WITH k AS (SELECT contact_id, count(*) AS k FROM support_conversations
           WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso')
             AND contact_id IS NOT NULL GROUP BY 1)
SELECT CASE WHEN k = 1 THEN '1' WHEN k = 2 THEN '2' WHEN k <= 5 THEN '3-5' WHEN k <= 20 THEN '6-20' ELSE '>20' END
       AS bucket, count(*)::BIGINT AS contacts, sum(k)::BIGINT AS conversations
FROM k GROUP BY 1
"""


def backlog_aging(hd: HelpDesk, as_of: dt.datetime | None = None) -> DataFrame:
    """Unresolved in-scope conversations by decoded status and age bucket at ``as_of`` (UTC).

    Without ``as_of`` the as-of time is the latest ``updated_at`` in the
    table, taken as a scalar subquery so the whole job stays one plan.
    """
    if as_of is None:
        ref = hd.conversations.agg(F.max("updated_at")).scalar()
    else:
        ref = ntz_literal(as_of)
    age_us = micros_between(F.col("created_at"), ref)
    day_us = 86_400 * 1_000_000
    bucket = (
        F.when(age_us < day_us, "<1d")
        .when(age_us < 7 * day_us, "1-7d")
        .when(age_us < 30 * day_us, "7-30d")
        .otherwise(">=30d")
    )
    return (
        in_scope_conversations(hd)
        .filter(~F.col("status").eqNullSafe(1) & (F.col("created_at") <= ref))
        .groupBy(decode_status(F.col("status")).alias("status"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("oldest"))
    )


BACKLOG_AGING_SQL = """
WITH r AS (SELECT max(updated_at) AS ref FROM support_conversations),
c AS (SELECT c.*, date_diff('microsecond', c.created_at, r.ref) AS age FROM support_conversations c, r
      WHERE NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')
        AND c.status IS DISTINCT FROM 1 AND c.created_at <= r.ref)
SELECT CASE status WHEN 0 THEN 'open' WHEN 1 THEN 'resolved' WHEN 2 THEN 'pending' WHEN 3 THEN 'snoozed'
            ELSE coalesce(CAST(status AS VARCHAR), 'None') END AS status,
       CASE WHEN age < 86400000000 THEN '<1d' WHEN age < 7 * 86400000000 THEN '1-7d'
            WHEN age < 30 * 86400000000 THEN '7-30d' ELSE '>=30d' END AS bucket,
       count(*)::BIGINT AS n, min(created_at) AS oldest
FROM c GROUP BY 1, 2
"""


def agent_backlog(hd: HelpDesk) -> DataFrame:
    """Unresolved in-scope conversations currently held per assignee name, with the oldest one.

    Shows how the open work is spread, and how stale each agent's queue is.
    Every assignee counts, the system user included; NULL, unknown and
    nameless assignees share the unassigned placeholder.
    """
    cfg = hd.config
    per_id = (
        in_scope_conversations(hd)
        .filter(~F.col("status").eqNullSafe(1))
        .groupBy("assignee_id")
        .agg(F.count(F.lit(1)).alias("_open"), F.min("created_at").alias("_oldest"))
    )
    names = hd.lookup("users").select(F.col("id").alias("assignee_id"), F.col("name").alias("_name"))
    return (
        per_id.join(names, "assignee_id", "left")
        .groupBy(F.coalesce(F.col("_name"), F.lit(cfg.unassigned_name)).alias("agent"))
        .agg(F.sum("_open").cast("bigint").alias("open"), F.min("_oldest").alias("oldest"))
    )


AGENT_BACKLOG_SQL = """
SELECT coalesce(u.name, 'Nao atribuido') AS agent, count(*)::BIGINT AS open, min(c.created_at) AS oldest
FROM support_conversations c LEFT JOIN users u ON u.id = c.assignee_id
WHERE NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')
  AND c.status IS DISTINCT FROM 1
GROUP BY 1
"""
