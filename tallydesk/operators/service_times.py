"""Service times: resolution time (TMR) from events, first response (TFR) from messages, and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.expressions import (
    bucket_day,
    exact_mean,
    mean_parts,
    merged_mean,
    pct,
    round_half_up,
    seconds_between,
    to_zone,
    weekday_sunday0,
    round_exact,
    weighted_mean,
)
from tallydesk.operators.scope import first_human_reply, first_outgoing_message, in_scope_conversations, keep_in_scope
from tallydesk.sources.tables import HelpDesk

_SCOPE = "NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')"

RESOLVED = "conversation_resolved"
FIRST_RESPONSE = "first_response"


def resolution_events(hd: HelpDesk) -> DataFrame:
    """In-scope resolution events not credited to the system user, each row counted, with the agent name."""
    cfg = hd.config
    events = hd.events.filter(
        (F.col("name") == RESOLVED) & ~F.col("user_id").eqNullSafe(cfg.system_user_id)
    ).select("conversation_id", "user_id", "value", "created_at")
    names = hd.lookup("users").select(F.col("id").alias("user_id"), F.col("name").alias("_agent"))
    return (
        keep_in_scope(events, hd)
        .join(names, "user_id", "left")
        .withColumn("agent", F.coalesce(F.col("_agent"), F.lit(cfg.unknown_agent_name)))
    )


def daily_resolution_time(hd: HelpDesk) -> DataFrame:
    """Mean resolution time (0 places) and event count per UTC event day and credited agent.

    Values are summed per day and user id before the name lookup, so the
    join sees a few rows per agent and day.
    """
    cfg = hd.config
    events = hd.events.filter(
        (F.col("name") == RESOLVED) & ~F.col("user_id").eqNullSafe(cfg.system_user_id)
    ).select("conversation_id", "user_id", "value", "created_at")
    per_id = (
        keep_in_scope(events, hd)
        .groupBy(bucket_day(F.col("created_at"), cfg.bucket_tz).alias("day"), "user_id")
        .agg(*mean_parts(F.col("value"), "_v"), F.count(F.lit(1)).alias("_rows"))
    )
    names = hd.lookup("users").select(F.col("id").alias("user_id"), F.col("name").alias("_agent"))
    return (
        per_id.join(names, "user_id", "left")
        .groupBy("day", F.coalesce(F.col("_agent"), F.lit(cfg.unknown_agent_name)).alias("agent"))
        .agg(F.round(merged_mean("_v"), 0).cast("double").alias("avg_seconds"), F.sum("_rows").cast("bigint").alias("n"))
        .select("day", "agent", F.lit(RESOLVED).alias("event"), "avg_seconds", "n")
    )


_RESOLUTION_CTE = f"""e AS (SELECT e.* FROM reporting_events e
  WHERE e.name = 'conversation_resolved' AND e.user_id IS DISTINCT FROM 1
    AND NOT EXISTS (SELECT 1 FROM support_conversations c WHERE c.id = e.conversation_id AND NOT ({_SCOPE})))"""

DAILY_RESOLUTION_TIME_SQL = f"""
WITH {_RESOLUTION_CTE}
SELECT CAST(e.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent, 'conversation_resolved' AS event,
       round(avg(e.value::DECIMAL(28,9))::DECIMAL(28,9), 0)::DOUBLE AS avg_seconds, count(*)::BIGINT AS n
FROM e LEFT JOIN users u ON u.id = e.user_id GROUP BY 1, 2
"""


def daily_first_response(first_responses: DataFrame, unknown_name: str = "N/A") -> DataFrame:
    """Mean first human response (0 places) per UTC creation day and responder.

    Grouping is on the responder's stored name, a NULL name being its own
    group shown with the placeholder, so two rows may read the same.
    """
    return (
        first_responses.groupBy("day", "responder")
        .agg(
            F.round(exact_mean(F.col("first_response_seconds")), 0).cast("double").alias("avg_seconds"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            "day",
            F.coalesce(F.col("responder"), F.lit(unknown_name)).alias("agent"),
            F.lit(FIRST_RESPONSE).alias("event"),
            "avg_seconds",
            "n",
        )
    )


_FIRST_CTE = f"""m AS (
  SELECT m.conversation_id, m.created_at, m.sender_id,
         row_number() OVER (PARTITION BY m.conversation_id ORDER BY m.created_at, m.id) AS rn
  FROM messages m WHERE m.message_type = 1 AND m.sender_id IN (SELECT id FROM users WHERE id <> 1)),
f AS (SELECT c.id AS conversation_id, CAST(c.created_at AS DATE) AS day, m.sender_id AS responder_id,
             u.name AS responder, date_diff('microsecond', c.created_at, m.created_at) / 1e6 AS first_response_seconds
      FROM support_conversations c JOIN m ON m.conversation_id = c.id AND m.rn = 1
      LEFT JOIN users u ON u.id = m.sender_id
      WHERE {_SCOPE})"""

FIRST_RESPONSE_DETAIL_SQL = f"""
WITH {_FIRST_CTE}
SELECT conversation_id, day, responder_id, responder, first_response_seconds::DOUBLE AS first_response_seconds FROM f
"""

DAILY_FIRST_RESPONSE_SQL = f"""
WITH {_FIRST_CTE}
SELECT day, coalesce(responder, 'N/A') AS agent, 'first_response' AS event,
       round(avg(first_response_seconds::DECIMAL(28,9))::DECIMAL(28,9), 0)::DOUBLE AS avg_seconds,
       count(*)::BIGINT AS n
FROM f GROUP BY day, responder
"""


def daily_service_times(resolution: DataFrame, first_response: DataFrame) -> DataFrame:
    """Both daily timing tables stacked in long form, duplicates kept."""
    return resolution.unionByName(first_response)


DAILY_SERVICE_TIMES_SQL = f"""
WITH {_RESOLUTION_CTE}, {_FIRST_CTE}
SELECT CAST(e.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent, 'conversation_resolved' AS event,
       round(avg(e.value::DECIMAL(28,9))::DECIMAL(28,9), 0)::DOUBLE AS avg_seconds, count(*)::BIGINT AS n
FROM e LEFT JOIN users u ON u.id = e.user_id GROUP BY 1, 2
UNION ALL
SELECT day, coalesce(responder, 'N/A'), 'first_response',
       round(avg(first_response_seconds::DECIMAL(28,9))::DECIMAL(28,9), 0)::DOUBLE, count(*)::BIGINT
FROM f GROUP BY day, responder
"""


def overall_service_times(first_response: DataFrame, resolution: DataFrame) -> DataFrame:
    """Period-wide TFR in minutes and TMR in hours, weighted from the rounded daily means."""
    tfr = first_response.agg(round_exact(weighted_mean(F.col("avg_seconds"), F.col("n")) / 60, 1)).scalar()
    tmr = resolution.agg(round_exact(weighted_mean(F.col("avg_seconds"), F.col("n")) / 3600, 1)).scalar()
    return first_response.sparkSession.range(1).select(tfr.alias("tfr_minutes"), tmr.alias("tmr_hours"))


def bot_first_audit(hd: HelpDesk) -> DataFrame:
    """In-scope conversations whose first outgoing message has a sender type other than NULL or 'User'.

    The pick comes first and the sender test after it, so a bot reply that
    precedes a human one counts and a NULL sender type never does.
    """
    first = first_outgoing_message(hd).filter(
        F.col("sender_type").isNotNull() & (F.col("sender_type") != "User")
    ).select(F.col("conversation_id").alias("id"))
    conv = in_scope_conversations(hd).select("id")
    return conv.join(first, "id", "left_semi").agg(F.count(F.lit(1)).alias("n"))


BOT_FIRST_AUDIT_SQL = f"""
WITH m AS (SELECT conversation_id, sender_type,
                  row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, id) AS rn
           FROM messages WHERE message_type = 1)
SELECT count(*)::BIGINT AS n FROM support_conversations c JOIN m ON m.conversation_id = c.id AND m.rn = 1
WHERE {_SCOPE} AND m.sender_type IS NOT NULL AND m.sender_type <> 'User'
"""


def sla_breach_conversations(first_responses: DataFrame, target_minutes: float = 30) -> DataFrame:
    """Answered conversations whose first human response took longer than the target, with the excess."""
    secs = F.col("first_response_seconds")
    return first_responses.filter(secs > F.lit(60 * target_minutes)).withColumn(
        "excess_minutes", secs / 60 - F.lit(float(target_minutes))
    )


SLA_BREACH_CONVERSATIONS_SQL = f"""
WITH {_FIRST_CTE}
SELECT conversation_id, day, responder_id, responder, first_response_seconds::DOUBLE AS first_response_seconds,
       (first_response_seconds / 60 - 30)::DOUBLE AS excess_minutes
FROM f WHERE first_response_seconds > 1800
"""


def reopened_conversations(hd: HelpDesk) -> DataFrame:
    """Conversations with two or more distinct resolution events; verbatim repeated rows count once."""
    events = hd.events.filter((F.col("name") == RESOLVED) & F.col("conversation_id").isNotNull())
    distinct = events.select("id", "conversation_id", "created_at").dropDuplicates(["id"])
    return (
        distinct.groupBy("conversation_id")
        .agg(
            F.count(F.lit(1)).alias("resolutions"),
            F.min("created_at").alias("first_resolved_at"),
            F.max("created_at").alias("last_resolved_at"),
        )
        .filter(F.col("resolutions") >= 2)
    )


REOPENED_CONVERSATIONS_SQL = """
WITH d AS (SELECT DISTINCT id, conversation_id, created_at FROM reporting_events
           WHERE name = 'conversation_resolved' AND conversation_id IS NOT NULL)
SELECT conversation_id, count(*)::BIGINT AS resolutions, min(created_at) AS first_resolved_at,
       max(created_at) AS last_resolved_at
FROM d GROUP BY 1 HAVING count(*) >= 2
"""


def event_first_response_gap(hd: HelpDesk, first_responses: DataFrame) -> DataFrame:
    """Recorded first-response event value against the message-based first human response, per conversation."""
    events = (
        hd.events.filter((F.col("name") == FIRST_RESPONSE) & F.col("conversation_id").isNotNull())
        .select("id", "conversation_id", "created_at", "value")
    )
    w = Window.partitionBy("conversation_id").orderBy(F.asc("created_at"), F.asc("id"))
    first_event = (
        events.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("conversation_id", F.col("value").alias("event_seconds"))
    )
    return (
        first_responses.select("conversation_id", F.col("first_response_seconds").alias("message_seconds"))
        .join(first_event, "conversation_id")
        .select(
            "conversation_id",
            "event_seconds",
            "message_seconds",
            (F.col("message_seconds") - F.col("event_seconds")).alias("gap_seconds"),
        )
    )


EVENT_FIRST_RESPONSE_GAP_SQL = f"""
WITH {_FIRST_CTE},
ev AS (SELECT conversation_id, value,
              row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, id) AS rn
       FROM reporting_events WHERE name = 'first_response' AND conversation_id IS NOT NULL)
SELECT f.conversation_id, ev.value AS event_seconds, f.first_response_seconds::DOUBLE AS message_seconds,
       (f.first_response_seconds - ev.value)::DOUBLE AS gap_seconds
FROM f JOIN ev ON ev.conversation_id = f.conversation_id AND ev.rn = 1
"""


def agent_reply_volume(hd: HelpDesk) -> DataFrame:
    """Outgoing messages sent as 'User' per UTC day and sender id, with the sender's name."""
    names = hd.lookup("users").select(F.col("id").alias("sender_id"), F.col("name").alias("_agent"))
    per_sender = (
        hd.messages.filter((F.col("message_type") == 1) & (F.col("sender_type") == "User"))
        .groupBy(bucket_day(F.col("created_at"), hd.config.bucket_tz).alias("day"), "sender_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_sender.join(names, "sender_id", "left").select(
        "day", "sender_id", F.coalesce(F.col("_agent"), F.lit(hd.config.unknown_agent_name)).alias("agent"), "n"
    )


AGENT_REPLY_VOLUME_SQL = """
SELECT CAST(m.created_at AS DATE) AS day, m.sender_id, coalesce(u.name, 'N/A') AS agent, count(*)::BIGINT AS n
FROM messages m LEFT JOIN users u ON u.id = m.sender_id
WHERE m.message_type = 1 AND m.sender_type = 'User' GROUP BY 1, 2, 3
"""


def conversation_message_stats(hd: HelpDesk) -> DataFrame:
    """Per conversation: message counts by type, human and bot replies, first and last message times."""
    t, st = F.col("message_type"), F.col("sender_type")
    return hd.messages.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t == 0).alias("incoming"),
        F.count_if(t == 1).alias("outgoing"),
        F.count_if(t == 2).alias("activity"),
        F.count_if(t == 3).alias("template"),
        F.count_if((t == 1) & (st == "User")).alias("human_replies"),
        F.count_if((t == 1) & st.isNotNull() & (st != "User")).alias("bot_replies"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


CONVERSATION_MESSAGE_STATS_SQL = """
SELECT conversation_id, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE message_type = 0)::BIGINT AS incoming,
       count(*) FILTER (WHERE message_type = 1)::BIGINT AS outgoing,
       count(*) FILTER (WHERE message_type = 2)::BIGINT AS activity,
       count(*) FILTER (WHERE message_type = 3)::BIGINT AS template,
       count(*) FILTER (WHERE message_type = 1 AND sender_type = 'User')::BIGINT AS human_replies,
       count(*) FILTER (WHERE message_type = 1 AND sender_type IS NOT NULL AND sender_type <> 'User')::BIGINT
         AS bot_replies,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM messages GROUP BY 1
"""


OVERALL_SERVICE_TIMES_SQL = f"""
WITH {_RESOLUTION_CTE}, {_FIRST_CTE},
tmr AS (SELECT round(avg(e.value::DECIMAL(28,9))::DECIMAL(28,9), 0) AS m, count(*) AS n
        FROM e LEFT JOIN users u ON u.id = e.user_id GROUP BY CAST(e.created_at AS DATE), coalesce(u.name, 'N/A')),
tfr AS (SELECT round(avg(first_response_seconds::DECIMAL(28,9))::DECIMAL(28,9), 0) AS m, count(*) AS n
        FROM f GROUP BY day, responder)
SELECT (SELECT round((sum(m * n) FILTER (WHERE m IS NOT NULL) / sum(n) FILTER (WHERE m IS NOT NULL) / 60)
                     ::DECIMAL(28,9), 1)::DOUBLE FROM tfr) AS tfr_minutes,
       (SELECT round((sum(m * n) FILTER (WHERE m IS NOT NULL) / sum(n) FILTER (WHERE m IS NOT NULL) / 3600)
                     ::DECIMAL(28,9), 1)::DOUBLE FROM tmr) AS tmr_hours
"""


def first_contact_resolution(hd: HelpDesk) -> DataFrame:
    """Resolved in-scope conversations settled with one human reply and no reopening, per UTC creation day.

    Human replies follow the first-response rule: outgoing messages whose
    sender id is a known user other than the system user. Resolutions are
    distinct resolution event ids. ``single_touch`` counts resolved
    conversations with exactly one human reply and at most one resolution.
    """
    cfg = hd.config
    agents = hd.lookup("users").filter(~F.col("id").eqNullSafe(cfg.system_user_id)).select(
        F.col("id").alias("sender_id")
    )
    replies = (
        hd.messages.filter(F.col("message_type") == 1)
        .select("conversation_id", "sender_id")
        .join(agents, "sender_id", "left_semi")
        .groupBy("conversation_id")
        .agg(F.count(F.lit(1)).alias("_replies"))
    )
    resolutions = (
        hd.events.filter((F.col("name") == RESOLVED) & F.col("conversation_id").isNotNull())
        .select("id", "conversation_id")
        .dropDuplicates(["id"])
        .groupBy("conversation_id")
        .agg(F.count(F.lit(1)).alias("_resolutions"))
    )
    resolved = in_scope_conversations(hd).filter(F.col("status") == 1).select(
        F.col("id").alias("conversation_id"), "created_at"
    )
    single = (F.coalesce(F.col("_replies"), F.lit(0)) == 1) & (F.coalesce(F.col("_resolutions"), F.lit(0)) <= 1)
    return (
        resolved.join(replies, "conversation_id", "left")
        .join(resolutions, "conversation_id", "left")
        .groupBy(bucket_day(F.col("created_at"), cfg.bucket_tz).alias("day"))
        .agg(F.count(F.lit(1)).alias("resolved"), F.count_if(single).alias("single_touch"))
        .select("day", "resolved", "single_touch", pct(F.col("single_touch"), F.col("resolved")).alias("pct"))
    )


FIRST_CONTACT_RESOLUTION_SQL = f"""
WITH r AS (SELECT conversation_id, count(*) AS k FROM messages
           WHERE message_type = 1 AND sender_id IN (SELECT id FROM users WHERE id <> 1) GROUP BY 1),
e AS (SELECT conversation_id, count(DISTINCT id) AS k FROM reporting_events
      WHERE name = 'conversation_resolved' AND conversation_id IS NOT NULL GROUP BY 1),
c AS (SELECT c.id, CAST(c.created_at AS DATE) AS day,
             coalesce(r.k, 0) = 1 AND coalesce(e.k, 0) <= 1 AS single
      FROM support_conversations c LEFT JOIN r ON r.conversation_id = c.id LEFT JOIN e ON e.conversation_id = c.id
      WHERE {_SCOPE} AND c.status = 1)
SELECT day, count(*)::BIGINT AS resolved, count(*) FILTER (WHERE single)::BIGINT AS single_touch,
       round((100.0 * count(*) FILTER (WHERE single) / count(*))::DECIMAL(28,9), 1)::DOUBLE AS pct
FROM c GROUP BY 1
"""


REPLY_TIME = "reply_time"
BOT_HANDOFF = "conversation_bot_handoff"


def daily_reply_time(hd: HelpDesk) -> DataFrame:
    """Mean reply time (0 places) and event count per UTC event day and credited agent.

    Reads the desk's ``reply_time`` events of in-scope conversations. Rows
    repeated verbatim in the export count once. Events credited to the system
    user are left out; events without a user fall to the unknown-agent name.
    NULL and negative values are not durations: they count in ``n`` but not in
    the mean. Values are reduced per day and user id before the name lookup.
    """
    cfg = hd.config
    events = (
        hd.events.filter((F.col("name") == REPLY_TIME) & ~F.col("user_id").eqNullSafe(cfg.system_user_id))
        .select("id", "conversation_id", "user_id", "value", "created_at")
        .distinct()
    )
    valid = F.when(F.col("value") >= 0, F.col("value"))
    per_id = (
        keep_in_scope(events, hd)
        .groupBy(bucket_day(F.col("created_at"), cfg.bucket_tz).alias("day"), "user_id")
        .agg(*mean_parts(valid, "_v"), F.count(F.lit(1)).alias("_rows"))
    )
    names = hd.lookup("users").select(F.col("id").alias("user_id"), F.col("name").alias("_agent"))
    return (
        per_id.join(names, "user_id", "left")
        .groupBy("day", F.coalesce(F.col("_agent"), F.lit(cfg.unknown_agent_name)).alias("agent"))
        .agg(F.round(merged_mean("_v"), 0).cast("double").alias("avg_seconds"), F.sum("_rows").cast("bigint").alias("n"))
    )


DAILY_REPLY_TIME_SQL = f"""
WITH d AS (SELECT DISTINCT id, conversation_id, user_id, value, created_at FROM reporting_events
           WHERE name = 'reply_time' AND user_id IS DISTINCT FROM 1),
e AS (SELECT d.* FROM d
      WHERE NOT EXISTS (SELECT 1 FROM support_conversations c WHERE c.id = d.conversation_id AND NOT ({_SCOPE})))
SELECT CAST(e.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent,
       round(avg((CASE WHEN e.value >= 0 THEN e.value END)::DECIMAL(28,9))::DECIMAL(28,9), 0)::DOUBLE AS avg_seconds,
       count(*)::BIGINT AS n
FROM e LEFT JOIN users u ON u.id = e.user_id GROUP BY 1, 2
"""


def bot_handoff_rate(hd: HelpDesk) -> DataFrame:
    """In-scope conversations per UTC creation day and how many a bot handed to a human, with the share.

    A conversation counts as handed off when the desk recorded at least one
    ``conversation_bot_handoff`` event for it. Events are first reduced to
    one row per conversation id, so a conversation with many hand-offs adds
    one row to the join however many events it holds.
    """
    cfg = hd.config
    handed = (
        hd.events.filter((F.col("name") == BOT_HANDOFF) & F.col("conversation_id").isNotNull())
        .groupBy(F.col("conversation_id").alias("id"))
        .agg(F.lit(True).alias("_handed"))
    )
    conv = in_scope_conversations(hd).select("id", "created_at")
    return (
        conv.join(handed, "id", "left")
        .groupBy(bucket_day(F.col("created_at"), cfg.bucket_tz).alias("day"))
        .agg(F.count(F.lit(1)).alias("conversations"), F.count("_handed").alias("handed_off"))
        .select("day", "conversations", "handed_off", pct(F.col("handed_off"), F.col("conversations")).alias("pct"))
    )


BOT_HANDOFF_RATE_SQL = f"""
WITH h AS (SELECT DISTINCT conversation_id FROM reporting_events
           WHERE name = 'conversation_bot_handoff' AND conversation_id IS NOT NULL)
SELECT CAST(c.created_at AS DATE) AS day, count(*)::BIGINT AS conversations,
       count(h.conversation_id)::BIGINT AS handed_off,
       round((100.0 * count(h.conversation_id) / count(*))::DECIMAL(28,9), 1)::DOUBLE AS pct
FROM support_conversations c LEFT JOIN h ON h.conversation_id = c.id
WHERE {_SCOPE}
GROUP BY 1
"""


def hourly_first_response(hd: HelpDesk) -> DataFrame:
    """First human response by weekday (Sunday = 0) and hour of arrival, to staff the hours that wait longest.

    Per slot: answered in-scope conversations, their mean first-response
    seconds (0 places) and how many were answered within the TFR target
    (at most the target minutes), with that share. Arrival hours are read in
    the bucket zone. Messages are reduced to one reply per conversation before
    the join, as in the first-response detail.
    """
    cfg = hd.config
    first = first_human_reply(hd).select("conversation_id", F.col("created_at").alias("_replied_at"))
    conv = in_scope_conversations(hd).select(F.col("id").alias("conversation_id"), "created_at")
    secs = seconds_between(F.col("created_at"), F.col("_replied_at"))
    local = to_zone(F.col("created_at"), cfg.bucket_tz)
    within = secs <= F.lit(60 * cfg.thresholds.tfr_min)
    return (
        conv.join(first, "conversation_id")
        .groupBy(weekday_sunday0(F.to_date(local)).alias("dow"), F.hour(local).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("answered"),
            F.round(exact_mean(secs), 0).cast("double").alias("avg_seconds"),
            F.count_if(within).alias("within_target"),
        )
        .select(
            "dow", "hour", "answered", "avg_seconds", "within_target",
            pct(F.col("within_target"), F.col("answered")).alias("within_target_pct"),
        )
    )


HOURLY_FIRST_RESPONSE_SQL = f"""
WITH {_FIRST_CTE},
g AS (SELECT c.created_at AS opened, date_diff('microsecond', c.created_at, m.created_at) / 1e6 AS s
      FROM support_conversations c JOIN m ON m.conversation_id = c.id AND m.rn = 1
      WHERE {_SCOPE})
SELECT dayofweek(opened)::INT AS dow, hour(opened)::INT AS hour, count(*)::BIGINT AS answered,
       round(avg(s::DECIMAL(28,9))::DECIMAL(28,9), 0)::DOUBLE AS avg_seconds,
       count(*) FILTER (WHERE s <= 1800)::BIGINT AS within_target,
       round((100.0 * count(*) FILTER (WHERE s <= 1800) / count(*))::DECIMAL(28,9), 1)::DOUBLE AS within_target_pct
FROM g GROUP BY 1, 2
"""


def bot_containment(hd: HelpDesk) -> DataFrame:
    """Resolved in-scope conversations per UTC creation day that a bot answered and no human agent did.

    A human reply is an outgoing message sent as ``'User'`` by a known user
    other than the system user; a bot reply is an outgoing message with any
    other non-NULL sender type, whatever its sender id, so a bot whose id
    collides with a user's is still a bot. Replies are counted per
    conversation before the join with conversations, each map task combining
    its share of a long conversation first.
    """
    cfg = hd.config
    agents = (
        hd.lookup("users").filter(~F.col("id").eqNullSafe(cfg.system_user_id))
        .select(F.col("id").alias("sender_id")).distinct().withColumn("_agent", F.lit(True))
    )
    st = F.col("sender_type")
    per_conv = (
        hd.messages.filter(F.col("message_type") == 1)
        .select("conversation_id", "sender_id", "sender_type")
        .join(agents, "sender_id", "left")
        .groupBy(F.col("conversation_id").alias("id"))
        .agg(
            F.count_if((st == "User") & F.col("_agent").isNotNull()).alias("_human"),
            F.count_if(st.isNotNull() & (st != "User")).alias("_bot"),
        )
    )
    resolved = in_scope_conversations(hd).filter(F.col("status") == 1).select("id", "created_at")
    bot = F.coalesce(F.col("_bot"), F.lit(0)) > 0
    contained = bot & (F.coalesce(F.col("_human"), F.lit(0)) == 0)
    return (
        resolved.join(per_conv, "id", "left")
        .groupBy(bucket_day(F.col("created_at"), cfg.bucket_tz).alias("day"))
        .agg(F.count(F.lit(1)).alias("resolved"), F.count_if(bot).alias("bot_replied"), F.count_if(contained).alias("contained"))
        .select("day", "resolved", "bot_replied", "contained", pct(F.col("contained"), F.col("resolved")).alias("contained_pct"))
    )


BOT_CONTAINMENT_SQL = f"""
WITH r AS (SELECT m.conversation_id,
                  count(*) FILTER (WHERE m.sender_type = 'User' AND u.id IS NOT NULL) AS human,
                  count(*) FILTER (WHERE m.sender_type IS NOT NULL AND m.sender_type <> 'User') AS bot
           FROM messages m LEFT JOIN (SELECT DISTINCT id FROM users WHERE id IS DISTINCT FROM 1) u ON u.id = m.sender_id
           WHERE m.message_type = 1 GROUP BY 1),
k AS (SELECT CAST(c.created_at AS DATE) AS day, coalesce(r.bot, 0) > 0 AS bot,
             coalesce(r.bot, 0) > 0 AND coalesce(r.human, 0) = 0 AS contained
      FROM support_conversations c LEFT JOIN r ON r.conversation_id = c.id
      WHERE {_SCOPE} AND c.status = 1)
SELECT day, count(*)::BIGINT AS resolved, count(*) FILTER (WHERE bot)::BIGINT AS bot_replied,
       count(*) FILTER (WHERE contained)::BIGINT AS contained,
       round((100.0 * count(*) FILTER (WHERE contained) / count(*))::DECIMAL(28,9), 1)::DOUBLE AS contained_pct
FROM k GROUP BY 1
"""


# Resolution-time buckets: label and exclusive upper bound in seconds, in order.
RESOLUTION_BUCKETS = (
    ("under_1h", 3_600),
    ("1h_to_4h", 14_400),
    ("4h_to_24h", 86_400),
    ("1d_to_3d", 259_200),
)
OVER_LAST_BUCKET = "over_3d"
INVALID_BUCKET = "invalid"


def resolution_time_buckets(hd: HelpDesk) -> DataFrame:
    """Resolution events per UTC event month and duration bucket, with each bucket's share of the month.

    The events are those of the daily resolution-time table (in scope, not
    credited to the system user, every row counted), so the buckets show the
    spread behind its means. NULL and negative values fall in ``invalid``.
    """
    cfg = hd.config
    value = F.col("value")
    bucket = F.when(value.isNull() | (value < 0), F.lit(INVALID_BUCKET))
    for label, upper in RESOLUTION_BUCKETS:
        bucket = bucket.when(value < upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(OVER_LAST_BUCKET))
    events = hd.events.filter(
        (F.col("name") == RESOLVED) & ~F.col("user_id").eqNullSafe(cfg.system_user_id)
    ).select("conversation_id", "value", "created_at")
    counts = (
        keep_in_scope(events, hd)
        .groupBy(F.trunc(bucket_day(F.col("created_at"), cfg.bucket_tz), "month").alias("month"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    month_total = F.sum("n").over(Window.partitionBy("month"))
    return counts.select("month", "bucket", "n", pct(F.col("n"), month_total).alias("pct"))


RESOLUTION_TIME_BUCKETS_SQL = f"""
WITH {_RESOLUTION_CTE},
b AS (SELECT CAST(date_trunc('month', CAST(e.created_at AS DATE)) AS DATE) AS month,
             CASE WHEN e.value IS NULL OR e.value < 0 THEN 'invalid'
                  WHEN e.value < 3600 THEN 'under_1h'
                  WHEN e.value < 14400 THEN '1h_to_4h'
                  WHEN e.value < 86400 THEN '4h_to_24h'
                  WHEN e.value < 259200 THEN '1d_to_3d'
                  ELSE 'over_3d' END AS bucket
      FROM e),
g AS (SELECT month, bucket, count(*) AS n FROM b GROUP BY 1, 2)
SELECT month, bucket, n::BIGINT AS n,
       round((100.0 * n / sum(n) OVER (PARTITION BY month))::DECIMAL(28,9), 1)::DOUBLE AS pct
FROM g
"""


def resolution_breach_events(hd: HelpDesk) -> DataFrame:
    """In-scope resolution events whose recorded time exceeds the TMR target, for follow-up by agent and day.

    The events follow the daily resolution-time table (not the system user's,
    an unknown agent shown with the placeholder), but rows repeated verbatim
    in the export are listed once. ``excess_hours`` is the time beyond the
    target.
    """
    cfg = hd.config
    target_s = 3600 * cfg.thresholds.tmr_h
    events = (
        hd.events.filter(
            (F.col("name") == RESOLVED)
            & ~F.col("user_id").eqNullSafe(cfg.system_user_id)
            & (F.col("value") > F.lit(float(target_s)))
        )
        .select("id", "conversation_id", "user_id", "value", "created_at")
        .distinct()
    )
    names = hd.lookup("users").select(F.col("id").alias("user_id"), F.col("name").alias("_agent"))
    hours = F.col("value") / F.lit(3600.0)
    return (
        keep_in_scope(events, hd)
        .join(names, "user_id", "left")
        .select(
            F.col("id").alias("event_id"),
            "conversation_id",
            bucket_day(F.col("created_at"), cfg.bucket_tz).alias("day"),
            F.coalesce(F.col("_agent"), F.lit(cfg.unknown_agent_name)).alias("agent"),
            hours.alias("resolution_hours"),
            (hours - F.lit(float(cfg.thresholds.tmr_h))).alias("excess_hours"),
        )
    )


RESOLUTION_BREACH_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT id, conversation_id, user_id, value, created_at FROM reporting_events
           WHERE name = 'conversation_resolved' AND user_id IS DISTINCT FROM 1 AND value > 86400),
e AS (SELECT d.* FROM d
      WHERE NOT EXISTS (SELECT 1 FROM support_conversations c WHERE c.id = d.conversation_id AND NOT ({_SCOPE})))
SELECT e.id AS event_id, e.conversation_id, CAST(e.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent,
       (e.value / 3600.0)::DOUBLE AS resolution_hours, (e.value / 3600.0 - 24.0)::DOUBLE AS excess_hours
FROM e LEFT JOIN users u ON u.id = e.user_id
"""
