"""Agent and team scorecards, service-level bands, breaches and highlights.

Every input is already aggregated per day and agent, so these joins run
between small tables keyed by agent name; each input is reduced per agent
before any join so no row is multiplied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import ReportConfig
from tallydesk.functions.expressions import exact_mean, pct, round_exact, round_half_up, weighted_mean
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.sources.tables import HelpDesk


def _per_agent_metrics(
    keys: list[str], volume: DataFrame, csat: DataFrame, resolution: DataFrame, first_response: DataFrame
) -> DataFrame:
    """Volume and weighted TFR, TMR and CSAT per key, for keys present in the volume table.

    The four daily tables are stacked and grouped once, one shuffle in place
    of three joins between aggregates.
    """
    parts = [
        volume.select(*keys, F.col("total").alias("_total")),
        first_response.select(*keys, F.col("avg_seconds").alias("_tfr_m"), F.col("n").alias("_tfr_n")),
        resolution.select(*keys, F.col("avg_seconds").alias("_tmr_m"), F.col("n").alias("_tmr_n")),
        csat.select(*keys, F.col("avg_rating").alias("_sat_m"), F.col("n").alias("_sat_n")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (
        stacked.groupBy(*keys)
        .agg(
            F.sum("_total").cast("bigint").alias("conversations"),
            round_exact(weighted_mean(F.col("_tfr_m"), F.col("_tfr_n")) / 60, 1).alias("tfr_minutes"),
            round_exact(weighted_mean(F.col("_tmr_m"), F.col("_tmr_n")) / 3600, 1).alias("tmr_hours"),
            round_exact(weighted_mean(F.col("_sat_m"), F.col("_sat_n")), 2).alias("csat"),
        )
        .filter(F.col("conversations").isNotNull())
    )


def _blank_unassigned(config: ReportConfig) -> list[Column]:
    unassigned = F.col("agent") == F.lit(config.unassigned_name)
    return [
        F.when(~unassigned, F.col(c)).alias(c) for c in ("tfr_minutes", "tmr_hours", "csat")
    ]


def agent_scorecard(
    volume: DataFrame,
    csat: DataFrame,
    resolution: DataFrame,
    first_response: DataFrame,
    totals: DataFrame,
    config: ReportConfig,
) -> DataFrame:
    """One row per agent name: volume, share of all in-scope conversations, TFR, TMR and CSAT."""
    everything = totals.agg(F.sum("n")).scalar()
    metrics = _per_agent_metrics(["agent"], volume, csat, resolution, first_response)
    return metrics.select(
        "agent",
        "conversations",
        pct(F.col("conversations"), everything).alias("share_pct"),
        *_blank_unassigned(config),
    ).orderBy(F.desc("conversations"), F.asc("agent"))


def agent_resolution(volume: DataFrame, resolution: DataFrame, config: ReportConfig) -> DataFrame:
    """Volume and resolution time per agent name, the part of the scorecard that needs neither messages nor survey answers."""
    stacked = volume.select("agent", F.col("total").alias("_total")).unionByName(
        resolution.select("agent", F.col("avg_seconds").alias("_mean"), F.col("n").alias("_n")), allowMissingColumns=True)
    hours = round_exact(weighted_mean(F.col("_mean"), F.col("_n")) / 3600, 1)
    return (
        stacked.groupBy("agent").agg(F.sum("_total").cast("bigint").alias("conversations"), hours.alias("tmr_hours"))
        .filter(F.col("conversations").isNotNull())
        .withColumn("tmr_hours", F.when(F.col("agent") != F.lit(config.unassigned_name), F.col("tmr_hours")))
    )


def monthly_agent_scorecard(
    volume: DataFrame,
    csat: DataFrame,
    resolution: DataFrame,
    first_response: DataFrame,
    monthly: DataFrame,
    config: ReportConfig,
) -> DataFrame:
    """The agent scorecard per calendar month; shares are of that month's in-scope conversations."""

    def by_month(df: DataFrame) -> DataFrame:
        return df.withColumn("month", F.trunc("day", "month"))

    metrics = _per_agent_metrics(
        ["month", "agent"], by_month(volume), by_month(csat), by_month(resolution), by_month(first_response)
    )
    month_n = monthly.select("month", F.col("n").alias("_month_n"))
    return metrics.join(month_n, "month", "left").select(
        "month",
        "agent",
        "conversations",
        pct(F.col("conversations"), F.col("_month_n")).alias("share_pct"),
        *_blank_unassigned(config),
    )


def agent_sla_rating(scorecard: DataFrame, config: ReportConfig) -> DataFrame:
    """Bands each agent's TMR, TFR and CSAT against the thresholds and gives a verdict.

    TMR under the warning hours is ``ok``, under the target ``warning``, under
    the critical hours ``breach``, else ``critical``; TFR under the warning
    minutes ``ok``, under the target ``warning``, else ``breach``; CSAT at or
    above the excellent mark ``excellent``, above the good mark ``good``, else
    ``low``. The verdict takes the first match: unassigned ``review``, any
    missed target ``attention``, a perfect CSAT ``exemplary``, TMR ``ok``
    ``excellent``, else ``good``.
    """
    th = config.thresholds
    tmr, tfr, csat = F.col("tmr_hours"), F.col("tfr_minutes"), F.col("csat")
    tmr_band = (
        F.when(tmr.isNull(), None)
        .when(tmr < th.tmr_warn_h, "ok")
        .when(tmr < th.tmr_h, "warning")
        .when(tmr < th.tmr_crit_h, "breach")
        .otherwise("critical")
    )
    tfr_band = (
        F.when(tfr.isNull(), None).when(tfr < th.tfr_warn_min, "ok").when(tfr < th.tfr_min, "warning").otherwise("breach")
    )
    csat_band = (
        F.when(csat.isNull(), None).when(csat >= th.csat_excellent, "excellent").when(csat > th.csat_good, "good").otherwise("low")
    )
    banded = scorecard.select("agent", "csat", tmr_band.alias("tmr_band"), tfr_band.alias("tfr_band"), csat_band.alias("csat_band"))
    missed = (
        F.col("tmr_band").isin("breach", "critical") | (F.col("tfr_band") == "breach") | (F.col("csat_band") == "low")
    )
    verdict = (
        F.when(F.col("agent") == F.lit(config.unassigned_name), "review")
        .when(F.coalesce(missed, F.lit(False)), "attention")
        .when(F.coalesce(F.col("csat") == 5.0, F.lit(False)), "exemplary")
        .when(F.coalesce(F.col("tmr_band") == "ok", F.lit(False)), "excellent")
        .otherwise("good")
    )
    return banded.select("agent", "tmr_band", "tfr_band", "csat_band", verdict.alias("verdict"))


def sla_breaches(scorecard: DataFrame, target_hours: float = 24) -> DataFrame:
    """Agents whose resolution time exceeds the target, with the excess in percent, worst first."""
    target = F.lit(float(target_hours))
    excess = round_half_up(F.lit(100) * (F.col("tmr_hours").cast("decimal(28,9)") / target.cast("decimal(28,9)") - 1), 1)
    return (
        scorecard.filter(F.col("tmr_hours") > target)
        .select("agent", "tmr_hours", target.alias("target_hours"), excess.alias("excess_pct"))
        .orderBy(F.desc("excess_pct"), F.asc("agent"))
    )


def breach_exposure(scorecard: DataFrame, totals: DataFrame, target_hours: float = 24) -> DataFrame:
    """How many agents breach the resolution target and what share of the workload they hold."""
    held = scorecard.filter(F.col("tmr_hours") > F.lit(float(target_hours))).agg(
        F.count(F.lit(1)).alias("agents"), F.coalesce(F.sum("conversations"), F.lit(0)).cast("bigint").alias("conversations")
    )
    everything = totals.agg(F.sum("n")).scalar()
    return held.select("agents", "conversations", pct(F.col("conversations"), everything).alias("pct"))


def agent_highlights(scorecard: DataFrame, config: ReportConfig) -> DataFrame:
    """Busiest agent, fastest resolver, lowest CSAT and how many agents answer within a minute."""
    named = scorecard.filter(F.col("agent") != F.lit(config.unassigned_name))
    agent = F.col("agent")
    return named.agg(
        F.min_by(agent, F.struct(-F.col("conversations"), agent)).alias("top_volume_agent"),
        F.min_by(agent, F.when(F.col("tmr_hours").isNotNull(), F.struct(F.col("tmr_hours"), agent))).alias(
            "fastest_resolver"
        ),
        F.min("csat").alias("min_csat"),
        F.count_if(F.col("tfr_minutes") < 1).alias("sub_minute_agents"),
        F.count(F.lit(1)).alias("agents"),
    )


def team_scorecard(hd: HelpDesk, first_responses: DataFrame) -> DataFrame:
    """Per team: in-scope volume, resolved share, mean first-response minutes and mean rating."""
    cfg = hd.config
    teams = hd.lookup("teams").select(F.col("id").alias("team_id"), F.col("name").alias("_team"))
    conv = (
        in_scope_conversations(hd)
        .select(F.col("id").alias("conversation_id"), "team_id", "status")
        .join(teams, "team_id", "left")
        .withColumn("team", F.coalesce(F.col("_team"), F.lit(cfg.no_team_name)))
    )
    replies = first_responses.select("conversation_id", "first_response_seconds")
    volume = (
        conv.join(replies, "conversation_id", "left")
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count_if(F.col("status") == 1).alias("_resolved"),
            exact_mean(F.col("first_response_seconds")).alias("_tfr"),
        )
    )
    sat = (
        hd.csat.select("conversation_id", "rating")
        .join(conv.select("conversation_id", "team"), "conversation_id")
        .groupBy("team")
        .agg(exact_mean(F.col("rating")).alias("_csat"))
    )
    return volume.join(sat, "team", "left").select(
        "team",
        "conversations",
        pct(F.col("_resolved"), F.col("conversations")).alias("resolved_pct"),
        round_half_up(F.col("_tfr") / 60, 1).alias("tfr_minutes"),
        F.round(F.col("_csat"), 2).cast("double").alias("csat"),
    )


def inbox_scorecard(hd: HelpDesk, first_responses: DataFrame) -> DataFrame:
    """Per inbox (channel): in-scope volume, resolved share, mean first-response minutes and mean rating.

    Conversations, replies and answers are aggregated per inbox id first; the
    inbox's name and channel type are looked up on the few result rows.
    """
    conv = in_scope_conversations(hd).select(F.col("id").alias("conversation_id"), "inbox_id", "status")
    replies = first_responses.select("conversation_id", "first_response_seconds")
    volume = (
        conv.join(replies, "conversation_id", "left")
        .groupBy("inbox_id")
        .agg(
            F.count(F.lit(1)).alias("conversations"),
            F.count_if(F.col("status") == 1).alias("_resolved"),
            exact_mean(F.col("first_response_seconds")).alias("_tfr"),
        )
    )
    sat = (
        hd.csat.select("conversation_id", "rating")
        .join(conv.select("conversation_id", F.col("inbox_id").alias("_sat_inbox")), "conversation_id")
        .groupBy("_sat_inbox")
        .agg(exact_mean(F.col("rating")).alias("_csat"))
    )
    inboxes = hd.lookup("inboxes").select(F.col("id").alias("_inbox_key"), F.col("name").alias("inbox"), "channel_type")
    return (
        volume.join(sat, volume["inbox_id"].eqNullSafe(sat["_sat_inbox"]), "left")
        .join(inboxes, F.col("inbox_id") == F.col("_inbox_key"), "left")
        .select(
            "inbox_id",
            "inbox",
            "channel_type",
            "conversations",
            pct(F.col("_resolved"), F.col("conversations")).alias("resolved_pct"),
            round_half_up(F.col("_tfr") / 60, 1).alias("tfr_minutes"),
            F.round(F.col("_csat"), 2).cast("double").alias("csat"),
        )
    )


# The same reports as SQL statements over the daily tables, for DuckDB.
_SCOPE = "NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')"
DAILY_TABLES_CTE = f"""
a AS (SELECT s.* FROM csat_survey_responses s
  WHERE NOT EXISTS (SELECT 1 FROM support_conversations c WHERE c.id = s.conversation_id AND NOT ({_SCOPE}))),
e AS (SELECT e.* FROM reporting_events e
  WHERE e.name = 'conversation_resolved' AND e.user_id IS DISTINCT FROM 1
    AND NOT EXISTS (SELECT 1 FROM support_conversations c WHERE c.id = e.conversation_id AND NOT ({_SCOPE}))),
m AS (SELECT m.conversation_id, m.created_at, m.sender_id,
             row_number() OVER (PARTITION BY m.conversation_id ORDER BY m.created_at, m.id) AS rn
      FROM messages m WHERE m.message_type = 1 AND m.sender_id IN (SELECT id FROM users WHERE id <> 1)),
f AS (SELECT c.id AS conversation_id, CAST(c.created_at AS DATE) AS day, m.sender_id AS responder_id,
             u.name AS responder, date_diff('microsecond', c.created_at, m.created_at) / 1e6 AS first_response_seconds
      FROM support_conversations c JOIN m ON m.conversation_id = c.id AND m.rn = 1
      LEFT JOIN users u ON u.id = m.sender_id WHERE {_SCOPE}),
vol AS (SELECT CAST(c.created_at AS DATE) AS day, coalesce(u.name, 'Nao atribuido') AS agent,
               count(*) AS total, count(*) FILTER (WHERE c.status = 1) AS resolved
        FROM support_conversations c LEFT JOIN users u ON u.id = c.assignee_id
        WHERE {_SCOPE} AND c.assignee_id IS DISTINCT FROM 1 GROUP BY 1, 2),
sat AS (SELECT CAST(a.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent,
               round(avg(a.rating)::DECIMAL(28,9), 2) AS m, count(*) AS n
        FROM a LEFT JOIN users u ON u.id = a.assigned_agent_id GROUP BY 1, 2),
tmr AS (SELECT CAST(e.created_at AS DATE) AS day, coalesce(u.name, 'N/A') AS agent,
               round(avg(e.value::DECIMAL(28,9))::DECIMAL(28,9), 0) AS m, count(*) AS n
        FROM e LEFT JOIN users u ON u.id = e.user_id GROUP BY 1, 2),
tfr AS (SELECT day, coalesce(responder, 'N/A') AS agent,
               round(avg(first_response_seconds::DECIMAL(28,9))::DECIMAL(28,9), 0) AS m, count(*) AS n
        FROM f GROUP BY day, responder),
tot AS (SELECT count(*) AS t FROM support_conversations c WHERE {_SCOPE})"""


def _wsql(table: str, divisor: int, places: int, keys: str = "agent") -> str:
    return f"""SELECT {keys}, round((sum(m * n) FILTER (WHERE m IS NOT NULL)
                   / sum(n) FILTER (WHERE m IS NOT NULL) / {divisor})::DECIMAL(28,9), {places})::DOUBLE AS x
    FROM {table} GROUP BY {keys}"""


SCORECARD_CTE = f"""{DAILY_TABLES_CTE},
v AS (SELECT agent, sum(total) AS conversations FROM vol GROUP BY 1),
w_tfr AS ({_wsql('tfr', 60, 1)}), w_tmr AS ({_wsql('tmr', 3600, 1)}), w_sat AS ({_wsql('sat', 1, 2)}),
card AS (
  SELECT v.agent, v.conversations::BIGINT AS conversations,
         round((100.0 * v.conversations / tot.t)::DECIMAL(28,9), 1)::DOUBLE AS share_pct,
         CASE WHEN v.agent <> 'Nao atribuido' THEN w_tfr.x END AS tfr_minutes,
         CASE WHEN v.agent <> 'Nao atribuido' THEN w_tmr.x END AS tmr_hours,
         CASE WHEN v.agent <> 'Nao atribuido' THEN w_sat.x END AS csat
  FROM v CROSS JOIN tot LEFT JOIN w_tfr USING (agent) LEFT JOIN w_tmr USING (agent) LEFT JOIN w_sat USING (agent))"""

AGENT_SCORECARD_SQL = f"""
WITH {SCORECARD_CTE}
SELECT * FROM card ORDER BY conversations DESC, agent
"""

SLA_BREACHES_SQL = f"""
WITH {SCORECARD_CTE}
SELECT agent, tmr_hours, 24.0::DOUBLE AS target_hours,
       round((100 * (tmr_hours::DECIMAL(28,9) / 24 - 1))::DECIMAL(28,9), 1)::DOUBLE AS excess_pct
FROM card WHERE tmr_hours > 24 ORDER BY excess_pct DESC, agent
"""

BREACH_EXPOSURE_SQL = f"""
WITH {SCORECARD_CTE}
SELECT count(*)::BIGINT AS agents, coalesce(sum(conversations), 0)::BIGINT AS conversations,
       CASE WHEN max(tot.t) = 0 THEN NULL
            ELSE round((100.0 * coalesce(sum(conversations), 0) / max(tot.t))::DECIMAL(28,9), 1)::DOUBLE END AS pct
FROM tot LEFT JOIN card ON card.tmr_hours > 24
"""

AGENT_SLA_RATING_SQL = f"""
WITH {SCORECARD_CTE},
b AS (SELECT agent, csat,
        CASE WHEN tmr_hours IS NULL THEN NULL WHEN tmr_hours < 18 THEN 'ok' WHEN tmr_hours < 24 THEN 'warning'
             WHEN tmr_hours < 36 THEN 'breach' ELSE 'critical' END AS tmr_band,
        CASE WHEN tfr_minutes IS NULL THEN NULL WHEN tfr_minutes < 15 THEN 'ok' WHEN tfr_minutes < 30 THEN 'warning'
             ELSE 'breach' END AS tfr_band,
        CASE WHEN csat IS NULL THEN NULL WHEN csat >= 4.8 THEN 'excellent' WHEN csat > 4.5 THEN 'good'
             ELSE 'low' END AS csat_band
      FROM card)
SELECT agent, tmr_band, tfr_band, csat_band,
       CASE WHEN agent = 'Nao atribuido' THEN 'review'
            WHEN tmr_band IN ('breach', 'critical') OR tfr_band = 'breach' OR csat_band = 'low' THEN 'attention'
            WHEN csat = 5.0 THEN 'exemplary' WHEN tmr_band = 'ok' THEN 'excellent' ELSE 'good' END AS verdict
FROM b
"""

AGENT_HIGHLIGHTS_SQL = f"""
WITH {SCORECARD_CTE},
n AS (SELECT * FROM card WHERE agent <> 'Nao atribuido')
SELECT (SELECT agent FROM n ORDER BY conversations DESC, agent LIMIT 1) AS top_volume_agent,
       (SELECT agent FROM n WHERE tmr_hours IS NOT NULL ORDER BY tmr_hours, agent LIMIT 1) AS fastest_resolver,
       (SELECT min(csat) FROM n) AS min_csat,
       (SELECT count(*) FILTER (WHERE tfr_minutes < 1) FROM n)::BIGINT AS sub_minute_agents,
       (SELECT count(*) FROM n)::BIGINT AS agents
"""

MONTHLY_AGENT_SCORECARD_SQL = f"""
WITH {DAILY_TABLES_CTE},
mv AS (SELECT date_trunc('month', CAST(created_at AS DATE))::DATE AS month, count(*) AS mn
       FROM support_conversations c WHERE {_SCOPE} GROUP BY 1),
v AS (SELECT date_trunc('month', day)::DATE AS month, agent, sum(total) AS conversations FROM vol GROUP BY 1, 2),
tfr2 AS (SELECT date_trunc('month', day)::DATE AS month, * EXCLUDE (day) FROM tfr),
tmr2 AS (SELECT date_trunc('month', day)::DATE AS month, * EXCLUDE (day) FROM tmr),
sat2 AS (SELECT date_trunc('month', day)::DATE AS month, * EXCLUDE (day) FROM sat),
w_tfr AS ({_wsql('tfr2', 60, 1, 'month, agent')}), w_tmr AS ({_wsql('tmr2', 3600, 1, 'month, agent')}),
w_sat AS ({_wsql('sat2', 1, 2, 'month, agent')})
SELECT v.month, v.agent, v.conversations::BIGINT AS conversations,
       round((100.0 * v.conversations / mv.mn)::DECIMAL(28,9), 1)::DOUBLE AS share_pct,
       CASE WHEN v.agent <> 'Nao atribuido' THEN w_tfr.x END AS tfr_minutes,
       CASE WHEN v.agent <> 'Nao atribuido' THEN w_tmr.x END AS tmr_hours,
       CASE WHEN v.agent <> 'Nao atribuido' THEN w_sat.x END AS csat
FROM v LEFT JOIN mv USING (month) LEFT JOIN w_tfr USING (month, agent) LEFT JOIN w_tmr USING (month, agent)
LEFT JOIN w_sat USING (month, agent)
"""

TEAM_SCORECARD_SQL = f"""
WITH {DAILY_TABLES_CTE},
ct AS (SELECT c.id, c.status, coalesce(t.name, 'Sem equipe') AS team
       FROM support_conversations c LEFT JOIN teams t ON t.id = c.team_id WHERE {_SCOPE}),
v AS (SELECT ct.team, count(*) AS conversations, count(*) FILTER (WHERE ct.status = 1) AS resolved,
             avg(f.first_response_seconds::DECIMAL(28,9)) AS tfr
      FROM ct LEFT JOIN f ON f.conversation_id = ct.id GROUP BY 1),
s AS (SELECT ct.team, avg(s.rating) AS csat FROM csat_survey_responses s JOIN ct ON ct.id = s.conversation_id GROUP BY 1)
SELECT v.team, v.conversations::BIGINT AS conversations,
       round((100.0 * v.resolved / v.conversations)::DECIMAL(28,9), 1)::DOUBLE AS resolved_pct,
       round((v.tfr / 60)::DECIMAL(28,9), 1)::DOUBLE AS tfr_minutes,
       round(s.csat::DECIMAL(28,9), 2)::DOUBLE AS csat
FROM v LEFT JOIN s USING (team)
"""


INBOX_SCORECARD_SQL = f"""
WITH {DAILY_TABLES_CTE},
ci AS (SELECT c.id, c.status, c.inbox_id FROM support_conversations c WHERE {_SCOPE}),
v AS (SELECT ci.inbox_id, count(*) AS conversations, count(*) FILTER (WHERE ci.status = 1) AS resolved,
             avg(f.first_response_seconds::DECIMAL(28,9)) AS tfr
      FROM ci LEFT JOIN f ON f.conversation_id = ci.id GROUP BY 1),
s AS (SELECT ci.inbox_id, avg(s.rating) AS csat FROM csat_survey_responses s JOIN ci ON ci.id = s.conversation_id GROUP BY 1)
SELECT v.inbox_id, i.name AS inbox, i.channel_type, v.conversations::BIGINT AS conversations,
       round((100.0 * v.resolved / v.conversations)::DECIMAL(28,9), 1)::DOUBLE AS resolved_pct,
       round((v.tfr / 60)::DECIMAL(28,9), 1)::DOUBLE AS tfr_minutes,
       round(s.csat::DECIMAL(28,9), 2)::DOUBLE AS csat
FROM v LEFT JOIN s ON s.inbox_id IS NOT DISTINCT FROM v.inbox_id LEFT JOIN inboxes i ON i.id = v.inbox_id
"""
