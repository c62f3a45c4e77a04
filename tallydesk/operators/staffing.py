"""Reports for planning shifts and workloads: who should take what waits, and how many agents meet each hour's arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.expressions import to_zone, weekday_sunday0
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.operators.service_times import _SCOPE
from tallydesk.sources.tables import HelpDesk

#: Shares of the waiting conversations that are numbered on their own.
SHARES = 1024


def assignment_plan(hd: HelpDesk, active_days: int = 7) -> DataFrame:
    """An agent for every unresolved in-scope conversation without one, keeping workloads even.

    Agents are eligible who sent a message in the last ``active_days`` days of the table. The least loaded
    are filled up first, so nobody who gets a conversation ends more than one above anybody else. The
    plan depends on ids alone, not on the order of rows; without eligible agents it is empty.
    """
    open_ = in_scope_conversations(hd).filter(~F.col("status").eqNullSafe(1))
    since = hd.messages.agg(F.max("created_at")).scalar() - F.expr(f"INTERVAL '{active_days}' DAY")
    active = hd.messages.filter((F.col("message_type") == 1) & (F.col("sender_type") == "User") & (F.col("created_at") >= since)).select(
        F.col("sender_id").alias("agent_id")).distinct()
    agents = hd.lookup("users").filter(F.col("id") != hd.config.system_user_id).select(F.col("id").alias("agent_id")).join(active, "agent_id", "left_semi")
    loads = agents.join(open_.groupBy(F.col("assignee_id").alias("agent_id")).agg(F.count(F.lit(1)).alias("_load")), "agent_id", "left").select(
        "agent_id", F.coalesce("_load", F.lit(0)).alias("load_before"))

    # The first k agents by load can be levelled if filling them up to the k-th takes no more than there is.
    waiting = open_.filter(F.col("assignee_id").isNull()).select("id")
    todo = waiting.agg(F.count(F.lit(1))).scalar()
    upward = Window.orderBy("load_before", "agent_id")
    ranked = loads.select("agent_id", "load_before", F.row_number().over(upward).alias("k"), F.sum("load_before").over(upward).alias("sum"))
    level = ranked.filter(F.col("k") * F.col("load_before") - F.col("sum") <= todo).agg(F.max(F.struct("k", "sum"))).scalar()
    total = level["sum"] + todo
    filled = ranked.filter(F.col("k") <= level["k"]).withColumn(
        "load_after", F.floor(total / level["k"]) + F.when(F.col("k") <= total % level["k"], 1).otherwise(0))
    taken = F.col("load_after") - F.col("load_before")
    until = F.sum(taken).over(Window.orderBy("k"))
    places = filled.withColumn("_until", until).filter(taken > 0).select(
        "agent_id", "load_before", "load_after", F.explode(F.sequence(F.col("_until") - taken + 1, F.col("_until"))).alias("_nth"))

    shared = waiting.withColumn("_share", F.pmod(F.xxhash64("id"), F.lit(SHARES)))
    before = F.sum("_n").over(Window.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1))
    earlier = shared.groupBy("_share").agg(F.count(F.lit(1)).alias("_n")).select("_share", F.coalesce(before, F.lit(0)).alias("_before"))
    nth = F.col("_before") + F.row_number().over(Window.partitionBy("_share").orderBy("id"))
    return shared.join(earlier, "_share").select(F.col("id").alias("conversation_id"), nth.alias("_nth")).join(places, "_nth").select(
        "conversation_id", "agent_id", "load_before", "load_after")


def staffing_coverage(hd: HelpDesk, zone: str | None = None) -> DataFrame:
    """In-scope arrivals, human replies and hours worked by agents for each hour of the local week.

    An agent works an hour of a date if they reply in it. Replies are added up per agent, date and hour before
    anything else, and all 168 hours are returned. ``zone`` defaults to the configured display zone.
    """
    zone = zone or hd.config.display_tz

    def hours(at: Column) -> list[Column]:
        return [weekday_sunday0(F.to_date(at)).alias("dow"), F.hour(at).alias("hour")]

    local = to_zone(F.col("created_at"), zone)
    arrivals = in_scope_conversations(hd).groupBy(*hours(local)).agg(F.count(F.lit(1)).alias("arrivals"))
    replies = hd.messages.filter((F.col("message_type") == 1) & (F.col("sender_type") == "User") & (F.col("sender_id") != hd.config.system_user_id))
    worked = replies.groupBy("sender_id", F.to_date(local).alias("_date"), F.hour(local).alias("hour")).agg(F.count(F.lit(1)).alias("_n")).groupBy(
        weekday_sunday0(F.col("_date")).alias("dow"), "hour").agg(F.sum("_n").alias("replies"), F.count(F.lit(1)).alias("agent_hours"))
    week = hd.messages.sparkSession.range(168).select((F.col("id") / 24).cast("int").alias("dow"), (F.col("id") % 24).cast("int").alias("hour"))
    counts = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("arrivals", "replies", "agent_hours")}
    return week.join(arrivals, ["dow", "hour"], "left").join(worked, ["dow", "hour"], "left").select("dow", "hour", *counts.values()).withColumn(
        "arrivals_per_agent_hour", F.try_divide(F.col("arrivals").cast("double"), F.col("agent_hours")))


STAFFING_COVERAGE_SQL = f"""
WITH a AS (SELECT timezone('America/Sao_Paulo', timezone('UTC', c.created_at)) AS t FROM support_conversations c WHERE {_SCOPE}),
m AS (SELECT timezone('America/Sao_Paulo', timezone('UTC', created_at)) AS t, sender_id FROM messages
      WHERE message_type = 1 AND sender_type = 'User' AND sender_id <> 1),
w AS (SELECT (k // 24)::INT AS dow, (k % 24)::INT AS hour FROM range(168) r(k)),
x AS (SELECT dayofweek(t)::INT AS dow, hour(t)::INT AS hour, count(*) AS arrivals FROM a GROUP BY 1, 2),
y AS (SELECT dayofweek(t)::INT AS dow, hour(t)::INT AS hour, count(*) AS replies, count(DISTINCT (sender_id, t::DATE)) AS agent_hours FROM m GROUP BY 1, 2)
SELECT dow, hour, coalesce(arrivals, 0)::BIGINT AS arrivals, coalesce(replies, 0)::BIGINT AS replies, coalesce(agent_hours, 0)::BIGINT AS agent_hours,
       coalesce(arrivals, 0)::DOUBLE / nullif(agent_hours, 0) AS arrivals_per_agent_hour
FROM w LEFT JOIN x USING (dow, hour) LEFT JOIN y USING (dow, hour)
"""
