"""Reports over the log of status changes: workload per day, where resolution time goes, overdue snoozes.

Each change sets its conversation's status and assignee until the conversation's
next change. Changes of one conversation are ordered by time, then by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydesk.functions.expressions import bucket_day, micros_between
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.sources.tables import HelpDesk

_HOUR = 3_600_000_000


def _by_time() -> WindowSpec:
    return Window.partitionBy("conversation_id").orderBy("changed_at", "id")


def _states(hd: HelpDesk, changes: DataFrame) -> DataFrame:
    """Changes of known in-scope conversations, each with the time of the next one as ``until``."""
    known = in_scope_conversations(hd).select(F.col("id").alias("conversation_id"))
    return changes.join(known, "conversation_id", "left_semi").withColumn("until", F.lead("changed_at").over(_by_time()))


def _with_agent(df: DataFrame, hd: HelpDesk) -> DataFrame:
    names = hd.lookup("users").select(F.col("id").alias("assignee_id"), F.col("name").alias("_name"))
    return df.join(names, "assignee_id", "left").withColumn("agent", F.coalesce("_name", F.lit(hd.config.unassigned_name))).drop("_name")


def agent_workload_history(hd: HelpDesk, changes: DataFrame) -> DataFrame:
    """Unresolved conversations that each agent held at the end of every day, and how many of them were open.

    A conversation enters an agent's count on the day of one change and leaves it on
    the day of the next. These steps are summed per agent and day and then added up
    over time, so a conversation that stays unresolved for years costs two rows, not one a day.
    """
    zone = hd.config.bucket_tz
    last = changes.agg(F.max(bucket_day(F.col("changed_at"), zone))).scalar()
    held = (
        _states(hd, changes)
        .filter(~F.col("status").eqNullSafe(1) & ~F.col("assignee_id").eqNullSafe(hd.config.system_user_id))
        .select("assignee_id", F.col("status").eqNullSafe(0).cast("bigint").alias("open"),
                bucket_day(F.col("changed_at"), zone).alias("from"), bucket_day(F.col("until"), zone).alias("to"))
        .filter("to IS NULL OR from < to")
    )
    steps = held.select("assignee_id", F.explode(F.array(
        F.struct(F.col("from").alias("day"), F.lit(1).cast("bigint").alias("n"), F.col("open")),
        F.struct(F.col("to").alias("day"), F.lit(-1).cast("bigint").alias("n"), (-F.col("open")).alias("open")),
    )).alias("step")).select("assignee_id", "step.*").filter("day IS NOT NULL")
    by_id = steps.groupBy("assignee_id", "day").agg(F.sum("n").alias("n"), F.sum("open").alias("open"))
    by_name = _with_agent(by_id, hd).groupBy("agent", "day").agg(F.sum("n").alias("n"), F.sum("open").alias("open"))
    in_order = Window.partitionBy("agent").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        by_name.select("agent", "day", F.sum("n").over(so_far).alias("unresolved"), F.sum("open").over(so_far).alias("open"),
                       F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), last).alias("_until"))
        .filter("unresolved > 0")
        .select(F.explode(F.sequence("day", "_until")).alias("day"), "agent", "unresolved", "open")
    )


def resolution_time_breakdown(hd: HelpDesk, changes: DataFrame) -> DataFrame:
    """Mean hours from first change to first resolution per resolving agent: unassigned, open and parked.

    Reopenings are left out. Conversations that the system user resolved don't count.
    """
    resolved = F.col("status") == 1
    earlier = F.coalesce(F.max(resolved).over(_by_time().rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    spent = micros_between(F.col("changed_at"), F.col("until"))
    unassigned = F.col("assignee_id").isNull()

    def total(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(~resolved & condition, spent)), F.lit(0)).alias(name)

    per_conversation = (
        _states(hd, changes).withColumn("_earlier", earlier).filter(~F.col("_earlier"))
        .groupBy("conversation_id").agg(
            F.max(F.when(resolved, F.struct("assignee_id"))).alias("_resolver"),
            total(unassigned, "unassigned"),
            total(~unassigned & (F.col("status") == 0), "open"),
            total(~unassigned & (F.col("status") != 0), "parked"))
        .filter("_resolver IS NOT NULL")
        .select(F.col("_resolver.assignee_id").alias("assignee_id"), "unassigned", "open", "parked")
        .filter(~F.col("assignee_id").eqNullSafe(hd.config.system_user_id))
    )

    def hours(micros: Column) -> Column:
        return F.sum(micros) / F.count(F.lit(1)) / F.lit(_HOUR)

    return _with_agent(per_conversation, hd).groupBy("agent").agg(
        F.count(F.lit(1)).alias("conversations"),
        hours(F.col("unassigned")).alias("unassigned_hours"),
        hours(F.col("open")).alias("open_hours"),
        hours(F.col("parked")).alias("parked_hours"),
        hours(F.col("unassigned") + F.col("open") + F.col("parked")).alias("total_hours"),
    )


def overdue_snoozes(hd: HelpDesk, changes: DataFrame, max_hours: float = 48) -> DataFrame:
    """Snoozes of more than ``max_hours`` until the next change; one that still lasts runs to the log's end."""
    end = F.coalesce("until", changes.agg(F.max("changed_at")).scalar())
    late = _states(hd, changes).filter("status = 3").withColumn("hours", micros_between(F.col("changed_at"), end) / F.lit(_HOUR))
    return _with_agent(late.filter(F.col("hours") > max_hours), hd).select(
        F.col("id").alias("change_id"), "conversation_id", "agent", F.col("changed_at").alias("snoozed_at"),
        F.col("until").alias("ended_at"), "hours")


# The same reports as SQL statements, for DuckDB.
_STATES_CTE = """scoped AS (SELECT id FROM support_conversations
  WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso')),
st AS (SELECT s.*, lead(changed_at) OVER (PARTITION BY conversation_id ORDER BY changed_at, s.id) AS until
       FROM conversation_status_changes s WHERE conversation_id IN (SELECT id FROM scoped))"""

AGENT_WORKLOAD_HISTORY_SQL = f"""
WITH {_STATES_CTE},
days AS (SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
         FROM conversation_status_changes)
SELECT d.day, coalesce(u.name, 'Nao atribuido') AS agent, count(*)::BIGINT AS unresolved,
       count(*) FILTER (WHERE st.status = 0)::BIGINT AS open
FROM days d JOIN st ON st.changed_at < d.day + INTERVAL 1 DAY AND (st.until IS NULL OR st.until >= d.day + INTERVAL 1 DAY)
LEFT JOIN users u ON u.id = st.assignee_id
WHERE st.status <> 1 AND st.assignee_id IS DISTINCT FROM 1
GROUP BY 1, 2
"""

RESOLUTION_TIME_BREAKDOWN_SQL = f"""
WITH {_STATES_CTE},
done AS (SELECT DISTINCT ON (conversation_id) conversation_id, changed_at, id, assignee_id FROM st WHERE status = 1
         ORDER BY conversation_id, changed_at, id),
spans AS (SELECT d.conversation_id, d.assignee_id AS resolver, st.assignee_id, st.status,
                 CASE WHEN st.id = d.id THEN 0 ELSE epoch_us(st.until) - epoch_us(st.changed_at) END / 3600e6 AS h
          FROM done d JOIN st ON st.conversation_id = d.conversation_id AND (st.changed_at, st.id) <= (d.changed_at, d.id))
SELECT coalesce(u.name, 'Nao atribuido') AS agent, count(DISTINCT conversation_id)::BIGINT AS conversations,
       coalesce(sum(h) FILTER (WHERE assignee_id IS NULL), 0) / count(DISTINCT conversation_id) AS unassigned_hours,
       coalesce(sum(h) FILTER (WHERE assignee_id IS NOT NULL AND status = 0), 0) / count(DISTINCT conversation_id) AS open_hours,
       coalesce(sum(h) FILTER (WHERE assignee_id IS NOT NULL AND status <> 0), 0) / count(DISTINCT conversation_id) AS parked_hours,
       sum(h) / count(DISTINCT conversation_id) AS total_hours
FROM spans LEFT JOIN users u ON u.id = resolver
WHERE resolver IS DISTINCT FROM 1
GROUP BY 1
"""

OVERDUE_SNOOZES_SQL = f"""
WITH {_STATES_CTE},
s AS (SELECT *, (epoch_us(coalesce(until, (SELECT max(changed_at) FROM conversation_status_changes))) - epoch_us(changed_at)) / 3600e6 AS hours
      FROM st WHERE status = 3)
SELECT s.id AS change_id, conversation_id, coalesce(u.name, 'Nao atribuido') AS agent, changed_at AS snoozed_at, until AS ended_at, hours
FROM s LEFT JOIN users u ON u.id = s.assignee_id WHERE hours > 48
"""
