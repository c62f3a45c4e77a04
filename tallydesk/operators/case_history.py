"""Reports that follow conversations through time: one log of all happenings, transfers between agents, and returning customers.

A single conversation or customer may hold a large share of all rows. Their rows are therefore
worked on in slices of time first, and only what remains, or a count of it, is put in order as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.expressions import EXACT, decode_message_type, decode_status, seconds_between
from tallydesk.operators.labels import distinct_label_set
from tallydesk.operators.scope import in_scope_conversations, keep_in_scope
from tallydesk.operators.service_times import _SCOPE, RESOLVED
from tallydesk.sources.tables import HelpDesk


def conversation_timeline(hd: HelpDesk, changes: DataFrame) -> DataFrame:
    """Every row of the five fact tables as a happening, numbered within its conversation by time.

    Ties follow the order of the tables below, then the rows' ids. Repeated event rows
    happen once, rows without a conversation are left out, and conversations need not be known.
    A number is the count of happenings on earlier days plus the place within the day.
    """
    def happening(rows: DataFrame, order: int, source: str, kind: Column, user: Column | None = None,
                  at: str = "created_at", conversation: str = "conversation_id") -> DataFrame:
        return rows.filter(F.col(conversation).isNotNull()).select(
            F.col(conversation).alias("conversation_id"), F.col(at).alias("happened_at"), F.lit(source).alias("source"),
            F.col("id").alias("source_id"), kind.alias("kind"),
            (F.lit(None) if user is None else user).cast("bigint").alias("user_id"), F.lit(order).alias("_order"))

    log = reduce(DataFrame.unionByName, [
        happening(hd.conversations, 0, "support_conversations", F.lit("opened"), conversation="id"),
        happening(changes, 1, "conversation_status_changes", decode_status(F.col("status")), F.col("assignee_id"), at="changed_at"),
        happening(hd.messages, 2, "messages", decode_message_type(F.col("message_type")),
                  F.when(F.col("sender_type") == "User", F.col("sender_id"))),
        happening(hd.events.dropDuplicates(["id"]), 3, "reporting_events", F.col("name"), F.col("user_id")),
        happening(hd.csat, 4, "csat_survey_responses", F.lit("survey_answer"), F.col("assigned_agent_id")),
    ]).withColumn("_day", F.to_date("happened_at"))
    earlier = F.sum("_n").over(Window.partitionBy("conversation_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    days = log.groupBy("conversation_id", "_day").agg(F.count(F.lit(1)).alias("_n")).select(
        "conversation_id", "_day", F.coalesce(earlier, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("conversation_id", "_day").orderBy("happened_at", "_order", "source_id"))
    return log.join(days, ["conversation_id", "_day"]).select(
        "conversation_id", (F.col("_before") + place).alias("position"), "happened_at", "source", "source_id", "kind", "user_id")


CONVERSATION_TIMELINE_SQL = """
WITH h AS (
  SELECT id AS conversation_id, created_at AS happened_at, 0 AS o, 'support_conversations' AS source, id AS source_id,
         'opened' AS kind, NULL::BIGINT AS user_id FROM support_conversations
  UNION ALL SELECT conversation_id, changed_at, 1, 'conversation_status_changes', id,
         CASE status WHEN 0 THEN 'open' WHEN 1 THEN 'resolved' WHEN 2 THEN 'pending' WHEN 3 THEN 'snoozed'
              ELSE coalesce(status::VARCHAR, 'None') END, assignee_id FROM conversation_status_changes
  UNION ALL SELECT conversation_id, created_at, 2, 'messages', id,
         CASE message_type WHEN 0 THEN 'incoming' WHEN 1 THEN 'outgoing' WHEN 2 THEN 'activity' WHEN 3 THEN 'template'
              ELSE coalesce(message_type::VARCHAR, 'None') END, CASE WHEN sender_type = 'User' THEN sender_id END FROM messages
  UNION ALL SELECT conversation_id, created_at, 3, 'reporting_events', id, name, user_id
       FROM (SELECT DISTINCT ON (id) * FROM reporting_events)
  UNION ALL SELECT conversation_id, created_at, 4, 'csat_survey_responses', id, 'survey_answer', assigned_agent_id FROM csat_survey_responses)
SELECT conversation_id, row_number() OVER (PARTITION BY conversation_id ORDER BY happened_at, o, source_id) AS position,
       happened_at, source, source_id, kind, user_id
FROM h WHERE conversation_id IS NOT NULL
"""


def agent_transfers(hd: HelpDesk, changes: DataFrame) -> DataFrame:
    """How often in-scope conversations passed between two agents, and how long the first had held them.

    Changes without an agent, or by the system user, are skipped, so time spent unassigned counts for the agent
    before. A day's repeats of the same agent are dropped before a conversation's changes are put in order as a whole.
    """
    cfg = hd.config
    known = in_scope_conversations(hd).select(F.col("id").alias("conversation_id"))
    held = changes.filter(F.col("assignee_id") != cfg.system_user_id).select("conversation_id", "id", "changed_at", "assignee_id")

    def turns(rows: DataFrame, *within: Column | str) -> DataFrame:
        before = F.lag("assignee_id").over(Window.partitionBy("conversation_id", *within).orderBy("changed_at", "id"))
        return rows.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col("assignee_id"))).drop("_before")

    by_time = Window.partitionBy("conversation_id").orderBy("changed_at", "id")
    runs = turns(turns(held.join(known, "conversation_id", "left_semi"), F.to_date("changed_at")))
    transfers = runs.select(
        "conversation_id", F.lag("assignee_id").over(by_time).alias("from_id"), F.col("assignee_id").alias("to_id"),
        seconds_between(F.lag("changed_at").over(by_time), F.col("changed_at")).alias("_held")).filter("from_id IS NOT NULL")
    pairs = transfers.groupBy("from_id", "to_id", "conversation_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("_held").alias("_held")).groupBy(
        "from_id", "to_id").agg(F.sum("_n").alias("transfers"), F.count(F.lit(1)).alias("conversations"), F.sum("_held").alias("_held"))
    for side in ("from", "to"):
        names = hd.lookup("users").select(F.col("id").alias(f"{side}_id"), F.col("name").alias(f"_{side}"))
        pairs = pairs.join(names, f"{side}_id", "left").withColumn(f"{side}_agent", F.coalesce(f"_{side}", F.lit(cfg.unassigned_name)))
    hours = F.col("_held").cast("double") / F.col("transfers") / 3600
    return pairs.select("from_id", "to_id", "from_agent", "to_agent", "transfers", "conversations", hours.alias("avg_held_hours"))


AGENT_TRANSFERS_SQL = f"""
WITH s AS (SELECT s.*, lag(s.assignee_id) OVER w AS before
           FROM conversation_status_changes s JOIN support_conversations c ON c.id = s.conversation_id
           WHERE {_SCOPE} AND s.assignee_id <> 1 WINDOW w AS (PARTITION BY s.conversation_id ORDER BY s.changed_at, s.id)),
r AS (SELECT *, lag(assignee_id) OVER w AS from_id, lag(changed_at) OVER w AS since
      FROM s WHERE before IS DISTINCT FROM assignee_id WINDOW w AS (PARTITION BY conversation_id ORDER BY changed_at, id))
SELECT r.from_id, r.assignee_id AS to_id, coalesce(a.name, 'Nao atribuido') AS from_agent, coalesce(b.name, 'Nao atribuido') AS to_agent,
       count(*)::BIGINT AS transfers, count(DISTINCT r.conversation_id)::BIGINT AS conversations,
       avg(epoch_us(r.changed_at) - epoch_us(r.since)) / 3.6e9 AS avg_held_hours
FROM r LEFT JOIN users a ON a.id = r.from_id LEFT JOIN users b ON b.id = r.assignee_id
WHERE r.from_id IS NOT NULL GROUP BY ALL
"""


def returns_after_resolution(hd: HelpDesk, persons: DataFrame, days: int = 7) -> DataFrame:
    """In-scope conversations opened within ``days`` of the resolution of another one of the same customer.

    ``persons`` maps ``contact_id`` to ``person_id``, so a customer's contact records count as one. Each return
    names the latest such resolution, ties to the highest event id, the hours since then, and whether the
    two conversations share a label. A customer's rows are worked on in slices of ``days``; as
    a slice also gets the resolutions of the one before, it holds all that its conversations look back to.
    """
    labelled = in_scope_conversations(hd).join(persons.select("contact_id", "person_id"), "contact_id").select(
        "id", "person_id", "created_at", distinct_label_set(F.col("cached_label_list")).alias("labels"))
    resolved = hd.events.filter(F.col("name") == RESOLVED).select(
        F.col("id").alias("event_id"), F.col("conversation_id").alias("id"), F.col("created_at").alias("resolved_at")).dropDuplicates(["event_id"])
    length = days * 24 * 3600

    def slice_of(at: str) -> Column:
        return F.floor(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col(at)) / length)

    ends = resolved.join(labelled.drop("created_at"), "id").select(
        "person_id", F.explode(F.array(slice_of("resolved_at"), slice_of("resolved_at") + 1)).alias("slice"), F.col("resolved_at").alias("at"),
        F.col("event_id").alias("_tie"), F.struct("id", "resolved_at", "labels").alias("end"), F.lit(None).cast("struct<id: bigint, labels: array<string>>").alias("new"))
    starts = labelled.select(
        "person_id", slice_of("created_at").alias("slice"), F.col("created_at").alias("at"), F.lit(None).cast("bigint").alias("_tie"),
        F.lit(None).cast(ends.schema["end"].dataType).alias("end"), F.struct("id", "labels").alias("new"))
    order = Window.partitionBy("person_id", "slice").orderBy("at", F.col("new").isNotNull(), "_tie", "new.id")
    # Besides the last resolution, remember the last one of another conversation than that.
    before = F.last("end", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    last = ends.unionByName(starts).withColumn("before", before).withColumn(
        "other", F.when(F.col("end.id") != F.col("before.id"), F.col("before")))
    other = F.last("other", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = last.withColumn("other", other).filter("new IS NOT NULL").withColumn(
        "found", F.when(F.col("before.id") == F.col("new.id"), F.col("other")).otherwise(F.col("before")))
    since = seconds_between(F.col("found.resolved_at"), F.col("at"))
    return found.filter(since <= length).select(
        F.col("new.id").alias("conversation_id"), "person_id", F.col("found.id").alias("previous_id"), F.col("found.resolved_at").alias("resolved_at"),
        (since.cast("double") / 3600).alias("hours"), F.arrays_overlap("found.labels", "new.labels").alias("same_label"))


def agent_case_mix(hd: HelpDesk) -> DataFrame:
    """Each agent's mean resolution time beside the one their subjects usually take.

    A label's usual time is the mean over all resolutions that bear it; a resolution is expected to take the plain mean
    of its labels' usual times. Those without labels share one of their own. Resolutions are added up per
    agent and set of labels first, so the labels are spread over sums, not over single events.
    """
    cfg = hd.config
    events = hd.events.filter((F.col("name") == RESOLVED) & ~F.col("user_id").eqNullSafe(cfg.system_user_id) & F.col("value").isNotNull())
    known = hd.conversations.select(
        F.col("id").alias("conversation_id"), F.array_sort(distinct_label_set(F.col("cached_label_list"))).alias("labels"))
    names = hd.lookup("users").select(F.col("id").alias("user_id"), F.col("name").alias("_agent"))
    none = F.array(F.lit(None).cast("string"))
    sums = (
        keep_in_scope(events, hd).join(known, "conversation_id", "left")
        .groupBy("user_id", F.when(F.size("labels") > 0, F.col("labels")).otherwise(none).alias("labels"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast(EXACT)).alias("total"))
    )
    label = Window.partitionBy("label")
    usual = F.sum("total").over(label).cast("double") / F.sum("n").over(label)
    return (
        sums.withColumn("label", F.explode("labels")).withColumn("usual", usual)
        .groupBy("user_id", "labels", "n", "total").agg(F.avg("usual").alias("expected"))
        .join(names, "user_id", "left").groupBy(F.coalesce("_agent", F.lit(cfg.unknown_agent_name)).alias("agent"))
        .agg(F.sum("n").alias("resolutions"), (F.sum("total").cast("double") / F.sum("n") / 3600).alias("actual_hours"),
             (F.sum(F.col("n") * F.col("expected")) / F.sum("n") / 3600).alias("expected_hours"))
    )


AGENT_CASE_MIX_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS k, e.value, coalesce(u.name, 'N/A') AS agent,
    list_distinct(list_filter(list_transform(string_split(coalesce(c.cached_label_list, ''), ','), lambda x: trim(x, ' ')), lambda x: x <> '')) AS labels
  FROM reporting_events e LEFT JOIN support_conversations c ON c.id = e.conversation_id LEFT JOIN users u ON u.id = e.user_id
  WHERE e.name = 'conversation_resolved' AND e.user_id IS DISTINCT FROM 1 AND e.value IS NOT NULL AND (c.id IS NULL OR {_SCOPE})),
l AS (SELECT k, agent, value, unnest(CASE WHEN len(labels) > 0 THEN labels ELSE [''] END) AS label FROM e),
t AS (SELECT label, avg(value) AS usual FROM l GROUP BY 1),
x AS (SELECT k, agent, any_value(value) AS value, avg(usual) AS expected FROM l JOIN t USING (label) GROUP BY 1, 2)
SELECT agent, count(*)::BIGINT AS resolutions, avg(value) / 3600 AS actual_hours, avg(expected) / 3600 AS expected_hours FROM x GROUP BY 1
"""
