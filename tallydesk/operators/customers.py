"""Reports from the customer's side: waits in every exchange, and one row per person across contact records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.expressions import seconds_between
from tallydesk.operators.identity import contact_identity_merge
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.sources.tables import HelpDesk


def customer_turn_waits(hd: HelpDesk) -> DataFrame:
    """One row per customer turn: from its first message to the next human reply, if one followed.

    A human reply is an outgoing message of a known user other than the system
    user. Each day of a conversation is ordered on its own, so a conversation that
    holds much of the table is spread over tasks. Of a day only the messages at which the
    turn changes hands are kept, and a turn's reply is simply the next row. Turns that reach over
    the end of a day are settled from one row per conversation and day.
    """
    cfg = hd.config
    people = hd.lookup("users").filter(F.col("id") != cfg.system_user_id).select(F.col("id").alias("sender_id"), F.lit(True).alias("_known"))
    known = in_scope_conversations(hd).select(F.col("id").alias("conversation_id"))
    human = F.col("_known").isNotNull()
    if cfg.require_user_sender:
        human = human & (F.col("sender_type") == "User")
    day = F.coalesce(F.to_date("created_at"), F.to_date(F.lit("1970-01-01")))  # never null, so both uses below share one shuffle
    by_time = Window.partitionBy("conversation_id", "_day").orderBy("created_at", "id")
    said = (
        hd.messages.filter("message_type IN (0, 1)").join(people, "sender_id", "left")
        .withColumn("_reply", F.col("message_type") == 1).filter(~F.col("_reply") | human)
        .join(known, "conversation_id", "left_semi")
        .select("conversation_id", day.alias("_day"), "created_at", "id", "sender_id", "_reply")
    )
    changes = said.withColumn("_before", F.lag("_reply").over(by_time)).filter("_before IS NULL OR _reply <> _before")
    answer = F.struct("created_at", "id", "sender_id")
    turning = changes.withColumn("_answer", F.lead(answer).over(by_time))
    backwards = Window.partitionBy("conversation_id").orderBy(F.desc("_day"))
    days = (
        turning.groupBy("conversation_id", "_day")
        .agg(F.max(F.struct("created_at", "id", "_reply"))["_reply"].alias("_last"), F.min(F.when(F.col("_reply"), answer)).alias("_first_reply"))
        .select("conversation_id", "_day", F.lead("_last", 1, True).over(backwards).alias("_day_before"),
                F.last("_first_reply", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))
    )
    turns = turning.filter("NOT _reply").join(days, ["conversation_id", "_day"]).filter("_before IS NOT NULL OR _day_before")
    return turns.withColumn("_answer", F.coalesce("_answer", "_later")).select(
        F.col("id").alias("turn_message_id"), "conversation_id", F.col("created_at").alias("waiting_since"),
        F.col("_answer.created_at").alias("replied_at"), F.col("_answer.sender_id").alias("responder_id"),
        seconds_between(F.col("created_at"), F.col("_answer.created_at")).cast("double").alias("wait_seconds"))


def customer_overview(hd: HelpDesk, persons: DataFrame | None = None) -> DataFrame:
    """Demand, unresolved work and satisfaction per person, over all contact records of the person.

    Messages and answers are counted per conversation, and conversations per contact record, before
    each join. ``persons`` defaults to :func:`tallydesk.operators.identity.contact_identity_merge`.
    """
    persons = contact_identity_merge(hd) if persons is None else persons
    incoming = hd.messages.filter("message_type = 0").groupBy("conversation_id").agg(F.count(F.lit(1)).alias("incoming"))
    answers = hd.csat.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("answers"), F.sum("rating").alias("_ratings"), F.count("rating").alias("_rated"))
    sums = ("conversations", "unresolved", "incoming", "answers", "_ratings", "_rated")
    per_contact = (
        in_scope_conversations(hd).filter("contact_id IS NOT NULL")
        .select(F.col("id").alias("conversation_id"), "contact_id", "created_at", F.lit(1).alias("conversations"),
                (~F.col("status").eqNullSafe(1)).cast("int").alias("unresolved"))
        .join(incoming, "conversation_id", "left").join(answers, "conversation_id", "left")
        .groupBy("contact_id").agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), *(F.sum(c).alias(c) for c in sums))
    )
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in sums}
    return per_contact.join(persons, "contact_id").groupBy("person_id").agg(
        F.max("group_size").alias("records"), total["conversations"].alias("conversations"), total["unresolved"].alias("unresolved"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), total["incoming"].alias("incoming"),
        total["answers"].alias("answers"), F.try_divide(F.sum("_ratings"), F.sum("_rated")).cast("double").alias("avg_rating"))


# The same report as an SQL statement, for DuckDB.
CUSTOMER_TURN_WAITS_SQL = """
WITH scoped AS (SELECT id FROM support_conversations
  WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso')),
m AS (SELECT * FROM messages WHERE conversation_id IN (SELECT id FROM scoped)),
r AS (SELECT * FROM m WHERE message_type = 1 AND sender_id IN (SELECT id FROM users WHERE id <> 1)),
w AS (SELECT i.id, i.conversation_id, i.created_at,
             (SELECT min({'t': r.created_at, 'id': r.id, 's': r.sender_id}) FROM r
              WHERE r.conversation_id = i.conversation_id AND (r.created_at, r.id) > (i.created_at, i.id)) AS reply
      FROM m i WHERE i.message_type = 0),
t AS (SELECT *, row_number() OVER (PARTITION BY conversation_id, reply.id ORDER BY created_at, id) AS nth FROM w)
SELECT id AS turn_message_id, conversation_id, created_at AS waiting_since, reply.t AS replied_at, reply.s AS responder_id,
       (epoch_us(reply.t) - epoch_us(created_at)) / 1e6 AS wait_seconds
FROM t WHERE nth = 1
"""
