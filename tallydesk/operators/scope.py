"""Scope rules and the per-conversation first-message picks shared by many reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.expressions import bucket_day, in_scope, seconds_between
from tallydesk.sources.tables import HelpDesk


def in_scope_conversations(hd: HelpDesk) -> DataFrame:
    """Conversations that pass the excluded-label rule."""
    return hd.conversations.filter(in_scope(hd.config))


def excluded_conversation_ids(hd: HelpDesk) -> DataFrame:
    """Ids of the conversations that the excluded-label rule removes."""
    return hd.conversations.filter(~in_scope(hd.config)).select(F.col("id").alias("_excluded_id"))


def keep_in_scope(fact: DataFrame, hd: HelpDesk, key: str = "conversation_id") -> DataFrame:
    """Rows of a fact table whose conversation is not excluded.

    Written as an anti-join against the excluded ids only, so rows with a NULL
    or orphan conversation id are kept, and the join's build side is the small
    excluded set rather than all conversations.
    """
    excluded = excluded_conversation_ids(hd)
    return fact.join(excluded, fact[key] == excluded["_excluded_id"], "left_anti")


def _first_per_conversation(messages: DataFrame) -> DataFrame:
    """Earliest message per conversation, ties to the lowest message id.

    ``row_number() == 1`` lets Spark run a partial top-1 before the shuffle,
    so even a conversation holding a large share of all messages reaches the
    final sort as one row per input partition.
    """
    w = Window.partitionBy("conversation_id").orderBy(F.asc_nulls_last("created_at"), F.asc("id"))
    return messages.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


_PICKED = ("created_at", "id", "sender_id", "sender_type")


def message_digest(hd: HelpDesk) -> DataFrame:
    """What the reports need of the messages, from one scan: a row per conversation and message type.

    ``n`` counts the messages. Rows of outgoing ones also hold the conversation's earliest one,
    ``first``, and its earliest one by a known user other than the system user, ``first_human``; ties go to the
    lowest id. All three are partial aggregates, so a conversation with a large share
    of the messages leaves each task as one row per type.
    """
    cfg = hd.config
    agents = hd.lookup("users").filter(~F.col("id").eqNullSafe(cfg.system_user_id)).select(
        F.col("id").alias("sender_id"), F.lit(True).alias("_human"))
    human = F.col("_human") & (F.col("sender_type") == "User") if cfg.require_user_sender else F.col("_human")
    outgoing = F.col("message_type") == 1
    message = F.struct(F.col("created_at").isNull().alias("late"), *_PICKED)
    return hd.messages.join(agents, "sender_id", "left").groupBy("conversation_id", "message_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(outgoing, message)).alias("first"),
        F.min(F.when(outgoing & human, message)).alias("first_human"),
    )


def _picked(digest: DataFrame, pick: str) -> DataFrame:
    return digest.filter(F.col(pick).isNotNull()).select("conversation_id", *(f"{pick}.{c}" for c in _PICKED))


def first_outgoing_message(hd: HelpDesk) -> DataFrame:
    """First outgoing message of every conversation, whoever sent it."""
    if hd.digest is not None:
        return _picked(hd.digest, "first")
    out = hd.messages.filter(F.col("message_type") == 1).select(
        "conversation_id", "created_at", "id", "sender_id", "sender_type"
    )
    return _first_per_conversation(out)


def first_human_reply(hd: HelpDesk) -> DataFrame:
    """First outgoing message per conversation sent by a known user other than the system user.

    The sender test runs before the pick: a sender id that matches a user
    counts, whatever its sender type, unless ``require_user_sender`` is set.
    """
    if hd.digest is not None:
        return _picked(hd.digest, "first_human").drop("sender_type")
    cfg = hd.config
    agents = hd.lookup("users").filter(~F.col("id").eqNullSafe(cfg.system_user_id)).select(
        F.col("id").alias("sender_id")
    )
    out = hd.messages.filter(F.col("message_type") == 1)
    if cfg.require_user_sender:
        out = out.filter(F.col("sender_type") == "User")
    out = out.select("conversation_id", "created_at", "id", "sender_id").join(agents, "sender_id", "left_semi")
    return _first_per_conversation(out)


def first_response_detail(hd: HelpDesk) -> DataFrame:
    """Per in-scope conversation: the first human reply, who sent it and after how many seconds.

    Messages are reduced to one row per conversation before the join with
    conversations, so the join never sees the message table at full size.
    """
    first = first_human_reply(hd).select(
        F.col("conversation_id"), F.col("created_at").alias("_replied_at"), F.col("sender_id").alias("responder_id")
    )
    conv = in_scope_conversations(hd).select(F.col("id").alias("conversation_id"), "created_at")
    names = hd.lookup("users").select(F.col("id").alias("responder_id"), F.col("name").alias("responder"))
    return (
        conv.join(first, "conversation_id")
        .join(names, "responder_id", "left")
        .select(
            "conversation_id",
            bucket_day(F.col("created_at"), hd.config.bucket_tz).alias("day"),
            "responder_id",
            "responder",
            seconds_between(F.col("created_at"), F.col("_replied_at")).cast("double").alias("first_response_seconds"),
        )
    )
