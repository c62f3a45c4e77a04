"""Directories, message totals, source sizes and integrity checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import decode_message_type
from tallydesk.sources.tables import HelpDesk


def team_directory(hd: HelpDesk) -> DataFrame:
    """Every team, with or without conversations."""
    return hd.teams.select("id", "name")


TEAM_DIRECTORY_SQL = "SELECT id, name FROM teams"


def inbox_directory(hd: HelpDesk) -> DataFrame:
    """Every inbox with its channel type."""
    return hd.inboxes.select("id", "name", "channel_type")


INBOX_DIRECTORY_SQL = "SELECT id, name, channel_type FROM inboxes"


def agent_directory(hd: HelpDesk) -> DataFrame:
    """Every user, the system user included, by ascending id."""
    return hd.users.select("id", "name", "email").orderBy("id")


AGENT_DIRECTORY_SQL = "SELECT id, name, email FROM users ORDER BY id"


def message_type_totals(hd: HelpDesk) -> DataFrame:
    """All messages per decoded type; no label filter."""
    messages, n = (hd.messages, F.count(F.lit(1))) if hd.digest is None else (hd.digest, F.sum("n"))
    return messages.groupBy(decode_message_type(F.col("message_type")).alias("message_type")).agg(n.alias("n"))


MESSAGE_TYPE_TOTALS_SQL = """
SELECT CASE message_type WHEN 0 THEN 'incoming' WHEN 1 THEN 'outgoing' WHEN 2 THEN 'activity'
            WHEN 3 THEN 'template' ELSE coalesce(CAST(message_type AS VARCHAR), 'None') END AS message_type,
       count(*)::BIGINT AS n
FROM messages GROUP BY 1
"""


def total_messages(type_totals: DataFrame) -> DataFrame:
    """Sum over the message types: every message row."""
    return type_totals.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


TOTAL_MESSAGES_SQL = "SELECT count(*)::BIGINT AS n FROM messages"


def source_row_counts(hd: HelpDesk) -> DataFrame:
    """Unfiltered row count of every input table, repeated rows included."""
    counts = [
        (total_messages(hd.digest) if name == "messages" and hd.digest is not None else df.agg(F.count(F.lit(1)).alias("n")))
        .select(F.lit(name).alias("table_name"), "n")
        for name, df in hd.tables().items()
    ]
    return reduce(DataFrame.unionByName, counts)


SOURCE_ROW_COUNTS_SQL = """
SELECT 'support_conversations' AS table_name, count(*)::BIGINT AS n FROM support_conversations
UNION ALL SELECT 'messages', count(*)::BIGINT FROM messages
UNION ALL SELECT 'reporting_events', count(*)::BIGINT FROM reporting_events
UNION ALL SELECT 'csat_survey_responses', count(*)::BIGINT FROM csat_survey_responses
UNION ALL SELECT 'users', count(*)::BIGINT FROM users
UNION ALL SELECT 'contacts', count(*)::BIGINT FROM contacts
UNION ALL SELECT 'teams', count(*)::BIGINT FROM teams
UNION ALL SELECT 'inboxes', count(*)::BIGINT FROM inboxes
"""


def _checks(agg_row: DataFrame, names: list[str]) -> DataFrame:
    """One-row aggregate of named counts -> one row per check."""
    return agg_row.unpivot([], names, "check_name", "violations").select(
        "check_name", F.col("violations").cast("bigint").alias("violations")
    )


def source_quality_report(hd: HelpDesk) -> DataFrame:
    """Rows that break the integrity assumptions the reports rely on, one count per named check.

    Each fact table is scanned once: conversations against the user and team
    lookups, messages, events and answers against the conversation ids.
    """
    conv = hd.conversations
    users = hd.lookup("users").select(F.col("id").alias("assignee_id"), F.lit(True).alias("_known_user"))
    teams = hd.lookup("teams").select(F.col("id").alias("team_id"), F.lit(True).alias("_known_team"))
    status = F.col("status")
    conv_checks = (
        conv.select("assignee_id", "team_id", "status")
        .join(users, "assignee_id", "left")
        .join(teams, "team_id", "left")
        .agg(
            F.count_if(status.isNull() | ~status.between(0, 3)).alias("unknown_status"),
            F.count_if(F.col("assignee_id").isNotNull() & F.col("_known_user").isNull()).alias("unknown_assignee"),
            F.count_if(F.col("team_id").isNotNull() & F.col("_known_team").isNull()).alias("unknown_team"),
            F.count_if(F.col("assignee_id").isNull()).alias("unassigned"),
        )
    )
    conv_times = conv.select(F.col("id").alias("conversation_id"), F.col("created_at").alias("_opened_at"))
    msg_checks = (
        hd.messages.select("conversation_id", "created_at")
        .join(conv_times, "conversation_id", "left")
        .agg(
            F.count_if(F.col("_opened_at").isNull()).alias("message_orphan"),
            F.count_if(F.col("created_at") < F.col("_opened_at")).alias("message_before_conversation"),
        )
    )
    conv_ids = conv.select(F.col("id").alias("conversation_id"), F.lit(True).alias("_known_conv"))
    ev = hd.events
    event_checks = (
        ev.join(conv_ids, "conversation_id", "left")
        .agg(
            F.count_if(F.col("conversation_id").isNull()).alias("event_null_conversation"),
            F.count_if(F.col("conversation_id").isNotNull() & F.col("_known_conv").isNull()).alias("event_orphan"),
            F.count_if(F.col("value").isNull() | (F.col("value") < 0)).alias("event_bad_value"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    # Whole rows are compared, so a repeated id carrying different values is not counted as a copy.
    distinct_events = ev.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    repeated = event_checks.select(
        "event_null_conversation",
        "event_orphan",
        (F.col("_rows") - distinct_events.scalar()).alias("event_repeated_rows"),
        "event_bad_value",
    )
    answer_checks = (
        hd.csat.select("conversation_id", "rating")
        .join(conv_ids, "conversation_id", "left")
        .agg(
            F.count_if(F.col("_known_conv").isNull()).alias("answer_orphan"),
            F.count_if(F.col("rating").isNull()).alias("answer_null_rating"),
        )
    )
    return reduce(
        DataFrame.unionByName,
        [
            _checks(conv_checks, ["unknown_status", "unknown_assignee", "unknown_team", "unassigned"]),
            _checks(msg_checks, ["message_orphan", "message_before_conversation"]),
            _checks(repeated, ["event_null_conversation", "event_orphan", "event_repeated_rows", "event_bad_value"]),
            _checks(answer_checks, ["answer_orphan", "answer_null_rating"]),
        ],
    )


SOURCE_QUALITY_REPORT_SQL = """
SELECT 'unknown_status' AS check_name,
       count(*) FILTER (WHERE status IS NULL OR status NOT BETWEEN 0 AND 3)::BIGINT AS violations
FROM support_conversations
UNION ALL SELECT 'unknown_assignee', count(*) FILTER (WHERE c.assignee_id IS NOT NULL AND u.id IS NULL)::BIGINT
FROM support_conversations c LEFT JOIN users u ON u.id = c.assignee_id
UNION ALL SELECT 'unknown_team', count(*) FILTER (WHERE c.team_id IS NOT NULL AND t.id IS NULL)::BIGINT
FROM support_conversations c LEFT JOIN teams t ON t.id = c.team_id
UNION ALL SELECT 'unassigned', count(*) FILTER (WHERE assignee_id IS NULL)::BIGINT FROM support_conversations
UNION ALL SELECT 'message_orphan', count(*) FILTER (WHERE c.id IS NULL)::BIGINT
FROM messages m LEFT JOIN support_conversations c ON c.id = m.conversation_id
UNION ALL SELECT 'message_before_conversation', count(*) FILTER (WHERE m.created_at < c.created_at)::BIGINT
FROM messages m LEFT JOIN support_conversations c ON c.id = m.conversation_id
UNION ALL SELECT 'event_null_conversation', count(*) FILTER (WHERE conversation_id IS NULL)::BIGINT
FROM reporting_events
UNION ALL SELECT 'event_orphan', count(*) FILTER (WHERE e.conversation_id IS NOT NULL AND c.id IS NULL)::BIGINT
FROM reporting_events e LEFT JOIN support_conversations c ON c.id = e.conversation_id
UNION ALL SELECT 'event_repeated_rows',
       ((SELECT count(*) FROM reporting_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reporting_events)))::BIGINT
UNION ALL SELECT 'event_bad_value', count(*) FILTER (WHERE value IS NULL OR value < 0)::BIGINT FROM reporting_events
UNION ALL SELECT 'answer_orphan', count(*) FILTER (WHERE c.id IS NULL)::BIGINT
FROM csat_survey_responses s LEFT JOIN support_conversations c ON c.id = s.conversation_id
UNION ALL SELECT 'answer_null_rating', count(*) FILTER (WHERE rating IS NULL)::BIGINT FROM csat_survey_responses
"""
