"""Declared schemas of the eight help-desk tables.

Ids are 64-bit, small codes 32-bit, durations double, times ``TIMESTAMP_NTZ``
holding UTC and everything else text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


CONVERSATIONS = _struct(
    ("id", _L), ("inbox_id", _L), ("contact_id", _L), ("assignee_id", _L), ("team_id", _L),
    ("status", _I), ("created_at", _TS), ("updated_at", _TS), ("cached_label_list", _S),
)
MESSAGES = _struct(
    ("id", _L), ("conversation_id", _L), ("created_at", _TS), ("message_type", _I),
    ("sender_id", _L), ("sender_type", _S),
)
REPORTING_EVENTS = _struct(
    ("id", _L), ("conversation_id", _L), ("name", _S), ("user_id", _L), ("value", _D), ("created_at", _TS),
)
CSAT_RESPONSES = _struct(
    ("id", _L), ("conversation_id", _L), ("contact_id", _L), ("assigned_agent_id", _L),
    ("rating", _I), ("feedback_message", _S), ("created_at", _TS),
)
CONTACTS = _struct(("id", _L), ("name", _S), ("email", _S), ("phone_number", _S), ("created_at", _TS))
USERS = _struct(("id", _L), ("name", _S), ("email", _S), ("created_at", _TS))
TEAMS = _struct(("id", _L), ("name", _S))
INBOXES = _struct(("id", _L), ("name", _S), ("channel_type", _S))
# The log of status changes, which only the reports over conversation history read.
STATUS_CHANGES = _struct(("id", _L), ("conversation_id", _L), ("status", _I), ("assignee_id", _L), ("changed_at", _TS))

# Source table name -> declared schema, in the order the tables are landed.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "support_conversations": CONVERSATIONS,
    "messages": MESSAGES,
    "reporting_events": REPORTING_EVENTS,
    "csat_survey_responses": CSAT_RESPONSES,
    "users": USERS,
    "contacts": CONTACTS,
    "teams": TEAMS,
    "inboxes": INBOXES,
}

# Columns a source may lack; they are added as typed NULLs when absent.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "csat_survey_responses": frozenset({"feedback_message"}),
}
