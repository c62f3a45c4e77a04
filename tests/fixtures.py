"""Small hand-written help-desk tables with the awkward cases the reports must get right.

All rows are made up for the tests. The excluded label here is 'x' and
2024-01-07 is a Sunday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tallydesk.config import ReportConfig
from tallydesk.schemas import TABLE_SCHEMAS
from tallydesk.sources.tables import HelpDesk

CONFIG = ReportConfig(excluded_label="x")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


USERS = [(1, "System", None, ts("2023-01-01 00:00:00")), (2, "A", None, ts("2023-01-01 00:00:00")),
         (3, "B", None, ts("2023-01-01 00:00:00")), (4, "A", None, ts("2023-01-01 00:00:00"))]
TEAMS = [(1, "Tier 1"), (2, "Idle")]
INBOXES = [(1, "Mail", "Channel::Email")]
CONTACTS = [(1, "C1", None, None, ts("2023-01-01 00:00:00"))]
CONVERSATIONS = [
    (1, 1, 1, 2, 1, 1, ts("2024-01-07 10:00:00"), ts("2024-01-07 12:00:00"), "billing"),
    # Leaks past the untrimmed label rule; assigned to a namesake of agent 2.
    (2, 1, 1, 4, None, 0, ts("2024-01-07 10:30:00"), ts("2024-01-07 10:40:00"), "billing, x"),
    # Excluded.
    (3, 1, 1, 3, 1, 1, ts("2024-01-07 11:00:00"), ts("2024-01-08 04:00:00"), "x, billing"),
    # Unassigned, unknown team.
    (4, 1, None, None, 9, 3, ts("2024-01-08 01:00:00"), ts("2024-01-08 01:00:10"), None),
    # System user; empty label list.
    (5, 1, 1, 1, 1, 1, ts("2024-01-08 01:30:00"), ts("2024-01-08 02:00:00"), ""),
    # Unknown status and assignee; repeated label and an empty token.
    (6, 1, 1, 99, 1, 7, ts("2024-01-08 12:00:00"), ts("2024-01-08 12:00:00"), "a,,a"),
]
MESSAGES = [
    (1, 1, ts("2024-01-07 10:00:00"), 0, 2, "Contact"),
    (2, 1, ts("2024-01-07 10:00:05"), 1, 1, "User"),  # system reply, not a human first response
    (3, 1, ts("2024-01-07 10:01:02.500000"), 1, 2, "User"),
    (4, 1, ts("2024-01-07 10:01:02.500000"), 1, 3, "User"),  # loses the tie on id
    (5, 2, ts("2024-01-07 10:30:02.500000"), 1, 4, "AgentBot"),  # bot sharing a user's id
    (6, 2, ts("2024-01-07 10:40:00"), 1, 3, "User"),
    (7, 3, ts("2024-01-07 11:00:01"), 1, 50, "AgentBot"),  # excluded conversation
    (8, 4, ts("2024-01-08 01:00:10"), 1, None, None),  # neither human nor bot
]
CSAT = [
    (1, 1, 1, 2, 5, "ótimo", ts("2024-01-08 01:30:00")),  # previous day in local time
    (2, 2, 9, 4, 4, None, ts("2024-01-08 12:00:00")),
    (3, 3, 1, 3, 1, None, ts("2024-01-08 13:00:00")),  # excluded
    (4, 77, 1, 1, 2, None, ts("2024-01-08 14:00:00")),  # orphan, rated the system user
]
EVENTS = [
    (1, 1, "conversation_resolved", 2, 100.0, ts("2024-01-07 12:00:00")),
    (2, 1, "conversation_resolved", 2, 201.0, ts("2024-01-07 13:00:00")),  # resolved again
    (3, 5, "conversation_resolved", 1, 50.0, ts("2024-01-08 02:00:00")),
    (4, None, "conversation_resolved", None, 30.0, ts("2024-01-08 03:00:00")),
    (5, 3, "conversation_resolved", 3, 70.0, ts("2024-01-08 04:00:00")),
    (6, 1, "first_response", 2, 5.0, ts("2024-01-07 10:00:05")),
]

ROWS = {
    "support_conversations": CONVERSATIONS,
    "messages": MESSAGES,
    "reporting_events": EVENTS,
    "csat_survey_responses": CSAT,
    "users": USERS,
    "contacts": CONTACTS,
    "teams": TEAMS,
    "inboxes": INBOXES,
}


def frames(spark: SparkSession, rows: dict | None = None) -> dict:
    rows = ROWS if rows is None else rows
    return {name: spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name]) for name in TABLE_SCHEMAS}


def help_desk(spark: SparkSession, config: ReportConfig = CONFIG, rows: dict | None = None) -> HelpDesk:
    return HelpDesk.from_tables(frames(spark, rows), config)


def write_tables(spark: SparkSession, folder: str, rows: dict | None = None, without: dict | None = None) -> str:
    """Write the tables as ``<folder>/<name>.parquet`` exports; ``without`` names a column to leave out of a table."""
    for name, df in frames(spark, rows).items():
        df.drop((without or {}).get(name, "")).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
