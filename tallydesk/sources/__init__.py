"""Readers for the help-desk tables: Parquet exports and JDBC databases."""

from tallydesk.sources.tables import (
    jdbc_help_desk,
    HelpDesk,
    conform_csat_schema,
    conform_schema,
    read_help_desk,
    read_jdbc_table,
    read_table,
)

__all__ = [
    "HelpDesk",
    "jdbc_help_desk",
    "conform_csat_schema",
    "conform_schema",
    "read_help_desk",
    "read_jdbc_table",
    "read_table",
]
