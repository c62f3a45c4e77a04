"""Customer-support analytics on Spark.

Reads help-desk tables (conversations, messages, reporting events, survey
answers and their lookups) and computes daily workload, service times,
satisfaction, label and demand patterns, and KPI scorecards against
service-level targets, as lazy DataFrames.
"""

from tallydesk.config import DEFAULT_CONFIG, ReportConfig, ServiceThresholds
from tallydesk.sources.tables import HelpDesk, read_help_desk

__all__ = ["DEFAULT_CONFIG", "HelpDesk", "ReportConfig", "ServiceThresholds", "read_help_desk"]
