"""Streaming report jobs: run a stream over a source folder until it has read everything, then
return the current result. State and results of a source stay in a folder of its own under
``spark.checkpoint.dir``, so a later run goes on where the last one stopped. It starts anew once
files that were read before have been replaced or are gone, see :mod:`tallydesk.streaming.exports`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.plans.storage import source_dir_for
from tallydesk.streaming import reports as R
from tallydesk.streaming.exports import state_dir
from tallydesk.streaming.sink import run_to_end


def _paths(spark: SparkSession, name: str, source_dir: str, *tables: str) -> R.StreamPaths:
    """Where the stream goes on; ``tables`` are those whose rows its state and landed results come from."""
    return R.StreamPaths(state_dir(spark, source_dir_for(spark, f"streams/{name}", source_dir), source_dir, tables))


def stream_message_type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "message_type_totals", source_dir, "messages")
    run_to_end(R.start_message_type_totals(spark, source_dir, p))
    return R.read_message_type_totals(spark, p)


def stream_hourly_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "hourly_arrivals", source_dir, "support_conversations")
    run_to_end(R.start_hourly_arrivals(spark, source_dir, p))
    return R.read_hourly_arrivals(spark, p)


def stream_daily_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "daily_label_counts", source_dir, "support_conversations")
    run_to_end(R.start_daily_label_counts(spark, source_dir, p))
    return R.read_daily_label_counts(spark, p)


def stream_daily_resolution_time(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "daily_resolution_time", source_dir, "reporting_events", "support_conversations", "users")
    run_to_end(R.start_daily_resolution_time(spark, source_dir, p))
    return R.read_daily_resolution_time(spark, p)


def stream_first_response(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "first_response", source_dir, "messages", "support_conversations", "users")
    run_to_end(R.start_first_response(spark, source_dir, p))
    return R.read_first_response(spark, source_dir, p)


def stream_bot_first_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "bot_first_audit", source_dir, "messages", "support_conversations")
    run_to_end(R.start_bot_first_audit(spark, source_dir, p))
    return R.read_bot_first_audit(spark, p)


def stream_negative_feedback_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "negative_feedback_alerts", source_dir, "csat_survey_responses", "support_conversations", "users")
    run_to_end(R.start_negative_feedback_alerts(spark, source_dir, p))
    return R.read_negative_feedback_alerts(spark, p)


def stream_event_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "event_landing", source_dir, "reporting_events")
    run_to_end(R.start_event_landing(spark, source_dir, p))
    return R.read_event_landing(spark, p)


def stream_overdue_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _paths(spark, "overdue_alerts", source_dir, "conversation_status_changes", "support_conversations")
    run_to_end(R.start_overdue_alerts(spark, source_dir, p))
    return R.read_overdue_alerts(spark, source_dir, p)
