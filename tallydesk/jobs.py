"""Report jobs: each reads the help-desk tables from a source folder and returns one result.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds the
exported tables as ``<name>.parquet``, and returns a lazy DataFrame. The
operators they call take DataFrames, so the same logic runs over JDBC reads
or streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallydesk.config import DEFAULT_CONFIG, ReportConfig
from tallydesk.operators import (
    agents,
    approx,
    case_history,
    customers,
    forecast,
    identity,
    risk,
    directory,
    kpis,
    labels,
    satisfaction,
    scope,
    service_times,
    staffing,
    status_history,
    trends,
    volume,
)
from tallydesk.plans import management_report as report_plan
from tallydesk.plans import masked_export as masking
from tallydesk.plans import saved_results, snapshot, storage
from tallydesk.sources import tables as source_tables
from tallydesk.sources.tables import HelpDesk, read_help_desk, read_status_changes


def _hd(spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> HelpDesk:
    return read_help_desk(spark, source_dir, config)


# Conversation volume ---------------------------------------------------------------

def daily_agent_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.daily_agent_volume(_hd(spark, source_dir))


def total_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.total_conversations(volume.daily_agent_volume(_hd(spark, source_dir)))


def daily_hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.daily_hourly_volume(_hd(spark, source_dir))


def status_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.status_totals(_hd(spark, source_dir))


def team_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.team_volume(_hd(spark, source_dir))


def resolution_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.resolution_rate(volume.status_totals(_hd(spark, source_dir)))


def backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.backlog(volume.status_totals(_hd(spark, source_dir)))


def unassigned_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.unassigned_rate(_hd(spark, source_dir))


def inbox_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.inbox_volume(_hd(spark, source_dir))


def weekly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.weekly_volume(_hd(spark, source_dir))


def local_hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.local_hourly_volume(_hd(spark, source_dir))


def contact_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.contact_repeat_rate(_hd(spark, source_dir))


def backlog_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.backlog_aging(_hd(spark, source_dir))


# Satisfaction ----------------------------------------------------------------------

def daily_agent_csat(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.daily_agent_csat(_hd(spark, source_dir))


def csat_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.csat_distribution(_hd(spark, source_dir))


def csat_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.csat_responses(_hd(spark, source_dir))


def negative_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.negative_feedback(satisfaction.csat_responses(_hd(spark, source_dir)))


def overall_csat(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.overall_csat(satisfaction.daily_agent_csat(_hd(spark, source_dir)))


def survey_response_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return satisfaction.survey_response_rate(satisfaction.csat_distribution(hd), volume.status_totals(hd))


def csat_rating_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.csat_rating_shares(satisfaction.csat_distribution(_hd(spark, source_dir)))


def csat_polarity(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.csat_polarity(satisfaction.csat_distribution(_hd(spark, source_dir)))


def monthly_csat(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.monthly_csat(satisfaction.daily_agent_csat(_hd(spark, source_dir)))


def csat_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.csat_by_team(_hd(spark, source_dir))


def label_csat(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.label_csat(_hd(spark, source_dir))


def survey_coverage_by_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.survey_coverage_by_agent(_hd(spark, source_dir))


def conform_csat_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey answers of an export in the current shape, comment column added when absent."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/csat_survey_responses.parquet")
    return source_tables.conform_csat_schema(raw)


# Service times ---------------------------------------------------------------------

def daily_resolution_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.daily_resolution_time(_hd(spark, source_dir))


def first_response_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return scope.first_response_detail(_hd(spark, source_dir))


def daily_first_response(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return service_times.daily_first_response(scope.first_response_detail(hd), hd.config.unknown_agent_name)


def daily_service_times(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return service_times.daily_service_times(
        service_times.daily_resolution_time(hd),
        service_times.daily_first_response(scope.first_response_detail(hd), hd.config.unknown_agent_name),
    )


def overall_service_times(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return service_times.overall_service_times(
        service_times.daily_first_response(scope.first_response_detail(hd), hd.config.unknown_agent_name),
        service_times.daily_resolution_time(hd),
    )


def bot_first_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.bot_first_audit(_hd(spark, source_dir))


def sla_breach_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.sla_breach_conversations(scope.first_response_detail(_hd(spark, source_dir)))


def reopened_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.reopened_conversations(_hd(spark, source_dir))


def event_first_response_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return service_times.event_first_response_gap(hd, scope.first_response_detail(hd))


def agent_reply_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.agent_reply_volume(_hd(spark, source_dir))


def conversation_message_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.conversation_message_stats(_hd(spark, source_dir))


# Labels ----------------------------------------------------------------------------

def daily_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.daily_label_counts(_hd(spark, source_dir))


def top_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.top_labels(labels.daily_label_counts(_hd(spark, source_dir)))


def label_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.label_concentration(labels.daily_label_counts(_hd(spark, source_dir)))


def label_service_times(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return labels.label_service_times(hd, scope.first_response_detail(hd))


def approx_label_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.label_heavy_hitters(labels.daily_label_counts(_hd(spark, source_dir)))


# Directories and sources -----------------------------------------------------------

def team_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return directory.team_directory(_hd(spark, source_dir))


def inbox_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return directory.inbox_directory(_hd(spark, source_dir))


def agent_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return directory.agent_directory(_hd(spark, source_dir))


def message_type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return directory.message_type_totals(_hd(spark, source_dir))


def total_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return directory.total_messages(directory.message_type_totals(_hd(spark, source_dir)))


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return directory.source_row_counts(_hd(spark, source_dir))


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return directory.source_quality_report(_hd(spark, source_dir))


# Scorecards and KPIs ---------------------------------------------------------------

def _daily_tables(hd: HelpDesk) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    first = scope.first_response_detail(hd)
    return (
        volume.daily_agent_volume(hd),
        satisfaction.daily_agent_csat(hd),
        service_times.daily_resolution_time(hd),
        service_times.daily_first_response(first, hd.config.unknown_agent_name),
    )


def _scorecard(hd: HelpDesk) -> DataFrame:
    vol, sat, tmr, tfr = _daily_tables(hd)
    return agents.agent_scorecard(vol, sat, tmr, tfr, volume.status_totals(hd), hd.config)


def agent_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scorecard(_hd(spark, source_dir))


def agent_sla_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return agents.agent_sla_rating(_scorecard(hd), hd.config)


def _resolution(hd: HelpDesk) -> DataFrame:
    return agents.agent_resolution(volume.daily_agent_volume(hd), service_times.daily_resolution_time(hd), hd.config)


def sla_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return agents.sla_breaches(_resolution(hd), hd.config.thresholds.tmr_h)


def breach_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return agents.breach_exposure(_resolution(hd), volume.status_totals(hd), hd.config.thresholds.tmr_h)


def agent_highlights(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return agents.agent_highlights(_scorecard(hd), hd.config)


def monthly_agent_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    vol, sat, tmr, tfr = _daily_tables(hd)
    monthly = trends.monthly_volume(volume.daily_hourly_volume(hd))
    return agents.monthly_agent_scorecard(vol, sat, tmr, tfr, monthly, hd.config)


def team_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return agents.team_scorecard(hd, scope.first_response_detail(hd))


def kpi_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_scorecard(_hd(spark, source_dir))


def daily_kpi_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_kpi_series(*_daily_tables(_hd(spark, source_dir)))


def period_summary(
    spark: SparkSession, source_dir: str, start: dt.date | None = None, end: dt.date | None = None, agents: list[str] | None = None
) -> DataFrame:
    return kpis.period_summary(*_daily_tables(_hd(spark, source_dir)), start, end, agents)


# Trends ----------------------------------------------------------------------------

def monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_volume(volume.daily_hourly_volume(_hd(spark, source_dir)))


def volume_growth(spark: SparkSession, source_dir: str, base_month: dt.date | None = None) -> DataFrame:
    return trends.volume_growth(trends.monthly_volume(volume.daily_hourly_volume(_hd(spark, source_dir))), base_month)


def hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.hourly_profile(volume.daily_hourly_volume(_hd(spark, source_dir)))


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekday_profile(volume.daily_hourly_volume(_hd(spark, source_dir)))


def demand_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.demand_bands(trends.hourly_profile(volume.daily_hourly_volume(_hd(spark, source_dir))))



# Approximate aggregates, identity, forecast and risk -------------------------------

def approx_first_response_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.first_response_percentiles(scope.first_response_detail(_hd(spark, source_dir)))


def approx_resolution_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.resolution_time_percentiles(_hd(spark, source_dir))


def approx_daily_distinct_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.daily_distinct_contacts(_hd(spark, source_dir))


def contact_identity_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.contact_identity_merge(_hd(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.demand_forecast(_hd(spark, source_dir))


def csat_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.csat_risk_model(_hd(spark, source_dir))


# Whole-run jobs ---------------------------------------------------------------------

def run_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.run_manifest(_hd(spark, source_dir))


def support_snapshot_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every snapshot result to the source's snapshot folder, where it replaces the last run's."""
    out = storage.source_dir_for(spark, "snapshots", source_dir)
    return snapshot.support_snapshot_export(_hd(spark, source_dir), out)


def export_results_json(spark: SparkSession, source_dir: str) -> DataFrame:
    out = storage.source_dir_for(spark, "exports", source_dir)
    return snapshot.export_results_json(snapshot.build_snapshot(snapshot.with_saved_digest(_hd(spark, source_dir))), out)


def land_help_desk_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    out = storage.source_dir_for(spark, "landed", source_dir)
    return snapshot.land_help_desk_tables(spark, source_dir, out)


def dedupe_reporting_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the exported events into the source's stored table and return the stored table."""
    store = storage.source_dir_for(spark, "events", source_dir)
    snapshot.merge_reporting_events(_hd(spark, source_dir).events, store)
    return snapshot.read_stored_events(spark, store)


# Further reports ------------------------------------------------------------------

def first_contact_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.first_contact_resolution(_hd(spark, source_dir))


def agent_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return volume.agent_backlog(_hd(spark, source_dir))


def daily_reply_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.daily_reply_time(_hd(spark, source_dir))


def bot_handoff_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.bot_handoff_rate(_hd(spark, source_dir))


def hourly_first_response(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.hourly_first_response(_hd(spark, source_dir))


def inbox_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    hd = _hd(spark, source_dir)
    return agents.inbox_scorecard(hd, scope.first_response_detail(hd))


def bot_containment(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.bot_containment(_hd(spark, source_dir))


def resolution_time_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.resolution_time_buckets(_hd(spark, source_dir))


def monthly_label_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.monthly_label_trend(labels.daily_label_counts(_hd(spark, source_dir)))


def monthly_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.monthly_unique_customers(_hd(spark, source_dir))


def resolution_breach_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return service_times.resolution_breach_events(_hd(spark, source_dir))


# Conversation history and customers --------------------------------------------------

def agent_workload_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_history.agent_workload_history(_hd(spark, source_dir), read_status_changes(spark, source_dir))


def resolution_time_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_history.resolution_time_breakdown(_hd(spark, source_dir), read_status_changes(spark, source_dir))


def overdue_snoozes(spark: SparkSession, source_dir: str, max_hours: float = 48) -> DataFrame:
    return status_history.overdue_snoozes(_hd(spark, source_dir), read_status_changes(spark, source_dir), max_hours)


def customer_turn_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_turn_waits(_hd(spark, source_dir))


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_overview(_hd(spark, source_dir))


def save_daily_results(spark: SparkSession, source_dir: str) -> None:
    """Save the daily tables anew to the source's folder of saved results."""
    saved_results.save_daily_results(_hd(spark, source_dir), storage.source_dir_for(spark, "daily-results", source_dir))


def saved_results_by_agent(
    spark: SparkSession, source_dir: str, start: dt.date | None = dt.date(2025, 10, 1), end: dt.date | None = dt.date(2026, 3, 31),
    agents: list[str] | None = None,
) -> DataFrame:
    """Answer from the source's saved daily tables, which the first call saves; :func:`save_daily_results` renews them."""
    out = storage.source_dir_for(spark, "daily-results", source_dir)
    if not saved_results.has_daily_results(spark, out):
        saved_results.save_daily_results(_hd(spark, source_dir), out)
    return saved_results.saved_results_by_agent(spark, out, start, end, agents)


def label_canonical_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.label_canonical_map(labels.daily_label_counts(_hd(spark, source_dir)))


def management_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save every figure of the management report to the source's folder, where it replaces the last run's."""
    return report_plan.management_report(_hd(spark, source_dir), storage.source_dir_for(spark, "management-report", source_dir))


# Single cases, staffing and feedback ---------------------------------------------------

def conversation_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_history.conversation_timeline(_hd(spark, source_dir), read_status_changes(spark, source_dir))


def agent_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_history.agent_transfers(_hd(spark, source_dir), read_status_changes(spark, source_dir))


def returns_after_resolution(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    hd = _hd(spark, source_dir)
    return case_history.returns_after_resolution(hd, identity.contact_identity_merge(hd), days)


def agent_case_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_history.agent_case_mix(_hd(spark, source_dir))


def assignment_plan(spark: SparkSession, source_dir: str, active_days: int = 7) -> DataFrame:
    return staffing.assignment_plan(_hd(spark, source_dir), active_days)


def staffing_coverage(spark: SparkSession, source_dir: str, zone: str | None = None) -> DataFrame:
    return staffing.staffing_coverage(_hd(spark, source_dir), zone)


def feedback_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction.feedback_words(_hd(spark, source_dir))


def masked_export(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Write a copy of all tables without personal data to the source's folder of masked copies."""
    return masking.masked_export(spark, source_dir, storage.source_dir_for(spark, "masked", source_dir), secret)
