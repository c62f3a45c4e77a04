"""The management report: every figure of its sections as one dataset of ``section, item, measure, value, text``.

The daily tables that most sections derive from are computed once and staged, and so is a digest of
the messages, which are scanned a single time; what follows works on days and agents, not on events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.operators import agents, directory, kpis, labels, satisfaction, scope, service_times, trends, volume
from tallydesk.plans.storage import Staging, new_run_id, read_latest, write_version
from tallydesk.sources.tables import HelpDesk


def report_sections(hd: HelpDesk) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """Each section's name with its report and the columns that name a row of it."""
    staging = Staging(hd.users.sparkSession, "management-report-parts")
    hd = hd.with_digest(staging.keep(scope.message_digest(hd)))
    config, tmr_hours = hd.config, hd.config.thresholds.tmr_h
    daily = staging.keep(volume.daily_agent_volume(hd))
    csat = staging.keep(satisfaction.daily_agent_csat(hd))
    tmr = staging.keep(service_times.daily_resolution_time(hd))
    tfr = staging.keep(service_times.daily_first_response(scope.first_response_detail(hd), config.unknown_agent_name))
    hourly = staging.keep(volume.daily_hourly_volume(hd))
    subjects = staging.keep(labels.daily_label_counts(hd))
    statuses = staging.keep(volume.status_totals(hd))
    ratings = staging.keep(satisfaction.csat_distribution(hd))

    scorecard = staging.keep(agents.agent_scorecard(daily, csat, tmr, tfr, statuses, config))
    resolution = agents.agent_resolution(daily, tmr, config)
    hours, months = trends.hourly_profile(hourly), trends.monthly_volume(hourly)
    return {
        "kpi_scorecard": (kpis.kpi_scorecard(hd, (csat, tmr, tfr)), ("kpi",)),
        "agent_highlights": (agents.agent_highlights(scorecard, config), ()),
        "sla_breaches": (agents.sla_breaches(resolution, tmr_hours), ("agent",)),
        "breach_exposure": (agents.breach_exposure(resolution, statuses, tmr_hours), ()),
        "backlog": (volume.backlog(statuses), ("status",)),
        "survey_response_rate": (satisfaction.survey_response_rate(ratings, statuses), ()),
        "agent_scorecard": (scorecard, ("agent",)),
        "agent_sla_rating": (agents.agent_sla_rating(scorecard, config), ("agent",)),
        "hourly_profile": (hours, ("hour",)),
        "demand_bands": (trends.demand_bands(hours), ("band", "from_hour")),
        "weekday_profile": (trends.weekday_profile(hourly), ("dow",)),
        "monthly_volume": (months, ("month",)),
        "volume_growth": (trends.volume_growth(months), ("month",)),
        "top_labels": (labels.top_labels(subjects), ("rank",)),
        "label_concentration": (labels.label_concentration(subjects), ("rank",)),
        "csat_rating_shares": (satisfaction.csat_rating_shares(ratings), ("rating",)),
        "csat_polarity": (satisfaction.csat_polarity(ratings), ()),
        "monthly_csat": (satisfaction.monthly_csat(csat), ("month",)),
        "unassigned_rate": (volume.unassigned_rate(hd), ()),
        "source_row_counts": (directory.source_row_counts(hd), ("table_name",)),
    }


def figures(section: str, report: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per row of ``report`` and column outside ``key``: numbers and truth values as ``value``, strings as ``text``."""

    def figure(name: str, kind: str) -> Column:
        is_text = kind == "string"
        return F.struct(
            F.lit(name).alias("measure"),
            (F.lit(None) if is_text else F.col(name)).cast("double").alias("value"),
            (F.col(name) if is_text else F.lit(None)).cast("string").alias("text"),
        )

    item = F.concat_ws("|", *key) if len(key) > 1 else F.col(key[0]).cast("string") if key else F.lit(None).cast("string")
    measures = F.array(*(figure(name, kind) for name, kind in report.dtypes if name not in key))
    return report.select(F.lit(section).alias("section"), item.alias("item"), F.inline(measures))


def management_report(hd: HelpDesk, out_dir: str) -> DataFrame:
    """Save the report as the newest version under ``out_dir``, which replaces the last one for readers, and return it."""
    parts = [figures(section, report, key) for section, (report, key) in report_sections(hd).items()]
    write_version(reduce(DataFrame.unionByName, parts), out_dir, new_run_id())
    return read_latest(hd.users.sparkSession, out_dir)
