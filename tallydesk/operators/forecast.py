"""Hourly demand forecast: a seasonal weekly profile scaled by the trend.

Weeks are blocks of 168 hours counted back from the start of the forecast. For every
hour of the week the forecast is that slot's mean over the full weeks since the first
arrival, multiplied by the ratio of the trend line's projected weekly total to the
mean weekly total. The trend line is a least-squares fit of weekly totals, computed with plain
aggregates. An incomplete first week is left out, since it would read as growth. All times are
differences from a fixed hour, so the session's time zone has no part in them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import micros_between, ntz_literal, to_zone, weekday_sunday0
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.sources.tables import HelpDesk

HOUR_US = 3_600_000_000
BASE = dt.datetime(2001, 1, 1)


def _hours(ts: Column) -> Column:
    """Whole hours since a fixed one."""
    return F.floor(micros_between(ntz_literal(BASE), ts) / F.lit(HOUR_US))


def _hour_start(hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ntz_literal(BASE))


def hourly_arrivals(hd: HelpDesk) -> DataFrame:
    """In-scope arrivals per UTC hour: ``hour_start, n``."""
    hours = _hours(to_zone(F.col("created_at"), hd.config.bucket_tz))
    return in_scope_conversations(hd).groupBy(hours.alias("_hours")).agg(F.count(F.lit(1)).alias("n")).select(
        _hour_start(F.col("_hours")).alias("hour_start"), "n")


def demand_forecast(hd: HelpDesk, horizon_weeks: int = 4, history_weeks: int | None = None, cutoff=None) -> DataFrame:
    """Forecast arrivals per hour for ``horizon_weeks`` weeks of hours starting at ``cutoff``.

    ``cutoff`` defaults to the hour after the latest arrival. The whole history before it is
    used, or its last ``history_weeks`` weeks. Output: ``hour_start, dow, hour, forecast``, one
    row per future hour; none when there is no history.
    """
    arrivals = hourly_arrivals(hd).select(_hours(F.col("hour_start")).alias("at"), "n")
    if cutoff is not None:
        arrivals = arrivals.filter(F.col("at") < _hours(ntz_literal(cutoff)))
    start = F.max("at") + 1 if cutoff is None else F.max(_hours(ntz_literal(cutoff)))
    weeks = F.greatest(F.floor((start - F.min("at")) / 168), F.lit(1))
    weeks = weeks if history_weeks is None else F.least(weeks, F.lit(history_weeks))
    span = arrivals.agg(start.alias("start"), weeks.cast("double").alias("weeks")).select(F.struct("*")).scalar()
    history = arrivals.withColumn("week", F.floor((F.col("at") - span["start"]) / 168)).filter(F.col("week") >= -span["weeks"])
    slot = history.groupBy(F.pmod(F.col("at"), F.lit(168)).alias("slot")).agg((F.sum("n") / F.first(span["weeks"])).alias("_mean"))
    weekly = history.groupBy("week").agg(F.sum("n").cast("double").alias("y"))
    # Weeks without arrivals count as zero; the sums of 1..n and of its squares have closed forms.
    fit = weekly.agg(F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("week")).alias("sxy")).select(F.struct("*")).scalar()
    n = span["weeks"]
    sx, sxx = -n * (n + 1) / 2, n * (n + 1) * (2 * n + 1) / 6
    slope = F.when(n > 1, (n * fit["sxy"] - sx * fit["sy"]) / (n * sxx - sx * sx)).otherwise(F.lit(0.0))
    mean_week = fit["sy"] / n
    future = hd.conversations.sparkSession.range(horizon_weeks * 168).filter(span["start"].isNotNull()).select(
        (span["start"] + F.col("id")).alias("at"), F.floor(F.col("id") / 168).alias("ahead"))
    projected = F.greatest(mean_week + slope * (F.col("ahead") - sx / n), F.lit(0.0))
    hour_start = _hour_start(F.col("at"))
    return future.withColumn("slot", F.pmod(F.col("at"), F.lit(168))).join(slot, "slot", "left").select(
        hour_start.alias("hour_start"), weekday_sunday0(F.to_date(hour_start)).alias("dow"),
        F.pmod(F.col("at"), F.lit(24)).cast("int").alias("hour"),
        F.coalesce(F.col("_mean") * projected / mean_week, F.lit(0.0)).alias("forecast"))
