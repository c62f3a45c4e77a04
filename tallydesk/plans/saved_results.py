"""Daily result tables saved once, from which date ranges and agents are then answered without the sources.

The tables are partitioned by month, so a range reads only the folders of its months, and
saved together, so an answer never combines two runs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import weighted_mean
from tallydesk.operators import satisfaction, scope, service_times, volume
from tallydesk.operators import kpis
from tallydesk.plans.storage import commit_run, committed_run, new_run_id, read_run, write_version
from tallydesk.sources.tables import HelpDesk

_TIMES = "day date, agent string, event string, avg_seconds double, n bigint, month int"
#: The saved tables and their columns; ``month`` is the partition.
DAILY_RESULTS = {
    "daily_agent_volume": "day date, agent string, total bigint, resolved bigint, month int",
    "daily_agent_csat": "day date, agent string, avg_rating double, n bigint, month int",
    "daily_resolution_time": _TIMES,
    "daily_first_response": _TIMES,
}


def save_daily_results(hd: HelpDesk, out_dir: str) -> None:
    """Save the four daily tables, whole and unfiltered, as a new version under ``<out_dir>/<name>/``."""
    run_id = new_run_id()
    first = service_times.daily_first_response(scope.first_response_detail(hd), hd.config.unknown_agent_name)
    tables = (volume.daily_agent_volume(hd), satisfaction.daily_agent_csat(hd), service_times.daily_resolution_time(hd), first)
    for name, table in zip(DAILY_RESULTS, tables, strict=True):
        by_month = table.withColumn("month", _month(F.col("day"))).repartition("month")
        write_version(by_month, f"{out_dir.rstrip('/')}/{name}", run_id, partition_by=("month",))
    commit_run(hd.users.sparkSession, out_dir, run_id)


def has_daily_results(spark: SparkSession, out_dir: str) -> bool:
    return committed_run(spark, out_dir, DAILY_RESULTS) is not None


def _month(day: Column) -> Column:
    """A day's month as a number such as 202501."""
    return F.year(day) * 100 + F.month(day)


def read_daily_results(
    spark: SparkSession, out_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> tuple[DataFrame, ...]:
    """The newest saved tables in the order of :data:`DAILY_RESULTS`, with the days of an inclusive range."""
    chosen = F.lit(True)
    if start is not None:
        chosen = chosen & (F.col("month") >= 100 * start.year + start.month) & (F.col("day") >= F.lit(start))
    if end is not None:
        chosen = chosen & (F.col("month") <= 100 * end.year + end.month) & (F.col("day") <= F.lit(end))
    tables = read_run(spark, out_dir, DAILY_RESULTS)
    return tuple(tables[name].filter(chosen).drop("month") for name in DAILY_RESULTS)


def saved_period_summary(
    spark: SparkSession, out_dir: str, start: dt.date | None = None, end: dt.date | None = None, agents: list[str] | None = None
) -> DataFrame:
    """:func:`tallydesk.operators.kpis.period_summary` from saved tables."""
    return kpis.period_summary(*read_daily_results(spark, out_dir, start, end), agents=agents)


def saved_results_by_agent(
    spark: SparkSession, out_dir: str, start: dt.date | None = None, end: dt.date | None = None, agents: list[str] | None = None
) -> DataFrame:
    """Volume, resolved, satisfaction and times per agent name over an inclusive range of days, from saved tables.

    ``None`` leaves a side of the range open or keeps every agent. Means are not rounded further.
    """
    chosen = F.lit(True) if agents is None else F.col("agent").isin(list(agents))
    vol, csat, resolution, first = (table.filter(chosen) for table in read_daily_results(spark, out_dir, start, end))
    parts = [
        vol.select("agent", "total", "resolved"),
        csat.select("agent", F.col("avg_rating").alias("_csat"), F.col("n").alias("_csat_n")),
        first.select("agent", F.col("avg_seconds").alias("_tfr"), F.col("n").alias("_tfr_n")),
        resolution.select("agent", F.col("avg_seconds").alias("_tmr"), F.col("n").alias("_tmr_n")),
    ]

    def mean(name: str, divisor: int) -> Column:
        return weighted_mean(F.col(name), F.col(f"{name}_n")).cast("double") / F.lit(divisor)

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("agent").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("resolved"), F.lit(0)).cast("bigint").alias("resolved"),
        mean("_csat", 1).alias("csat"), mean("_tfr", 60).alias("tfr_minutes"), mean("_tmr", 3600).alias("tmr_hours"))
