"""Headline KPIs: service thresholds, the KPI scorecard, daily KPI series and period summaries."""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.config import ReportConfig
from tallydesk.operators import satisfaction, service_times
from tallydesk.operators.satisfaction import in_scope_answers
from tallydesk.operators.scope import first_response_detail, in_scope_conversations
from tallydesk.sources.tables import HelpDesk
from tallydesk.functions.expressions import pct, round_exact, round_half_up, weighted_mean


def sla_thresholds(spark: SparkSession, config: ReportConfig) -> DataFrame:
    """The service thresholds as ``(name, value)`` rows, the table that bands and verdicts refer to."""
    rows = [(k, float(v)) for k, v in asdict(config.thresholds).items()]
    return spark.createDataFrame(rows, "name STRING, value DOUBLE")


def sla_struct(config: ReportConfig) -> Column:
    """The thresholds as one struct literal, in their published order and types."""
    th = asdict(config.thresholds)
    fields = []
    for k, v in th.items():
        fields.append(F.lit(v).cast("double" if isinstance(v, float) else "int").alias(k))
    return F.struct(*fields)


def kpi_scorecard(hd: HelpDesk, daily: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """The report's headline KPIs, each with its target and whether it is met.

    Conversations and survey answers are each scanned once for all their
    counts; CSAT, TFR and TMR come from the rounded daily tables. The one-row
    figures enter as scalar subqueries, so the nine rows cost no join. ``daily`` are the
    daily CSAT, resolution and first-response tables, if the caller has them already.
    """
    cfg = hd.config
    th, tg = cfg.thresholds, cfg.targets
    status = F.col("status")
    conv = in_scope_conversations(hd).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == 1).alias("resolved"),
        F.count_if(~status.eqNullSafe(1)).alias("backlog"),
        F.count_if(F.col("assignee_id").isNull()).alias("unassigned"),
    ).select(F.struct("*")).scalar()
    ratings = F.col("rating")
    answers = in_scope_answers(hd).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ratings.between(4, 5)).alias("positive"),
        F.count_if(ratings <= 3).alias("negative"),
    ).select(F.struct("*")).scalar()
    daily_csat, daily_tmr, daily_tfr = daily or (
        satisfaction.daily_agent_csat(hd),
        service_times.daily_resolution_time(hd),
        service_times.daily_first_response(first_response_detail(hd), cfg.unknown_agent_name),
    )
    csat = daily_csat.agg(
        F.coalesce(round_exact(weighted_mean(F.col("avg_rating"), F.col("n")), 2), F.lit(0.0))
    ).scalar()
    tfr = daily_tfr.agg(_weighted("avg_seconds", "n", 60, 1)).scalar()
    tmr = daily_tmr.agg(_weighted("avg_seconds", "n", 3600, 1)).scalar()
    values = {
        "total_conversations": conv["total"],
        "resolution_pct": pct(conv["resolved"], conv["total"]),
        "csat": csat,
        "positive_pct": pct(answers["positive"], answers["positive"] + answers["negative"]),
        "backlog": conv["backlog"],
        "tfr_minutes": tfr,
        "tmr_hours": tmr,
        "unassigned_pct": pct(conv["unassigned"], conv["total"]),
        "survey_pct": pct(answers["responses"], conv["total"]),
    }
    rules: dict[str, tuple[float | None, str | None]] = {
        "total_conversations": (None, None),
        "resolution_pct": (float(th.res_rate_ok), ">"),
        "csat": (float(th.csat_good), ">"),
        "positive_pct": (float(tg.positive_pct), ">"),
        "backlog": (float(tg.backlog), "<"),
        "tfr_minutes": (float(th.tfr_min), "<"),
        "tmr_hours": (float(th.tmr_h), "<"),
        "unassigned_pct": (float(tg.unassigned_pct), "="),
        "survey_pct": (float(th.survey_rate_ok), ">="),
    }
    one = hd.conversations.sparkSession.range(1).select(*[v.cast("double").alias(k) for k, v in values.items()])
    long = one.unpivot([], list(values), "kpi", "value")
    target = F.col("target")
    value = F.col("value")
    met = None
    for kpi, (t, op) in rules.items():
        if op is None:
            continue
        test = {">": value > target, "<": value < target, "=": value == target, ">=": value >= target}[op]
        met = F.when(F.col("kpi") == kpi, test) if met is None else met.when(F.col("kpi") == kpi, test)
    targets = F.create_map(*[x for k, (t, _) in rules.items() for x in (F.lit(k), F.lit(t).cast("double"))])
    return long.withColumn("target", targets[F.col("kpi")]).select("kpi", "value", "target", met.alias("met"))


def _weighted(mean: str, n: str, divisor: float, places: int) -> Column:
    return round_exact(weighted_mean(F.col(mean), F.col(n)) / F.lit(int(divisor)), places)


def daily_kpi_series(
    volume: DataFrame, csat: DataFrame, resolution: DataFrame, first_response: DataFrame
) -> DataFrame:
    """Headline KPIs per UTC day, each source keeping its own day (creation, answer or event).

    The four daily tables are stacked and grouped once by day, a single
    shuffle instead of three full outer joins.
    """
    parts = [
        volume.select("day", F.col("total").alias("_total"), F.col("resolved").alias("_resolved")),
        csat.select("day", F.col("avg_rating").alias("_csat_m"), F.col("n").alias("_csat_n")),
        first_response.select("day", F.col("avg_seconds").alias("_tfr_m"), F.col("n").alias("_tfr_n")),
        resolution.select("day", F.col("avg_seconds").alias("_tmr_m"), F.col("n").alias("_tmr_n")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy("day").agg(
        F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias("conversations"),
        F.coalesce(F.sum("_resolved"), F.lit(0)).cast("bigint").alias("resolved"),
        _weighted("_csat_m", "_csat_n", 1, 2).alias("csat"),
        _weighted("_tfr_m", "_tfr_n", 60, 1).alias("tfr_minutes"),
        _weighted("_tmr_m", "_tmr_n", 3600, 1).alias("tmr_hours"),
    )


def period_summary(
    volume: DataFrame,
    csat: DataFrame,
    resolution: DataFrame,
    first_response: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    agents: list[str] | None = None,
) -> DataFrame:
    """Volume, resolved, CSAT, TFR and TMR over an inclusive date range and optional agent names.

    ``None`` bounds leave that side open; ``agents=None`` keeps every agent.
    """

    def sliced(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("day") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("day") <= F.lit(end))
        if agents is not None:
            cond = cond & F.col("agent").isin(list(agents))
        return df.filter(cond)

    parts = [
        sliced(volume).select(F.col("total").alias("_total"), F.col("resolved").alias("_resolved")),
        sliced(csat).select(F.col("avg_rating").alias("_csat_m"), F.col("n").alias("_csat_n")),
        sliced(first_response).select(F.col("avg_seconds").alias("_tfr_m"), F.col("n").alias("_tfr_n")),
        sliced(resolution).select(F.col("avg_seconds").alias("_tmr_m"), F.col("n").alias("_tmr_n")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(
        F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("_resolved"), F.lit(0)).cast("bigint").alias("resolved"),
        _weighted("_csat_m", "_csat_n", 1, 2).alias("csat"),
        _weighted("_tfr_m", "_tfr_n", 60, 1).alias("tfr_minutes"),
        _weighted("_tmr_m", "_tmr_n", 3600, 1).alias("tmr_hours"),
    )



# The same reports as SQL statements, for DuckDB.
def _daily_tables_cte() -> str:
    from tallydesk.operators.agents import DAILY_TABLES_CTE

    return DAILY_TABLES_CTE


def _weighted_sql(table: str, divisor: int, places: int, where: str = "TRUE") -> str:
    return f"""(SELECT round((sum(m * n) FILTER (WHERE m IS NOT NULL)
                    / sum(n) FILTER (WHERE m IS NOT NULL) / {divisor})::DECIMAL(28,9), {places})::DOUBLE
             FROM {table} WHERE {where})"""


DAILY_KPI_SERIES_SQL = f"""
WITH {_daily_tables_cte()},
days AS (SELECT day FROM vol UNION SELECT day FROM sat UNION SELECT day FROM tmr UNION SELECT day FROM tfr),
v AS (SELECT day, sum(total) AS t, sum(resolved) AS r FROM vol GROUP BY 1)
SELECT d.day, coalesce(v.t, 0)::BIGINT AS conversations, coalesce(v.r, 0)::BIGINT AS resolved,
       {_weighted_sql('sat', 1, 2, 'sat.day = d.day')} AS csat,
       {_weighted_sql('tfr', 60, 1, 'tfr.day = d.day')} AS tfr_minutes,
       {_weighted_sql('tmr', 3600, 1, 'tmr.day = d.day')} AS tmr_hours
FROM days d LEFT JOIN v USING (day)
"""

PERIOD_SUMMARY_SQL = f"""
WITH {_daily_tables_cte()}
SELECT (SELECT coalesce(sum(total), 0) FROM vol)::BIGINT AS total,
       (SELECT coalesce(sum(resolved), 0) FROM vol)::BIGINT AS resolved,
       {_weighted_sql('sat', 1, 2)} AS csat,
       {_weighted_sql('tfr', 60, 1)} AS tfr_minutes,
       {_weighted_sql('tmr', 3600, 1)} AS tmr_hours
"""

KPI_SCORECARD_SQL = f"""
WITH {_daily_tables_cte()},
cs AS (SELECT count(*) AS total, count(*) FILTER (WHERE status = 1) AS resolved,
              count(*) FILTER (WHERE status IS DISTINCT FROM 1) AS backlog,
              count(*) FILTER (WHERE assignee_id IS NULL) AS unassigned
       FROM support_conversations c
       WHERE NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')),
an AS (SELECT count(*) AS responses, count(*) FILTER (WHERE rating BETWEEN 4 AND 5) AS positive,
              count(*) FILTER (WHERE rating <= 3) AS negative FROM a),
v AS (SELECT cs.total::DOUBLE AS total_conversations,
             CASE WHEN cs.total > 0 THEN round((100.0 * cs.resolved / cs.total)::DECIMAL(28,9), 1)::DOUBLE END
               AS resolution_pct,
             coalesce({_weighted_sql('sat', 1, 2)}, 0)::DOUBLE AS csat,
             CASE WHEN an.positive + an.negative > 0
                  THEN round((100.0 * an.positive / (an.positive + an.negative))::DECIMAL(28,9), 1)::DOUBLE END
               AS positive_pct,
             cs.backlog::DOUBLE AS backlog,
             {_weighted_sql('tfr', 60, 1)} AS tfr_minutes,
             {_weighted_sql('tmr', 3600, 1)} AS tmr_hours,
             CASE WHEN cs.total > 0 THEN round((100.0 * cs.unassigned / cs.total)::DECIMAL(28,9), 1)::DOUBLE END
               AS unassigned_pct,
             CASE WHEN cs.total > 0 THEN round((100.0 * an.responses / cs.total)::DECIMAL(28,9), 1)::DOUBLE END
               AS survey_pct
      FROM cs, an),
l AS (UNPIVOT v ON COLUMNS(*) INTO NAME kpi VALUE value),
t(kpi, target, op) AS (VALUES ('total_conversations', NULL, NULL), ('resolution_pct', 95.0, '>'),
      ('csat', 4.5, '>'), ('positive_pct', 90.0, '>'), ('backlog', 50.0, '<'), ('tfr_minutes', 30.0, '<'),
      ('tmr_hours', 24.0, '<'), ('unassigned_pct', 0.0, '='), ('survey_pct', 15.0, '>='))
SELECT t.kpi, l.value::DOUBLE AS value, t.target::DOUBLE AS target,
       CASE t.op WHEN '>' THEN l.value > t.target WHEN '<' THEN l.value < t.target
                 WHEN '=' THEN l.value = t.target WHEN '>=' THEN l.value >= t.target END AS met
FROM t LEFT JOIN l USING (kpi)
"""
