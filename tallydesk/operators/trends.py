"""Trends over the hourly arrival table: months, growth, hours of day, weekdays and demand bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.expressions import EXACT, round_half_up


def _ranked(totals: DataFrame, key: str) -> DataFrame:
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(key)))
    return totals.select(key, "n", rank.alias("rank"))


def monthly_volume(hourly: DataFrame) -> DataFrame:
    """In-scope conversations per calendar month; rank 1 is the peak, ties to the earlier month."""
    totals = hourly.groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("n").cast("bigint").alias("n"))
    return _ranked(totals, "month")


def volume_growth(monthly: DataFrame, base_month: dt.date | None = None) -> DataFrame:
    """Each month's volume and its growth in percent over a base month, by default the first one."""
    if base_month is None:
        base_n = F.first("n").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    else:
        base_n = F.max(F.when(F.col("month") == F.lit(base_month), F.col("n"))).over(Window.partitionBy())
    growth = round_half_up(F.lit(100) * (F.try_divide(F.col("n").cast(EXACT), base_n.cast(EXACT)) - 1), 1)
    return monthly.select("month", "n", growth.alias("growth_pct"))


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Arrivals per UTC hour of day over the whole period; rank 1 the busiest, ties to the lower hour."""
    totals = hourly.groupBy("hour").agg(F.sum("n").cast("bigint").alias("n"))
    return _ranked(totals, "hour")


def weekday_profile(hourly: DataFrame) -> DataFrame:
    """Arrivals per UTC weekday (Sunday 0); rank 1 the busiest, ties to the lower weekday."""
    totals = hourly.groupBy("dow").agg(F.sum("n").cast("bigint").alias("n"))
    return _ranked(totals, "dow")


def demand_bands(profile: DataFrame, idle_below: int = 10, peak_factor: float = 2.0) -> DataFrame:
    """Runs of consecutive peak or idle hours of the day; runs do not wrap past midnight.

    An hour is ``peak`` when its count is at least ``peak_factor`` times the
    mean over all 24 hours (and above zero), else ``idle`` when under
    ``idle_below``. Hours without arrivals count as 0.
    """
    hours = profile.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    full = hours.join(profile.select("hour", "n"), "hour", "left").select(
        "hour", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    mean = F.sum("n").over(Window.partitionBy()).cast(EXACT) / F.lit(24)
    n = F.col("n")
    band = F.when((n.cast(EXACT) >= F.lit(peak_factor).cast(EXACT) * mean) & (n > 0), "peak").when(n < idle_below, "idle")
    banded = full.withColumn("band", band).filter(F.col("band").isNotNull())
    run = F.col("hour") - F.row_number().over(Window.partitionBy("band").orderBy("hour"))
    return (
        banded.withColumn("_run", run)
        .groupBy("band", "_run")
        .agg(F.min("hour").alias("from_hour"), F.max("hour").alias("to_hour"), F.sum("n").cast("bigint").alias("n"))
        .select("band", "from_hour", "to_hour", "n")
    )


# The same reports as SQL statements, for DuckDB.
_HOURLY_CTE = """h AS (SELECT CAST(created_at AS DATE) AS day, hour(created_at) AS hour,
                  dayofweek(CAST(created_at AS DATE)) AS dow, count(*) AS n
           FROM support_conversations
           WHERE NOT list_contains(string_split(coalesce(cached_label_list, ''), ','), 'finalizar-silencioso')
           GROUP BY 1, 2, 3)"""

MONTHLY_VOLUME_SQL = f"""
WITH {_HOURLY_CTE}, mo AS (SELECT date_trunc('month', day)::DATE AS month, sum(n) AS n FROM h GROUP BY 1)
SELECT month, n::BIGINT AS n, row_number() OVER (ORDER BY n DESC, month)::INT AS rank FROM mo
"""

VOLUME_GROWTH_SQL = f"""
WITH {_HOURLY_CTE}, mo AS (SELECT date_trunc('month', day)::DATE AS month, sum(n) AS n FROM h GROUP BY 1)
SELECT month, n::BIGINT AS n,
       round((100 * (n::DECIMAL(28,9) / first_value(n) OVER (ORDER BY month) - 1))::DECIMAL(28,9), 1)::DOUBLE
         AS growth_pct
FROM mo
"""

HOURLY_PROFILE_SQL = f"""
WITH {_HOURLY_CTE}, t AS (SELECT hour, sum(n) AS n FROM h GROUP BY 1)
SELECT hour::INT AS hour, n::BIGINT AS n, row_number() OVER (ORDER BY n DESC, hour)::INT AS rank FROM t
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {_HOURLY_CTE}, t AS (SELECT dow, sum(n) AS n FROM h GROUP BY 1)
SELECT dow::INT AS dow, n::BIGINT AS n, row_number() OVER (ORDER BY n DESC, dow)::INT AS rank FROM t
"""

DEMAND_BANDS_SQL = f"""
WITH {_HOURLY_CTE},
t AS (SELECT hour, sum(n) AS n FROM h GROUP BY 1),
full_day AS (SELECT g.hour::INT AS hour, coalesce(t.n, 0) AS n FROM range(24) g(hour) LEFT JOIN t ON t.hour = g.hour),
b AS (SELECT hour, n, CASE WHEN n::DECIMAL(28,9) >= 2.0 * (sum(n) OVER ())::DECIMAL(28,9) / 24 AND n > 0 THEN 'peak'
                           WHEN n < 10 THEN 'idle' END AS band FROM full_day),
r AS (SELECT *, hour - row_number() OVER (PARTITION BY band ORDER BY hour) AS grp FROM b WHERE band IS NOT NULL)
SELECT band, min(hour)::INT AS from_hour, max(hour)::INT AS to_hour, sum(n)::BIGINT AS n FROM r GROUP BY band, grp
"""
