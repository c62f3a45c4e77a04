"""Approximate aggregates for very large histories: percentiles and distinct counts in one pass.

Both use Spark's mergeable sketches (Greenwald-Khanna quantile summaries and
HyperLogLog++), which combine partial results per partition, so a hot agent
or day never concentrates raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import bucket_day
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.operators.service_times import resolution_events
from tallydesk.sources.tables import HelpDesk

# Quantile summaries sized for a rank error well under 1% of the population.
PERCENTILE_ACCURACY = 10_000


def _exploded(df: DataFrame, keys: list[str], value: str, ps: list[float]) -> DataFrame:
    qs = F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in ps]), PERCENTILE_ACCURACY)
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(qs.alias("_q"), F.count(value).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"), F.col("_q").alias("seconds"))
    return agg.select(*keys, "n", F.explode(pairs).alias("_p")).select(
        *keys, F.col("_p.percentile").alias("percentile"), F.col("_p.seconds").cast("double").alias("seconds"), "n"
    )


def first_response_percentiles(first_responses: DataFrame, ps: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median and tail of first human response seconds over all answered in-scope conversations."""
    return _exploded(first_responses, [], "first_response_seconds", list(ps)).select("percentile", "seconds")


def resolution_time_percentiles(hd: HelpDesk, ps: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of resolution seconds per credited agent, with the exact value count."""
    return _exploded(resolution_events(hd), ["agent"], "value", list(ps)).select("agent", "percentile", "seconds", "n")


def daily_distinct_contacts(hd: HelpDesk, relative_sd: float = 0.01) -> DataFrame:
    """Distinct customers per UTC creation day, estimated by HyperLogLog++, with the exact conversation count."""
    conv = in_scope_conversations(hd).filter(F.col("contact_id").isNotNull())
    return conv.groupBy(bucket_day(F.col("created_at"), hd.config.bucket_tz).alias("day")).agg(
        F.approx_count_distinct("contact_id", relative_sd).cast("double").alias("contacts_estimate"),
        F.count(F.lit(1)).alias("conversations"),
    )
