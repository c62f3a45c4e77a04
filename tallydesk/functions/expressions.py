"""Column-level building blocks, all Spark built-ins so they stay inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.config import ReportConfig

# Decimal type used for exact means and rounding half away from zero.
EXACT = "decimal(28,9)"
COUNT_DEC = "decimal(20,0)"

# Status codes of a conversation, in code order.
STATUS_NAMES = {0: "open", 1: "resolved", 2: "pending", 3: "snoozed"}
# Message type codes, in code order.
MESSAGE_TYPE_NAMES = {0: "incoming", 1: "outgoing", 2: "activity", 3: "template"}


def label_tokens(labels: Column) -> Column:
    """Split a label list on ',' with no trimming; NULL gives one empty token."""
    return F.split(F.coalesce(labels, F.lit("")), ",")


def in_scope(config: ReportConfig, labels: Column | None = None) -> Column:
    """True unless a token of the label list equals the excluded label.

    Tokens are compared untrimmed by default, so ``'a, x'`` stays in scope;
    ``config.trim_labels`` compares trimmed tokens. NULL and empty lists are in scope.
    """
    labels = F.col("cached_label_list") if labels is None else labels
    excluded = F.lit(config.excluded_label)
    tokens = label_tokens(labels)
    if config.trim_labels:
        return ~F.exists(tokens, lambda t: F.trim(t) == excluded)
    return ~F.array_contains(tokens, excluded)


def decode(code: Column, names: dict[int, str]) -> Column:
    """Code to its name; unknown codes become their decimal digits and NULL becomes 'None'."""
    expr = None
    for value, name in names.items():
        expr = F.when(code == value, F.lit(name)) if expr is None else expr.when(code == value, F.lit(name))
    return F.coalesce(expr, code.cast("string"), F.lit("None"))


def decode_status(code: Column) -> Column:
    return decode(code, STATUS_NAMES)


def decode_message_type(code: Column) -> Column:
    return decode(code, MESSAGE_TYPE_NAMES)


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero on a decimal, returned as double."""
    return F.round(value.cast(EXACT), places).cast("double")


def round_exact(value: Column, places: int) -> Column:
    """Round a decimal half away from zero in one step, returned as double."""
    return F.round(value, places).cast("double")


def exact_mean(value: Column) -> Column:
    """Mean of the non-NULL values, computed on decimals so it does not depend on row order."""
    return F.avg(value.cast(EXACT))


def mean_parts(value: Column, prefix: str) -> list[Column]:
    """Partial aggregates of a mean: decimal sum and count of the non-NULL values."""
    return [
        F.sum(value.cast(EXACT)).alias(f"{prefix}_sum"),
        F.count(value).alias(f"{prefix}_n"),
    ]


def merged_mean(prefix: str) -> Column:
    """Aggregate that merges :func:`mean_parts` rows into the exact mean; NULL when no value."""
    return F.try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_n").cast(COUNT_DEC))


def weighted_mean(mean: Column, n: Column) -> Column:
    """Aggregate: ``sum(mean * n) / sum(n)`` over rows whose mean is not NULL; NULL when none."""
    has = mean.isNotNull()
    num = F.sum(F.when(has, mean.cast(EXACT) * n.cast(COUNT_DEC)))
    den = F.sum(F.when(has, n.cast(COUNT_DEC)))
    # These types leave the quotient 17 decimals, so that a later rounding is the only one.
    return F.try_divide(num.cast("decimal(30,9)"), den.cast("decimal(15,0)"))


def pct(num: Column, den: Column, places: int = 1) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL."""
    return round_half_up(F.try_divide(num.cast(COUNT_DEC) * F.lit(100), den.cast(COUNT_DEC)), places)


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds from ``start`` to ``end`` with microsecond fractions, as a decimal.

    The difference of two wall-clock timestamps is taken as an interval, so it
    never passes through the session time zone and its daylight-saving rules.
    """
    return (end - start).cast("interval second").cast("decimal(28,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Elapsed whole microseconds from ``start`` to ``end``, zone-free like :func:`seconds_between`."""
    return (seconds_between(start, end) * F.lit(1_000_000)).cast("bigint")


def ntz_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal holding UTC; aware values are converted to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def bucket_day(ts: Column, zone: str = "UTC") -> Column:
    """Calendar day of a UTC wall-clock timestamp as seen in ``zone``."""
    return F.to_date(to_zone(ts, zone))


def to_zone(ts: Column, zone: str) -> Column:
    """UTC wall-clock timestamp shown in ``zone``; honours past daylight-saving rules."""
    if zone in ("UTC", "Etc/UTC"):
        return ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def weekday_sunday0(day: Column) -> Column:
    """Weekday with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(day) - 1
