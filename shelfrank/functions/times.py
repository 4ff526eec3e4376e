"""Timestamp arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    return ((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - _EPOCH) // timedelta(
        microseconds=1
    )


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def max_timestamp_subquery(df: DataFrame, time: str = "ts") -> Column:
    """Return the latest timestamp in ``df`` as a scalar subquery."""
    return df.agg(F.max(time)).scalar()


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, clamped on 64-bit overflow (about 292,000 years)."""
    start = F.unix_micros(start)
    end = F.unix_micros(end)
    return F.coalesce(
        F.try_subtract(end, start),
        F.when(end > start, 2**63 - 1).when(end < start, 1 - 2**63),
    )


def period_number(time: Column | str, period_micros: int) -> Column:
    """Return the index of the period containing ``time``: its epoch microseconds floor-divided by ``period_micros``."""
    micros = F.unix_micros(time)
    return F.call_function("div", micros, F.lit(period_micros)) - (
        micros % period_micros < 0
    ).cast("int")


def period_start(time: Column | str, period_micros: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned period of length ``period_micros``."""
    return F.timestamp_micros(period_number(time, period_micros) * period_micros)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def format_iso_timestamp(time: Column | str) -> Column:
    """Format a timestamp as an ISO string in UTC with no offset, omitting fractional seconds when they are zero."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))


def second_stamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in UTC, for use in file names."""
    return F.translate(F.substring(format_iso_timestamp(time), 1, 19), "T-:", "_")


def decay_weight(age_micros: Column, half_life_days: float) -> Column:
    """Compute an exponential decay weight: 1 at age 0, halving every ``half_life_days``."""
    return F.pow(F.lit(2.0), -(age_micros / DAY) / half_life_days)
