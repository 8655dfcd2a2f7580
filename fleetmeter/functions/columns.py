"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay inside
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
SECONDS_PER_DAY = 86_400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (the division is never evaluated at 0)."""
    n, d = col(num), col(den)
    return F.when(d != 0, n / d)


def window_start_ms(ts: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding epoch-millisecond `ts`."""
    t = col(ts)
    return t - F.pmod(t, F.lit(size_ms))


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(col(ms))


def utc_hour_start_ms(ms: str | Column) -> Column:
    """Epoch milliseconds truncated to the UTC hour, independent of the session time zone."""
    return window_start_ms(ms, MS_PER_HOUR)


def utc_date_text(epoch_seconds: str | Column) -> Column:
    """'yyyy-MM-dd' of an epoch-second instant in UTC, independent of the session time zone."""
    days = F.floor(col(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def utc_hour_of_day(epoch_seconds: str | Column) -> Column:
    return F.floor(F.pmod(col(epoch_seconds), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_datetime_text(epoch_seconds: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an epoch-second instant in UTC."""
    s = F.pmod(col(epoch_seconds).cast("long"), F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(s / 3600).cast("int"),
        F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int"),
        F.pmod(s, F.lit(60)).cast("int"),
    )
    return F.concat_ws(" ", utc_date_text(epoch_seconds), clock)


def clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def is_outside(c: str | Column, lo: float, hi: float) -> Column:
    """True below lo, above hi or NaN; NULL stays NULL (not a violation)."""
    x = col(c)
    return (x < lo) | (x > hi) | F.isnan(x)
