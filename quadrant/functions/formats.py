"""Scalar column functions: dates, labels and scales used by the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_MINUTE = 60_000_000
US_PER_HOUR = 3_600_000_000

# Day zero of the rainfall files' time axis ("days since 1900-12-31").
GRID_ORIGIN = _dt.date(1900, 12, 31)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def offset_to_date(col, origin: _dt.date = GRID_ORIGIN) -> Column:
    """Days since ``origin`` (fractions dropped, noon stamps included) to a
    date: 44561 and 44561.5 are 2023-01-01 for the default origin."""
    return F.date_add(F.lit(origin), F.floor(_c(col)).cast("int"))


def date_label(col) -> Column:
    """Full English month, two-digit day, comma, year: ``January 05, 2023``.
    Spark's datetime formatter is locale-independent (English)."""
    return F.date_format(_c(col), "MMMM dd, yyyy")


def elapsed_hour(col_us) -> Column:
    """Whole hours since the window start for microsecond offsets."""
    return F.floor(_c(col_us) / F.lit(US_PER_HOUR)).cast("bigint")


def duration_label(minutes) -> Column:
    """Truncate a non-negative duration in minutes to whole minutes and print
    it as ``H:MM:00``, prefixed by ``1 day, `` or ``N days, `` from 24 hours
    on: 0.9 -> 0:00:00, 61.9 -> 1:01:00, 1440 -> 1 day, 0:00:00."""
    m = F.floor(_c(minutes)).cast("bigint")
    days = F.floor(m / 1440).cast("bigint")
    rest = m - days * 1440
    clock = F.format_string("%d:%02d:00", F.floor(rest / 60).cast("bigint"), rest % 60)
    return (F.when(days == 1, F.concat(F.lit("1 day, "), clock))
            .when(days > 1, F.concat(days.cast("string"), F.lit(" days, "), clock))
            .otherwise(clock))


def duration_label_us(col_us) -> Column:
    """:func:`duration_label` for integer microseconds, exact."""
    return duration_label(F.floor(_c(col_us) / F.lit(US_PER_MINUTE)))


def sqrt_scale(col, lo: float = 0.0, hi: float = 200.0) -> Column:
    """Clamp to ``[lo, hi]`` and map to ``[0, 1]`` on a square-root scale;
    missing stays missing (``least``/``greatest`` would turn NULL into a
    bound, so the null test comes first)."""
    x = _c(col)
    clamped = F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi)))
    scaled = (F.sqrt(clamped) - F.lit(lo ** 0.5)) / F.lit(hi ** 0.5 - lo ** 0.5)
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")).otherwise(scaled)


def percent_label(prefix: str, value) -> Column:
    """``prefix`` followed by the value with two decimals and ``%``."""
    return F.concat(F.lit(prefix), F.format_string("%.2f%%", _c(value)))
