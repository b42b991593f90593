"""Scalar column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Drop leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c), F.lit(" "))


def minute_index(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to a zone-less timestamp, seconds dropped.

    Built from the wall-clock fields, so the session time zone never matters.
    """
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * MINUTES_PER_DAY
        + F.hour(t).cast("bigint") * 60
        + F.minute(t).cast("bigint")
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end; NULL when either is NULL."""
    return minute_index(end) - minute_index(start)


def percent(part: Column | str, total: Column | str) -> Column:
    """100 x part / total, computed exactly and rounded half up to two places.

    DECIMAL(5,2); NULL when total is 0 or NULL.
    """
    p, t = _col(part), _col(total)
    exact = p.cast("decimal(20,0)") * F.lit(100) / t.cast("decimal(20,0)")
    return F.when(t != 0, F.round(exact, 2).cast("decimal(5,2)"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def wall_clock(moment: datetime) -> Column:
    """``moment`` as a timestamp without time zone, the same in every session time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
