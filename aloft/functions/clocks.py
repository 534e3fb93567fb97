"""Clock arithmetic on ``hhmm`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hhmm_minutes(c: str | Column) -> Column:
    """``t div 100 * 60 + t mod 100`` for any clock value, as an int."""
    t = _col(c)
    return (F.floor(t / 100) * 60 + F.pmod(t, F.lit(100))).cast("int")


def clock_to_minutes(c: str | Column) -> Column:
    """Minutes after midnight of an ``hhmm`` clock, converted without a range check.

    A value above 99 becomes ``(t div 100) * 60 + t mod 100``; anything else,
    zero and negatives included, stays as it is. So 2400 gives 1440, 175 gives
    135 and 2530 gives 1530. Null stays null. The result is an int.
    """
    t = _col(c)
    return F.when(t > 99, (F.floor(t / 100) * 60 + t % 100).cast("int")).otherwise(t.cast("int"))


def is_clock_anomaly(c: str | Column) -> Column:
    """True for a non-null ``hhmm`` value that cannot be a time of day.

    0..2400 are accepted (2400 is midnight) as long as the minutes are 0..59.
    """
    t = _col(c)
    return (t < 0) | (t > 2400) | (t % 100 > 59)


def flight_date(year: str | Column = "year", month: str | Column = "month",
                day: str | Column = "day_of_month") -> Column:
    """The calendar date of a flight from its year, month and day columns; null if there is no such day."""
    y, m, d = _col(year), _col(month), _col(day)
    date = F.date_add(F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1))), F.when(d.between(1, 31), d - 1))
    return F.when(F.month(date) == m, date)


def utc_time_on_date(date: Column, minutes: Column) -> Column:
    """A UTC timestamp: ``date`` at 00:00 UTC plus ``minutes``, with no roll-over check."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400 + minutes.cast("bigint") * 60)


def scheduled_hour(c: str | Column = "crs_dep_time") -> Column:
    """Scheduled hour of an ``hhmm`` clock, ``t div 100``, with 24 read as 0."""
    h = F.floor(_col(c) / 100).cast("int")
    return F.when(h == 24, F.lit(0)).otherwise(h)
