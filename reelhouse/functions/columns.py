"""Column expressions shared by the dimensional models and reports.

Every helper returns a built-in Spark ``Column`` so that the expressions stay
inside whole-stage code generation and day filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace trimmed from both ends of e-mail addresses and titles.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: str | Column) -> Column:
    """Calendar day (wall clock) of a timestamp; NULL stays NULL."""
    return F.to_date(_col(c))


def falls_on(c: str | Column, first: dt.date, last: dt.date | None = None) -> Column:
    """True when the timestamp's calendar day lies in ``[first, last]``.

    ``last`` defaults to ``first``. NULL never matches. Catalyst rewrites the
    date cast into a timestamp range, which Parquet uses to skip row groups.
    """
    last = first if last is None else last
    if isinstance(first, dt.datetime) or isinstance(last, dt.datetime):
        raise TypeError("day filters take dates, not timestamps")
    return day_of(c).between(F.lit(first), F.lit(last))


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` integer key of a date or timestamp; NULL stays NULL."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the day of a date or timestamp."""
    return F.date_trunc("week", F.to_date(_col(c))).cast("date")


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in microseconds (long)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in hours, as a double."""
    return micros_between(later, earlier).cast("double") / F.lit(3_600_000_000.0)


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in minutes, as a double."""
    return micros_between(later, earlier).cast("double") / F.lit(60_000_000.0)


def with_default(c: str | Column, value) -> Column:
    """Replace NULL with a literal default."""
    return F.coalesce(_col(c), F.lit(value))


def as_flag(c: str | Column) -> Column:
    """Boolean flag: 0 is false, any other number true, NULL stays NULL."""
    return _col(c).cast("boolean")


def join_array(c: str | Column, sep: str = ", ") -> Column:
    """Join a string array in order, skipping NULL elements; NULL gives ''."""
    return F.coalesce(F.concat_ws(sep, _col(c)), F.lit(""))


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def email_key(c: str | Column) -> Column:
    """Normalised e-mail: edges stripped, lower case; empty becomes NULL."""
    k = F.lower(strip_edges(c))
    return F.when(k != "", k)


def title_key(c: str | Column) -> Column:
    """Normalised title: edges stripped, upper case."""
    return F.upper(strip_edges(c))


def run_date(year: str = "exec_year", month: str = "exec_month", day: str = "exec_day") -> Column:
    """Date assembled from the lake's run-date partition columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def wall_clock(moment: dt.datetime) -> Column:
    """A point in local time as a literal that no session time zone shifts."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")
