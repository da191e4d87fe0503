"""Calendar expressions on wall-clock timestamps.

Trip times are ``TIMESTAMP_NTZ``: wall-clock readings with no zone.  Every
expression here works on the wall-clock fields directly (``year``, ``hour``,
``timestamp_diff``, date casts), which Spark evaluates without the session
time zone, so results do not move under a different ``spark.sql.session.timeZone``
or across a daylight-saving change.  ``date_format`` is avoided on purpose: it
routes through the session zone and can shift times that fall in a DST gap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case English weekday names, Sunday first, matching Spark's dayofweek()
# numbering (1 = Sunday ... 7 = Saturday).
WEEKDAYS = ("SUNDAY", "MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY")

_SECONDS_PER_DAY = 86400
_MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_bounds(year: int, month: int | None = None) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open ``[start, end)`` of a calendar year, or of one month of it."""
    if month is None:
        return _dt.datetime(year, 1, 1), _dt.datetime(year + 1, 1, 1)
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    start = _dt.datetime(year, month, 1)
    end = _dt.datetime(year + 1, 1, 1) if month == 12 else _dt.datetime(year, month + 1, 1)
    return start, end


def _ntz_literal(value: _dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_period(ts: Column | str, year: int, month: int | None = None) -> Column:
    """True when ``ts`` lies in the year (or month).

    Written as a range on the raw column, not ``year(ts) = y``, so Catalyst can
    push it into the Parquet scan as ``PushedFilters`` and skip row groups.
    """
    start, end = period_bounds(year, month)
    ts = _col(ts)
    return (ts >= _ntz_literal(start)) & (ts < _ntz_literal(end))


def weekday_name(ts: Column | str) -> Column:
    """Upper-case English weekday of the date of ``ts``, e.g. ``FRIDAY``.

    Built from ``dayofweek`` so that neither the locale nor the session zone
    can change the text.
    """
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return F.element_at(names, F.dayofweek(F.to_date(_col(ts))))


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp."""
    year, month = F.year(_col(ts)), F.month(_col(ts))
    # Common years go without a pattern, which would be read anew for every row.
    common = F.concat(F.substring((year + 10000).cast("string"), 2, 4), F.lit("-"), F.substring((month + 100).cast("string"), 2, 2))
    return F.when(year.between(0, 9999), common).otherwise(F.format_string("%04d-%02d", year, month))


def year_label(ts: Column | str) -> Column:
    """``yyyy`` of a wall-clock timestamp."""
    return F.format_string("%04d", F.year(_col(ts)))


def seconds_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight of the wall-clock time, as a long."""
    ts = _col(ts)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` as wall-clock times.

    No zone and no daylight-saving shift: 01:50 to 03:10 on a DST morning is
    4,800 seconds.  Null when either side is null; may be zero or negative.
    """
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def clock_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds-of-day of ``end`` minus seconds-of-day of ``start``; dates ignored.

    This is how a duration looks when only the time of day is read: 23:50 to
    00:10 gives -85,200.  ``elapsed_seconds - clock_seconds`` is always a
    multiple of 86,400.
    """
    return seconds_of_day(end) - seconds_of_day(start)


def floor_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (towards -inf).

    Computed from the exact microsecond difference with integer arithmetic, so
    fractional received-at times round down even when the difference is
    negative.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND))) / _MICROS_PER_SECOND).cast("long")


SECONDS_PER_DAY = _SECONDS_PER_DAY
