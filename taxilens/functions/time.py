"""Wall-clock time expressions over zone-less (``timestamp_ntz``) trip times.

Trip times are meter wall-clock readings. Every expression here works on
``timestamp_ntz`` values directly, so no session time zone or daylight-saving
rule ever shifts them: ``unix_timestamp`` of a zone-less value counts seconds
as if the wall clock were UTC, and ``hour``/``dayofweek`` read the fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "pickup_ts"
DROPOFF = "dropoff_ts"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Whole seconds from pickup to dropoff, each time truncated to the second.

    The result may be zero or negative; meter glitches are kept, not cleaned.
    """
    return F.unix_timestamp(_c(dropoff)) - F.unix_timestamp(_c(pickup))


def pickup_hour() -> Column:
    return F.hour(PICKUP)


def dropoff_hour() -> Column:
    return F.hour(DROPOFF)


def pickup_date() -> Column:
    return F.to_date(PICKUP)


def dropoff_date() -> Column:
    return F.to_date(DROPOFF)


# English weekday names in the order of ``dayofweek`` (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def weekday_name(c: str | Column = DROPOFF) -> Column:
    """English weekday name, ``Sunday`` ... ``Saturday``.

    Looked up from the weekday number rather than formatted, so no time-zone
    conversion is involved.
    """
    return weekday_name_of(weekday_num(c))


def weekday_name_of(num: Column) -> Column:
    """English weekday name of a weekday number (1 = Sunday)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), num)


def weekday_num(c: str | Column = DROPOFF) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_c(c))


# Bits of the packed time-of-day key given to the day number (days since
# 1970-01-01, offset so that any date within about 2,800 years is positive).
_DAY_BITS = 21
_DAY_OFFSET = 1 << 20


def time_of_day_key(c: str | Column) -> Column:
    """A 64-bit key ordering timestamps by time of day, then by full timestamp.

    Microseconds since midnight (under 2^37) fill the high bits and the day
    number the low 21 bits, so equal times of day are ordered by date, which
    is the order of the full timestamps. A plain ``long`` keeps ``min_by`` /
    ``max_by`` in code-generated hash aggregation. Null in, null out.

    Whole seconds come from ``unix_timestamp``, which reads a zone-less time
    without any zone rule. The microseconds within the second come from the
    value as a zoned timestamp: zone offsets are whole seconds, so that part
    is never shifted, and everything stays in long arithmetic.
    """
    ts = _c(c)
    secs = F.unix_timestamp(ts)
    micros_of_day = F.pmod(secs, F.lit(86400)) * F.lit(1_000_000) + F.pmod(
        F.unix_micros(ts.cast("timestamp")), F.lit(1_000_000)
    )
    day = F.floor(secs / F.lit(86400)).cast("long") + F.lit(_DAY_OFFSET)
    return F.shiftleft(micros_of_day, _DAY_BITS) + day


def wall_clock_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    Built from its text, so neither the session time zone nor the Python
    process's zone moves it (a Python ``datetime`` passed to ``lit`` would
    become a zoned timestamp first).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_month(c: str | Column, year: int, month: int) -> Column:
    """Half-open ``[first of month, first of next month)`` test on a wall-clock time.

    Written as a range on the raw column so Parquet min/max statistics can
    skip row groups (the predicate reaches the scan as ``PushedFilters``).
    """
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    ts = _c(c)
    return (ts >= wall_clock_literal(start)) & (ts < wall_clock_literal(end))


_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def wall_clock_instant(c: str | Column) -> Column:
    """A zoned timestamp whose UTC reading equals the zone-less wall-clock time.

    Event-time features (watermarks, ``window``) need zoned timestamps.
    Mapping wall-clock time to the instant that reads the same in UTC keeps
    every window aligned to wall-clock hours whatever the session zone is.
    Precision is one second.
    """
    return F.timestamp_seconds(F.unix_timestamp(_c(c)))


def wall_clock_of(instant: str | Column) -> Column:
    """Inverse of :func:`wall_clock_instant`: the UTC reading as ``timestamp_ntz``."""
    secs = F.unix_seconds(_c(instant))
    days = F.floor(secs / F.lit(86400)).cast("int")
    rest = (secs - days.cast("long") * F.lit(86400)).cast("int")
    return wall_clock_literal(_EPOCH_NTZ) + F.make_dt_interval(days=days, secs=rest)


def hour_start(c: str | Column) -> Column:
    """The wall-clock hour a time falls in, as ``timestamp_ntz`` (no zone shift)."""
    ts = _c(c)
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def wall_clock_micros(c: str | Column) -> Column:
    """Microseconds since 1970 of a zone-less time, free of any time-zone rule."""
    ts = _c(c)
    within = F.pmod(F.unix_micros(ts.cast("timestamp")), F.lit(1_000_000))
    return F.unix_timestamp(ts) * F.lit(1_000_000) + within
