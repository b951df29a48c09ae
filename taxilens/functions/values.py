"""Value rules shared by operators: missing keys, missing measures, strict dates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_TRIP_MILES = 17.0


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_key(c: str | Column) -> Column:
    """Zone join key of a trip: the location id, with null mapped to 0."""
    return F.coalesce(_c(c).cast("int"), F.lit(0))


def zero_if_missing(c: str | Column) -> Column:
    """A double measure with null and NaN replaced by 0.0."""
    v = _c(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def longer_than(miles: float, c: str | Column = "trip_distance") -> Column:
    """Distance strictly above ``miles``; NaN counts as larger than every number.

    Spark already orders NaN above all numbers, but Parquet row-group
    statistics leave NaN out, so a bare ``> miles`` pushed into the scan can
    skip a row group whose only long value is NaN. The explicit NaN term
    keeps the predicate out of the scan and the rows in the result.
    """
    d = _c(c)
    return (d > F.lit(float(miles))) | F.isnan(d)


def is_long_trip(miles: float = LONG_TRIP_MILES) -> Column:
    """Distance strictly above ``miles`` (17 by default); NaN qualifies."""
    return longer_than(miles)


_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "d": "[0-9]{1,2}",
}


def _pattern_regex(pattern: str) -> str:
    out, i = [], 0
    while i < len(pattern):
        for token in ("yyyy", "MM", "dd", "M", "d"):
            if pattern.startswith(token, i):
                out.append(_FIELD_PATTERNS[token])
                i += len(token)
                break
        else:
            out.append(re.escape(pattern[i]))
            i += 1
    return "^" + "".join(out) + "$"


def strict_date(c: str | Column, pattern: str = "M/d/yyyy") -> Column:
    """Parse text as a date only if it is exactly ``pattern`` and a real calendar day.

    The text must match the pattern's shape with no blanks, and the day must
    exist (``2/30/2024`` gives null). Anything else yields null instead of an
    error, also under ANSI mode.
    """
    text = _c(c)
    return F.when(text.rlike(_pattern_regex(pattern)), F.try_to_date(text, pattern))
