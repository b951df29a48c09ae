"""Column-level building blocks shared by every operator.

All helpers return ``pyspark.sql.Column`` expressions built from built-in
Spark functions, so they stay inside whole-stage code generation and never
call back into Python.
"""

from taxilens.functions.time import (
    dropoff_date,
    dropoff_hour,
    duration_seconds,
    hour_start,
    in_month,
    pickup_date,
    pickup_hour,
    time_of_day_key,
    wall_clock_instant,
    wall_clock_literal,
    wall_clock_of,
    weekday_name,
    weekday_name_of,
    weekday_num,
)
from taxilens.functions.values import (
    is_long_trip,
    location_key,
    longer_than,
    strict_date,
    zero_if_missing,
)

__all__ = [
    "dropoff_date",
    "dropoff_hour",
    "duration_seconds",
    "hour_start",
    "in_month",
    "is_long_trip",
    "location_key",
    "longer_than",
    "pickup_date",
    "pickup_hour",
    "strict_date",
    "time_of_day_key",
    "wall_clock_instant",
    "wall_clock_literal",
    "wall_clock_of",
    "weekday_name",
    "weekday_name_of",
    "weekday_num",
    "zero_if_missing",
]
