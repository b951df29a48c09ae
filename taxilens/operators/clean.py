"""Clean trips for reporting: each trip once, and unusable ones set aside with the reasons.

A meter record that was sent several times is one trip. Whether a trip is usable depends
only on its own columns, so Spark applies the rules while it reads the files, and each of the
two tables shuffles its own rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import in_month
from taxilens.operators.breakdowns import REPORT_MONTH, REPORT_YEAR
from taxilens.operators.common import gather
from taxilens.sources.trips import TRIP_COLUMNS

MAX_MILES = 1000.0


def rejection_rules(year: int, month: int) -> dict[str, Column]:
    """Why a trip can't be used, by the name of the reason; none of the conditions is null."""
    miles = F.col("trip_distance")
    rules = {
        "pickup outside the month": ~in_month("pickup_ts", year, month),
        "dropoff not after pickup": ~(F.col("dropoff_ts") > F.col("pickup_ts")),
        "distance missing": miles.isNull() | F.isnan(miles),
        "distance negative": ~F.isnan(miles) & (miles < 0),
        "distance over 1,000 miles": ~F.isnan(miles) & (miles > MAX_MILES),
    }
    # a missing time is no usable time, a missing distance has a reason of its own
    return {name: F.coalesce(rule, F.lit("distance" not in name)) for name, rule in rules.items()}


def count_records(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> tuple[int, int]:
    """How many records are usable and how many are not, from one pass over the trips."""
    rejected = F.greatest(*rejection_rules(year, month).values())
    return tuple(trips.agg(F.count_if(~rejected), F.count_if(rejected)).first())


def _once(trips: DataFrame, records: int | None) -> DataFrame:
    """Each trip once, with ``copies``, the number of records that were this trip."""
    together = gather(trips, *TRIP_COLUMNS, count=records)
    return together.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def clean_trips(
    trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH, records: int | None = None
) -> DataFrame:
    """The usable trips of a month, each once, with the number of its records as ``copies``.

    Refunds, unknown zones and missing values other than the distance are no reason to
    reject a trip. ``records`` is the number of usable records; without it they are counted.
    """
    rules = list(rejection_rules(year, month).values())
    # the month by itself is a filter that files of other months are skipped by
    return _once(trips.where(in_month("pickup_ts", year, month) & ~F.greatest(*rules)), records)


def rejected_trips(
    trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH, records: int | None = None
) -> DataFrame:
    """The trips that ``clean_trips`` leaves out, each once, with ``copies`` and all ``reasons``.

    Copies of clean and rejected trips together add up to the records. ``records`` is the
    number of rejected records; without it they are counted.
    """
    rules = rejection_rules(year, month)
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return _once(trips.where(F.greatest(*rules.values())), records).withColumn("reasons", reasons)
