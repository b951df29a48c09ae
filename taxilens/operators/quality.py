"""Feed-quality reports: how much meter dirt each service's export carries.

Meter exports contain refunds, clock glitches, odometer glitches, missing
values and records sent twice. These reports measure that dirt instead of
silently cleaning it, so the other reports can be read with it in mind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import duration_seconds, in_month
from taxilens.operators.breakdowns import REPORT_MONTH, REPORT_YEAR
from taxilens.operators.common import per_service, record_fingerprint, sort_bounded
from taxilens.sources.trips import TRIP_COLUMNS

LONG_DURATION_HOURS = 12
IMPLAUSIBLE_MILES = 500.0
TOTAL_TOLERANCE = 0.01
UNKNOWN_ZONES = (264, 265)

# Money columns that make up the amount charged.
CHARGE_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "ehail_fee",
)


def _zone_unknown(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).isin(*UNKNOWN_ZONES)


def _issues(year: int, month: int) -> dict[str, Column]:
    dur = duration_seconds()
    dist = F.col("trip_distance")
    amounts = [F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_PARTS]
    parts = sum(amounts[1:], amounts[0])
    return {
        "dropoff_before_pickup": dur < 0,
        "zero_duration": dur == 0,
        "duration_over_12_hours": dur > LONG_DURATION_HOURS * 3600,
        "pickup_outside_month": ~in_month("pickup_ts", year, month),
        "missing_or_nan_distance": dist.isNull() | F.isnan(dist),
        "zero_distance": dist == 0,
        "implausible_distance": (dist > IMPLAUSIBLE_MILES) & ~F.isnan(dist),
        "negative_fare": F.col("fare_amount") < 0,
        "missing_fare": F.col("fare_amount").isNull(),
        "missing_passenger_count": F.col("passenger_count").isNull(),
        "unknown_pickup_zone": _zone_unknown("PULocationID"),
        "unknown_dropoff_zone": _zone_unknown("DOLocationID"),
        "total_does_not_add_up": F.abs(F.col("total_amount") - parts) > TOTAL_TOLERANCE,
    }


def trip_quality_summary(
    trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH
) -> DataFrame:
    """Per service and issue: trips showing it and their share of the service's trips.

    All issues are counted in one pass per service (``count_if`` per issue),
    then unpivoted to one row per issue. A trip can show several issues.
    """
    issues = _issues(year, month)
    wide = per_service(
        trips,
        F.count(F.lit(1)).alias("_rides"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in issues.items()],
    )
    long = wide.unpivot(["service", "_rides"], list(issues), "issue", "trips")
    return sort_bounded(
        long.select(
            "service",
            "issue",
            F.col("trips").cast("long").alias("trips"),
            F.try_divide(F.col("trips"), F.col("_rides").cast("double")).alias("share"),
        ),
        "service",
        "issue",
    )


def duplicate_trip_records(trips: DataFrame) -> DataFrame:
    """Per service: meter records sent more than once, and the extra copies.

    Every canonical column takes part in the comparison (null equals null).
    Rows are grouped on a 128-bit fingerprint of the whole record (two
    64-bit hashes with different seeds) rather than on the record itself, so the
    shuffle moves 20 bytes per trip instead of the full row.
    """
    own = [c for c in TRIP_COLUMNS if c != "service"]
    fingerprint = trips.select("service", *record_fingerprint(own))
    copies = fingerprint.groupBy("service", "_h1", "_h2").agg(F.count(F.lit(1)).alias("n"))
    repeated = copies.where(F.col("n") > 1)
    per = repeated.groupBy("service").agg(
        F.count(F.lit(1)).alias("repeated_records"),
        F.sum(F.col("n") - 1).alias("extra_copies"),
    )
    totals = per_service(trips, F.count(F.lit(1)).alias("trips"))
    return sort_bounded(
        totals.join(per, "service", "left").select(
            "service",
            "trips",
            F.coalesce(F.col("repeated_records"), F.lit(0).cast("long")).alias("repeated_records"),
            F.coalesce(F.col("extra_copies"), F.lit(0).cast("long")).alias("extra_copies"),
        ),
        "service",
    )
