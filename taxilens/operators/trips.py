"""Row-preserving trip operators: time features, long trips and passenger outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import duration_seconds, weekday_name, weekday_num
from taxilens.functions.values import LONG_TRIP_MILES, is_long_trip
from taxilens.operators.metrics import OUTLIER_DEVIATIONS, passenger_stats
from taxilens.session import checkpoint_root
from taxilens.sources.trips import TRIP_ROW_COLUMNS


def trip_time_features(trips: DataFrame) -> DataFrame:
    """Every trip with its duration and the dropoff hour, weekday name and number."""
    return trips.select(
        "service",
        "VendorID",
        "pickup_ts",
        "dropoff_ts",
        "trip_distance",
        duration_seconds().alias("duration_in_seconds"),
        F.hour("dropoff_ts").alias("hour"),
        weekday_name("dropoff_ts").alias("day_of_week"),
        weekday_num("dropoff_ts").alias("day_of_week_num"),
    )


def long_trips(trips: DataFrame, miles: float = LONG_TRIP_MILES) -> DataFrame:
    """Whole trips strictly longer than ``miles``; NaN distances count as longer."""
    return trips.where(is_long_trip(miles)).select(*TRIP_ROW_COLUMNS)


def unusual_passenger_trips(
    trips: DataFrame,
    deviations: float = OUTLIER_DEVIATIONS,
    ordered: bool = True,
    materialize: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Trips whose passenger count exceeds their own service's mean + ``deviations`` × sd.

    The per-service thresholds are one row per service by construction, so
    they are broadcast and joined on ``service``; the trip side is never
    shuffled for the filter. Only the final ordering (largest count first)
    moves whole trip rows; the extra sort keys spread equal counts over
    many range partitions instead of one.

    A global sort samples its input to find range boundaries, which would
    run the scan of all trips a second time. With ``materialize`` the
    (small) set of outliers is first written as a reliable checkpoint, so
    the sample and the sort read the outliers instead of the trips.

    The thresholds come from ``totals`` if these are given
    (:func:`taxilens.operators.metrics.service_totals`), else from a scan of their own.
    """
    thresholds = F.broadcast(passenger_stats(trips, deviations, totals).select("service", "threshold"))
    out = (
        trips.join(thresholds, "service")
        .where(F.col("passenger_count") > F.col("threshold"))
        .select(*TRIP_ROW_COLUMNS)
    )
    if ordered:
        if materialize:
            checkpoint_root(trips.sparkSession)
            out = out.checkpoint()
        out = out.orderBy(
            F.desc("passenger_count"), "service", "pickup_ts", "dropoff_ts", "VendorID"
        )
    return out
