"""Fleet-wide scalar metrics, one row per service.

Every metric is a global aggregate computed per service (see
:func:`taxilens.operators.common.per_service`), so a service without trips
still gets a row: counts are 0 and measures null. The aggregate expressions
are exposed as functions so :func:`service_summary` computes all of them in a
single scan per service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import duration_seconds, time_of_day_key
from taxilens.functions.values import longer_than
from taxilens.operators.common import per_service

SHORT_TRIP_MILES = 1.0
OUTLIER_DEVIATIONS = 2.0


def _distance_or_zero() -> Column:
    return F.coalesce(F.col("trip_distance"), F.lit(0.0))


def total_rides_agg() -> Column:
    return F.count(F.lit(1)).alias("total_rides")


def earliest_pickup_agg() -> Column:
    """Pickup with the smallest time of day; ties go to the earlier timestamp."""
    return F.min_by("pickup_ts", time_of_day_key("pickup_ts")).alias("earliest_pickup")


def latest_dropoff_agg() -> Column:
    """Dropoff with the largest time of day; ties go to the later timestamp."""
    return F.max_by("dropoff_ts", time_of_day_key("dropoff_ts")).alias("latest_dropoff")


def total_passengers_agg() -> Column:
    return F.coalesce(F.sum(F.col("passenger_count").cast("long")), F.lit(0).cast("long")).alias(
        "total_passengers"
    )


def rides_over_distance_agg(miles: float = SHORT_TRIP_MILES) -> Column:
    """Trips strictly longer than ``miles``; null does not count, NaN does."""
    return F.count_if(longer_than(miles)).alias("rides_count")


def shortest_ride_agg() -> Column:
    return F.min(_distance_or_zero()).alias("shortest_ride")


def longest_ride_agg() -> Column:
    return F.max(_distance_or_zero()).alias("longest_ride")


def total_seconds_agg() -> Column:
    return F.sum(duration_seconds()).alias("total_seconds")


def total_miles_agg() -> Column:
    return F.sum(_distance_or_zero()).alias("total_miles")


def speed_mph(miles: Column, seconds: Column) -> Column:
    """Ratio of sums in miles per hour; null when the seconds are 0 or null."""
    return F.try_divide(miles, seconds.cast("double")) * F.lit(3600.0)


def ride_count(trips: DataFrame) -> DataFrame:
    return per_service(trips, total_rides_agg())


def earliest_latest_ride(trips: DataFrame, by_time_of_day: bool = True) -> DataFrame:
    """Earliest pickup and latest dropoff by time of day, as full timestamps.

    The date is ignored when comparing, so the earliest pickup can be later
    than the latest dropoff. Without ``by_time_of_day`` the plain first pickup
    and last dropoff are returned.
    """
    if by_time_of_day:
        return per_service(trips, earliest_pickup_agg(), latest_dropoff_agg())
    return per_service(
        trips, F.min("pickup_ts").alias("earliest_pickup"), F.max("dropoff_ts").alias("latest_dropoff")
    )


def total_passengers(trips: DataFrame) -> DataFrame:
    return per_service(trips, total_passengers_agg())


def rides_over_distance(trips: DataFrame, miles: float = SHORT_TRIP_MILES) -> DataFrame:
    return per_service(trips, rides_over_distance_agg(miles))


def distance_range(trips: DataFrame) -> DataFrame:
    """Shortest and longest distance, a null distance counting as 0."""
    return per_service(trips, shortest_ride_agg(), longest_ride_agg())


def average_speed(trips: DataFrame) -> DataFrame:
    """Total miles over total hours, with both totals (zero and negative durations kept)."""
    return per_service(trips, total_seconds_agg(), total_miles_agg()).withColumn(
        "avg_speed_mph", speed_mph(F.col("total_miles"), F.col("total_seconds"))
    )


def _passenger_aggs() -> list[Column]:
    return [
        F.avg("passenger_count").alias("avg_passenger_count"),
        F.stddev_samp("passenger_count").alias("stddev_passenger_count"),
    ]


def passenger_stats(
    trips: DataFrame, deviations: float = OUTLIER_DEVIATIONS, totals: DataFrame | None = None
) -> DataFrame:
    """Mean and sample deviation of passenger counts, and mean + ``deviations`` × sd.

    With ``totals`` (see :func:`service_totals`) the trips are not read again.
    """
    stats = per_service(trips, *_passenger_aggs()) if totals is None else totals
    return stats.select(
        "service",
        "avg_passenger_count",
        "stddev_passenger_count",
        (F.col("avg_passenger_count") + F.lit(float(deviations)) * F.col("stddev_passenger_count")).alias("threshold"),
    )


def trip_averages(trips: DataFrame) -> DataFrame:
    """Mean distance (non-null values) and mean duration in seconds."""
    return per_service(
        trips,
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg(duration_seconds()).alias("avg_duration_in_seconds"),
    )


def avg_ticket_price(trips: DataFrame) -> DataFrame:
    """Mean charged amount of yellow and of green trips, side by side in one row.

    One global aggregate over both services with per-service conditional
    means, so no join is needed to put the two prices side by side.
    """
    def price(service: str) -> Column:
        return F.avg(F.when(F.col("service") == F.lit(service), F.col("total_amount")))

    return trips.agg(price("yellow").alias("yellow_price"), price("green").alias("green_price"))


def _summary_aggs() -> list[Column]:
    return [
        total_rides_agg(),
        earliest_pickup_agg(),
        latest_dropoff_agg(),
        total_passengers_agg(),
        rides_over_distance_agg().alias("rides_over_distance"),
        shortest_ride_agg(),
        longest_ride_agg(),
        total_miles_agg(),
        total_seconds_agg(),
    ]


def service_totals(trips: DataFrame) -> DataFrame:
    """What :func:`passenger_stats` and :func:`service_summary` are made of, in one scan per service."""
    return per_service(trips, *_passenger_aggs(), *_summary_aggs())


def service_summary(trips: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """All scalar metrics of a service in one scan per service.

    With ``totals`` (see :func:`service_totals`) the trips are not read again.
    """
    found = per_service(trips, *_summary_aggs()) if totals is None else totals
    return found.select(
        "service",
        "total_rides",
        "earliest_pickup",
        "latest_dropoff",
        "total_passengers",
        "rides_over_distance",
        "shortest_ride",
        "longest_ride",
        speed_mph(F.col("total_miles"), F.col("total_seconds")).alias("avg_speed_mph"),
    )
