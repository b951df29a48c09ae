"""Grouped breakdowns: per hour, weekday, day, payment type, vendor and zone.

Each breakdown is one ``groupBy`` over the canonical trip table with
``service`` as the leading key, so both services are answered by a single
shuffle whose input is already combined map-side (partial aggregation emits
at most one row per key and task, so a hot key such as a busy pickup zone
never concentrates raw trips in one task). Results are small and sorted only
where the report defines an order.

Note which clock each report groups on: pickup hour and pickup date for
``rides_by_hour``, ``hourly_speed`` and ``daily_service_metrics``; dropoff
hour, weekday and date for ``hourly_averages``, ``weekday_averages``,
``peak_hours`` and ``fares_by_day``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.time import duration_seconds, in_month, weekday_name_of, weekday_num
from taxilens.functions.values import is_long_trip, location_key
from taxilens.operators.common import sort_bounded
from taxilens.operators.metrics import speed_mph

REPORT_YEAR = 2024
REPORT_MONTH = 2
TOP_K = 10


# Reports by time of day or date take ``time``, the column to group on; each names its
# usual one.


def _mean_distance_and_duration() -> list[Column]:
    return [
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg(duration_seconds()).alias("avg_duration_in_seconds"),
    ]


def hourly_averages(trips: DataFrame, time: str = "dropoff_ts") -> DataFrame:
    """Mean distance and duration per **dropoff** hour of day, in hour order."""
    per_hour = trips.groupBy("service", F.hour(time).alias("hour")).agg(
        *_mean_distance_and_duration()
    )
    return sort_bounded(per_hour, "hour", "service")


def weekday_averages(trips: DataFrame, time: str = "dropoff_ts") -> DataFrame:
    """Mean distance and duration per **dropoff** weekday, Sunday (1) first."""
    per_day = (
        trips.groupBy("service", weekday_num(time).alias("day_of_week_num"))
        .agg(*_mean_distance_and_duration())
        .select(
            "service",
            weekday_name_of(F.col("day_of_week_num")).alias("day_of_week"),
            "day_of_week_num",
            "avg_trip_distance",
            "avg_duration_in_seconds",
        )
    )
    return sort_bounded(per_day, "day_of_week_num", "service")


def rides_by_payment_type(trips: DataFrame) -> DataFrame:
    """Rows per payment type; the null type is a group with its true size."""
    return trips.groupBy("service", "payment_type").agg(F.count(F.lit(1)).alias("rides_count"))


def rides_by_hour(trips: DataFrame, time: str = "pickup_ts") -> DataFrame:
    """Rows per **pickup** hour of day, in hour order; empty hours are absent."""
    per_hour = trips.groupBy("service", F.hour(time).alias("hour")).agg(
        F.count(F.lit(1)).alias("rides_count")
    )
    return sort_bounded(per_hour, "hour", "service")


def max_tip_by_vendor(trips: DataFrame) -> DataFrame:
    """Largest non-null tip per vendor (a null vendor is its own group)."""
    return trips.groupBy("service", F.col("VendorID").cast("long").alias("vendor_id")).agg(
        F.max("tip_amount").alias("max_tip")
    )


def fares_by_day(
    trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH, time: str = "dropoff_ts"
) -> DataFrame:
    """Sum of fares per **dropoff** date within one month, in date order.

    The month test is a range on the raw dropoff time, so it reaches the
    Parquet scan as a pushed filter and runs before aggregation.
    """
    per_day = (
        trips.where(in_month(time, year, month))
        .groupBy("service", F.to_date(time).alias("date"))
        .agg(F.sum("fare_amount").alias("total_fares"))
    )
    return sort_bounded(per_day, "date", "service")


def location_counts(trips: DataFrame) -> DataFrame:
    """Pickup, dropoff and total trips per service and non-null location id.

    Every trip contributes its two location ids through one generator, so a
    single scan and a single shuffle of partially aggregated counts serve
    both sides.
    """
    sides = trips.select(
        "service",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("PULocationID").alias("loc_id")),
                F.struct(F.lit(1).alias("side"), F.col("DOLocationID").alias("loc_id")),
            )
        ),
    ).where(F.col("loc_id").isNotNull())
    return (
        sides.groupBy("service", "loc_id")
        .agg(
            F.count_if(F.col("side") == 0).alias("pickup_count"),
            F.count_if(F.col("side") == 1).alias("dropoff_count"),
        )
        .withColumn("total_count", F.col("pickup_count") + F.col("dropoff_count"))
    )


def rank_locations(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` locations per service from per-location counts (see :func:`location_counts`).

    Only locations with both pickups and dropoffs qualify; ties on the total
    go to the smaller id. The window runs over one row per location.
    """
    rank = Window.partitionBy("service").orderBy(F.desc("total_count"), F.asc("loc_id"))
    return (
        counts.where((F.col("pickup_count") > 0) & (F.col("dropoff_count") > 0))
        .withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") <= k)
    )


def top_locations(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest locations per service among those with both pickups and dropoffs."""
    return sort_bounded(
        rank_locations(location_counts(trips), k), F.desc("total_count"), "loc_id", "service"
    ).select(
        "service", "loc_id", "pickup_count", "dropoff_count", "total_count"
    )


def peak_hours(trips: DataFrame, time: str = "dropoff_ts") -> DataFrame:
    """Rows per **dropoff** hour, busiest first (ties by hour), no limit."""
    per_hour = trips.groupBy("service", F.hour(time).alias("hour")).agg(
        F.count(F.lit(1)).alias("total_rides")
    )
    return sort_bounded(per_hour, F.desc("total_rides"), "hour", "service")


def top_payment_methods(trips: DataFrame) -> DataFrame:
    """Payment types by use, most used first.

    ``count`` counts non-null ``payment_type`` values, so the null group
    shows 0 (unlike :func:`rides_by_payment_type`, which counts rows).
    """
    per_type = trips.groupBy("service", "payment_type").agg(
        F.count("payment_type").alias("count")
    )
    return sort_bounded(per_type, F.desc("count"), F.asc_nulls_last("payment_type"), "service")


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    """Trips and fares per pickup-zone to dropoff-zone pair (null ids are groups)."""
    return trips.groupBy(
        "service",
        F.col("PULocationID").alias("pickup_zone_id"),
        F.col("DOLocationID").alias("dropoff_zone_id"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fares"))


def weekday_hour_rides(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per dropoff weekday and hour of day."""
    return trips.groupBy(
        "service",
        weekday_num("dropoff_ts").alias("day_of_week_num"),
        F.hour("dropoff_ts").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(duration_seconds()).alias("avg_duration_in_seconds"),
    )


def daily_service_metrics(trips: DataFrame) -> DataFrame:
    """Daily totals per service by pickup date, glitch dates included."""
    return trips.groupBy("service", F.to_date("pickup_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum("passenger_count"), F.lit(0).cast("long")).alias("passengers"),
        F.sum("fare_amount").alias("total_fares"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("total_amount").alias("total_amount"),
    )


def fares_by_day_and_zone(
    trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH
) -> DataFrame:
    """Fares per dropoff date and pickup zone within one month."""
    return (
        trips.where(in_month("dropoff_ts", year, month))
        .groupBy(
            "service",
            F.to_date("dropoff_ts").alias("date"),
            F.col("PULocationID").alias("zone_id"),
        )
        .agg(F.sum("fare_amount").alias("total_fares"))
    )


def tip_share_by_payment_type(trips: DataFrame) -> DataFrame:
    """Tips over fares per payment type; null share when fares sum to 0 or null."""
    return (
        trips.groupBy("service", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum("tip_amount").alias("total_tips"),
            F.sum("fare_amount").alias("total_fares"),
        )
        .withColumn("tip_share", F.try_divide(F.col("total_tips"), F.col("total_fares")))
    )


def vendor_service_comparison(trips: DataFrame) -> DataFrame:
    """Rides, mean charge, mean distance and mean duration per vendor."""
    return trips.groupBy("service", F.col("VendorID").cast("long").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("total_amount").alias("avg_total_amount"),
        *_mean_distance_and_duration(),
    )


def hourly_speed(trips: DataFrame) -> DataFrame:
    """Total miles over total hours per pickup hour of day."""
    return (
        trips.groupBy("service", F.hour("pickup_ts").alias("hour"))
        .agg(
            F.sum(duration_seconds()).alias("total_seconds"),
            F.sum(F.coalesce(F.col("trip_distance"), F.lit(0.0))).alias("total_miles"),
        )
        .withColumn("avg_speed_mph", speed_mph(F.col("total_miles"), F.col("total_seconds")))
    )


def long_trips_by_zone(trips: DataFrame) -> DataFrame:
    """Trips over 17 miles per pickup zone (null as 0) and their share of its trips."""
    return (
        trips.groupBy("service", location_key("PULocationID").alias("zone_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(is_long_trip()).alias("long_trips"),
        )
        .withColumn("long_share", F.col("long_trips") / F.col("trips"))
    )


def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone, the pickup hour with most rides (ties to the smaller hour).

    Two aggregations: trips per (zone, hour), then the best hour per zone
    as the maximum of ``(rides, -hour)`` over at most 24 rows per zone.
    """
    per_hour = (
        trips.where(F.col("PULocationID").isNotNull())
        .groupBy("service", F.col("PULocationID").alias("zone_id"), F.hour("pickup_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    best = per_hour.groupBy("service", "zone_id").agg(
        F.max(F.struct(F.col("rides"), (-F.col("hour")).alias("neg_hour"))).alias("best")
    )
    return best.select(
        "service",
        "zone_id",
        (-F.col("best.neg_hour")).alias("hour"),
        F.col("best.rides").alias("rides"),
    )


def green_share_by_day(trips: DataFrame) -> DataFrame:
    """Per pickup date, rides of each service and green's share of all rides."""
    return (
        trips.groupBy(F.to_date("pickup_ts").alias("date"))
        .agg(
            F.count_if(F.col("service") == "yellow").alias("yellow_rides"),
            F.count_if(F.col("service") == "green").alias("green_rides"),
        )
        .withColumn(
            "green_share",
            F.col("green_rides") / (F.col("yellow_rides") + F.col("green_rides")),
        )
    )
