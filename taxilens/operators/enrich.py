"""Joins of trips with the zone lookup and the weather series.

The zone lookup (a few hundred rows) and the cleaned weather series (one row
per day) are dimensions: they are broadcast after a row-count check
(:func:`taxilens.operators.common.bounded_broadcast`), so trips are never
shuffled to meet them and a hot pickup zone cannot overload one task.
Aggregating reports (tips per zone, rides per date) aggregate **before**
joining, so only one row per key meets the dimension.

Dimensions are not deduplicated: a zone id listed twice gives two joined
rows per trip, and a weather date stored twice pairs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import pickup_date
from taxilens.functions.values import location_key
from taxilens.operators.breakdowns import TOP_K, top_locations
from taxilens.operators.common import bounded_broadcast, sort_bounded
from taxilens.operators.dimensions import WEATHER_DATE_PATTERN, daily_weather, zone_lookup
from taxilens.operators.trips import unusual_passenger_trips
from taxilens.sources.trips import TRIP_ROW_COLUMNS


def _named_side(zone_names: DataFrame, prefix: str) -> DataFrame:
    return zone_names.select(
        F.col("zone_id").alias(f"_{prefix}_id"),
        F.col("zone_name").alias(f"_{prefix}_name"),
        F.lit(True).alias(f"_{prefix}_hit"),
    )


def attach_zone_names(trips: DataFrame, zone_names: DataFrame) -> DataFrame:
    """Append ``PULocationName`` and ``DOLocationName`` to every trip.

    ``zone_names`` is the output of :func:`zone_lookup` (already marked for
    broadcast by the caller if wanted). A trip's keys are its location ids
    with null as 0. A side without a matching zone row gets ``''``; a
    matching row whose name is null keeps null. Works on streams too.
    """
    out = trips
    for prefix, key_col, name_col in (
        ("pu", "PULocationID", "PULocationName"),
        ("do", "DOLocationID", "DOLocationName"),
    ):
        side = _named_side(zone_names, prefix)
        out = out.join(
            side, location_key(key_col) == F.col(f"_{prefix}_id"), "left"
        ).withColumn(
            name_col,
            F.when(F.col(f"_{prefix}_hit").isNull(), F.lit("")).otherwise(F.col(f"_{prefix}_name")),
        ).drop(f"_{prefix}_id", f"_{prefix}_name", f"_{prefix}_hit")
    return out


def trips_with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with its pickup and dropoff zone names (a map-only plan)."""
    names = bounded_broadcast(zone_lookup(zones))
    return attach_zone_names(trips.select(*TRIP_ROW_COLUMNS), names).select(
        *TRIP_ROW_COLUMNS, "PULocationName", "DOLocationName"
    )


def rides_in_known_zones(
    trips: DataFrame, zones: DataFrame, zone_column: str = "PULocationID"
) -> DataFrame:
    """Trips paired with each zone row of their id in ``zone_column``; unknown or null ids drop out."""
    names = bounded_broadcast(zone_lookup(zones))
    return trips.join(names, F.col(zone_column) == F.col("zone_id")).select(
        "service", "zone_id", "zone_name", "VendorID", "pickup_ts", "dropoff_ts"
    )


def unmatched_trip_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per service, side and location key that has no row in the zone lookup.

    Trips are first counted per (service, side, key), then the few keys are
    anti-joined against the broadcast set of known ids.
    """
    known = bounded_broadcast(zone_lookup(zones).select("zone_id").distinct())
    per_key = (
        trips.select(
            "service",
            F.inline(
                F.array(
                    F.struct(F.lit("pickup").alias("side"), location_key("PULocationID").alias("location_id")),
                    F.struct(F.lit("dropoff").alias("side"), location_key("DOLocationID").alias("location_id")),
                )
            ),
        )
        .groupBy("service", "side", "location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return per_key.join(known, per_key["location_id"] == known["zone_id"], "left_anti")


def tips_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Total tips per pickup zone with the zone's name, in zone-id order.

    A zone id listed twice repeats the whole total on each copy; a zone with
    no lookup row gets a null name.
    """
    totals = trips.groupBy("service", location_key("PULocationID").alias("zone_id")).agg(
        F.sum(F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("total_tips")
    )
    return name_zone_totals(totals, zones)


def name_zone_totals(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach zone names to per-zone tip totals (``service``, ``zone_id``, ``total_tips``)."""
    names = bounded_broadcast(zone_lookup(zones))
    named = totals.join(names, "zone_id", "left").select(
        "service", "zone_id", "zone_name", "total_tips"
    )
    return sort_bounded(named, "zone_id", "service")


def rides_per_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", pickup_date().alias("date")).agg(
        F.count(F.lit(1)).alias("total_rides")
    )


def pair_with_weather(
    per_date: DataFrame, weather: DataFrame, pattern: str = WEATHER_DATE_PATTERN
) -> DataFrame:
    """Rides per date (``service``, ``date``, ``total_rides``) paired with each weather row of that date."""
    days = bounded_broadcast(daily_weather(weather, pattern))
    return per_date.join(days, "date")


def _rides_and_weather(trips: DataFrame, weather: DataFrame, pattern: str) -> DataFrame:
    return pair_with_weather(rides_per_pickup_date(trips), weather, pattern)


def rides_with_weather(
    trips: DataFrame, weather: DataFrame, pattern: str = WEATHER_DATE_PATTERN
) -> DataFrame:
    """Rides per pickup date with that day's weather, fewest rides first."""
    return order_weather_pairs(_rides_and_weather(trips, weather, pattern))


def order_weather_pairs(paired: DataFrame) -> DataFrame:
    """The report columns of date/weather pairs, fewest rides first."""
    cols = paired.select("service", "date", "total_rides", "precipitation_mm", "temperature_c")
    return sort_bounded(cols, "total_rides", "date", "service")


def rides_vs_precipitation(
    trips: DataFrame, weather: DataFrame, pattern: str = WEATHER_DATE_PATTERN
) -> DataFrame:
    """Mean daily rides on wet (precipitation above 0) and dry days."""
    return (
        _rides_and_weather(trips, weather, pattern)
        .groupBy("service", (F.col("precipitation_mm") > 0).alias("wet"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg("total_rides").alias("avg_rides"))
    )


def top_locations_named(trips: DataFrame, zones: DataFrame, k: int = TOP_K) -> DataFrame:
    """:func:`top_locations` with the zone name of each kept id (one row per zone row)."""
    names = bounded_broadcast(
        zones.select(F.col("LocationID").cast("int").alias("loc_id"), F.col("zone").alias("zone_name"))
    )
    return top_locations(trips, k).join(names, "loc_id", "left").select(
        "service", "loc_id", "zone_name", "pickup_count", "dropoff_count", "total_count"
    )


def unusual_passenger_trips_named(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Passenger-count outlier trips with their pickup and dropoff zone names."""
    names = bounded_broadcast(zone_lookup(zones))
    return attach_zone_names(unusual_passenger_trips(trips, ordered=False), names).select(
        *TRIP_ROW_COLUMNS, "PULocationName", "DOLocationName"
    )
