"""Batch jobs: each takes a session and a table folder and returns a lazy DataFrame.

A table folder holds ``yellow_trips``, ``green_trips``, ``taxi_zones`` and
``weather_daily`` as Parquet (see :mod:`taxilens.sources.tables`). Every job
reads the whole tables and leaves execution to the caller; jobs that must
write (``write_report_job``) write under the session's shared work folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators import approx, breakdowns, clean, dimensions, enrich, fleet, graph, metrics, models, quality
from taxilens.operators import open_data, revisions, routes
from taxilens.operators import trips as trip_ops
from taxilens.session import work_dir
from taxilens import sources
from taxilens.sources.published import publish, read_published
from taxilens.sources.tables import METER_RECEIPTS, table_path
from taxilens.sources import trips_from_folder, weather_from_folder, zones_from_folder


def folder_tag(folder: str) -> str:
    """Short stable tag of an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


# Sources


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trips_from_folder(spark, folder)


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The daily weather series of a table folder, ``time`` kept as text."""
    return weather_from_folder(spark, folder)


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The taxi-zone lookup of a table folder, text kept as stored."""
    return zones_from_folder(spark, folder)


def write_report(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write rides per service and pickup hour as Parquet and return it read back.

    Without ``out_path`` the report goes to a folder under the session's
    shared work folder, one per input folder.
    """
    out_path = out_path or work_dir(spark, "write_report", folder_tag(folder))
    report = breakdowns.rides_by_hour(trips_from_folder(spark, folder))
    return sources.write_report(report, out_path)


def clean_trip_table(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Publish the clean and the rejected trips of a table folder; returns the clean ones.

    Both tables, ``clean_trips`` and ``rejected_trips``, become visible together. Running
    it again, also after a stop halfway, leaves the same two tables. Without ``out_path`` they
    go to a folder under the session's shared work folder, one per input folder.
    """
    out_path = out_path or work_dir(spark, "clean_trip_table", folder_tag(folder))
    trips = trips_from_folder(spark, folder)
    usable, unusable = clean.count_records(trips)
    tables = {
        "rejected_trips": clean.rejected_trips(trips, records=unusable),
        "clean_trips": clean.clean_trips(trips, records=usable),
    }
    publish(tables, out_path)
    return read_published(spark, out_path, "clean_trips")


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that can't be used for reporting, each once, with every reason."""
    return clean.rejected_trips(trips_from_folder(spark, folder))


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """How many rides could share a cab, per service and pickup zone."""
    return fleet.shared_ride_potential(trips_from_folder(spark, folder))


def nightly_count_revisions(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Load every night of a table folder's receipts; returns how each changed the counts per pickup date.

    Without ``out_path`` the tables go to a folder under the session's shared work
    folder, one per input folder. Running it again leaves them as they are.
    """
    out_path = out_path or work_dir(spark, "nightly_count_revisions", folder_tag(folder))
    receipts = spark.read.parquet(table_path(folder, METER_RECEIPTS))
    first, last = receipts.agg(F.min("received_at"), F.max("received_at")).first()
    if first:
        revisions.load_nights(receipts, out_path, first.date(), last.date())
    return revisions.read_revisions(spark, out_path)


# Dimensions


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.zone_lookup(zones_from_folder(spark, folder))


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.daily_weather(weather_from_folder(spark, folder))


def rejected_weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.rejected_weather_rows(weather_from_folder(spark, folder))


def zone_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.zone_id_conflicts(zones_from_folder(spark, folder))


# Row-preserving trip reports


def trip_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.trip_time_features(trips_from_folder(spark, folder))


def long_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.long_trips(trips_from_folder(spark, folder))


def unusual_passenger_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.unusual_passenger_trips(trips_from_folder(spark, folder))


# Joins


def _trips_zones(spark: SparkSession, folder: str):
    return trips_from_folder(spark, folder), zones_from_folder(spark, folder)


def _trips_weather(spark: SparkSession, folder: str):
    return trips_from_folder(spark, folder), weather_from_folder(spark, folder)


def trips_with_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.trips_with_zone_names(*_trips_zones(spark, folder))


def rides_in_known_zones(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.rides_in_known_zones(*_trips_zones(spark, folder))


def unmatched_trip_locations(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.unmatched_trip_locations(*_trips_zones(spark, folder))


def tips_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.tips_by_zone(*_trips_zones(spark, folder))


def rides_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.rides_with_weather(*_trips_weather(spark, folder))


def rides_vs_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.rides_vs_precipitation(*_trips_weather(spark, folder))


def top_locations_named(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.top_locations_named(*_trips_zones(spark, folder))


def unusual_passenger_trips_named(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.unusual_passenger_trips_named(*_trips_zones(spark, folder))


# Scalar metrics (one row per service)


def _per_trips(op):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return op(trips_from_folder(spark, folder))

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


ride_count = _per_trips(metrics.ride_count)
earliest_latest_ride = _per_trips(metrics.earliest_latest_ride)
total_passengers = _per_trips(metrics.total_passengers)
rides_over_distance = _per_trips(metrics.rides_over_distance)
distance_range = _per_trips(metrics.distance_range)
average_speed = _per_trips(metrics.average_speed)
passenger_stats = _per_trips(metrics.passenger_stats)
trip_averages = _per_trips(metrics.trip_averages)
avg_ticket_price = _per_trips(metrics.avg_ticket_price)
service_summary = _per_trips(metrics.service_summary)

# Grouped breakdowns

hourly_averages = _per_trips(breakdowns.hourly_averages)
weekday_averages = _per_trips(breakdowns.weekday_averages)
rides_by_payment_type = _per_trips(breakdowns.rides_by_payment_type)
rides_by_hour = _per_trips(breakdowns.rides_by_hour)
max_tip_by_vendor = _per_trips(breakdowns.max_tip_by_vendor)
fares_by_day = _per_trips(breakdowns.fares_by_day)
top_locations = _per_trips(breakdowns.top_locations)
peak_hours = _per_trips(breakdowns.peak_hours)
top_payment_methods = _per_trips(breakdowns.top_payment_methods)
zone_pair_flows = _per_trips(breakdowns.zone_pair_flows)
weekday_hour_rides = _per_trips(breakdowns.weekday_hour_rides)
daily_service_metrics = _per_trips(breakdowns.daily_service_metrics)
fares_by_day_and_zone = _per_trips(breakdowns.fares_by_day_and_zone)
tip_share_by_payment_type = _per_trips(breakdowns.tip_share_by_payment_type)
vendor_service_comparison = _per_trips(breakdowns.vendor_service_comparison)
hourly_speed = _per_trips(breakdowns.hourly_speed)
long_trips_by_zone = _per_trips(breakdowns.long_trips_by_zone)
busiest_hour_per_zone = _per_trips(breakdowns.busiest_hour_per_zone)
green_share_by_day = _per_trips(breakdowns.green_share_by_day)
open_data_counts = _per_trips(open_data.open_data_counts)
zone_travel_times = _per_trips(routes.zone_travel_times)

# Approximate aggregates

approx_zone_pairs_per_day = _per_trips(approx.approx_zone_pairs_per_day)
approx_fare_quantiles = _per_trips(approx.approx_fare_quantiles)
approx_duration_quantiles_by_hour = _per_trips(approx.approx_duration_quantiles_by_hour)
approx_heavy_pickup_zones = _per_trips(approx.approx_heavy_pickup_zones)


# Graph and learned reports

zone_flow_rank = _per_trips(graph.zone_flow_rank)
tip_model = _per_trips(models.tip_model)
duration_model = _per_trips(models.duration_model)
zone_demand_forecast = _per_trips(models.zone_demand_forecast)
zone_clusters = _per_trips(models.zone_clusters)
fare_outlier_scores = _per_trips(models.fare_outlier_scores)

# Fleet planning

trips_under_way = _per_trips(fleet.trips_under_way)
demand_surges = _per_trips(fleet.demand_surges)

# Feed quality


def duplicate_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Delay of each repeated meter record in the receipt log of a table folder."""
    return fleet.duplicate_arrival_delay(spark.read.parquet(table_path(folder, METER_RECEIPTS)))



trip_quality_summary = _per_trips(quality.trip_quality_summary)
duplicate_trip_records = _per_trips(quality.duplicate_trip_records)
