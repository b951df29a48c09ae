"""Streaming reports over arriving trip records.

Each report is a function from a canonical trip stream to a streaming
DataFrame plus the keys that identify its rows. State stays bounded without
a watermark because every key domain is bounded: hours of the day, zone ids,
days of one report month, two services. The hourly-window report is the
exception; it uses an event-time watermark so closed windows leave state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import hour_start, in_month, wall_clock_instant, wall_clock_micros, wall_clock_of
from taxilens.functions.values import location_key
from taxilens.operators import breakdowns
from taxilens.operators.breakdowns import REPORT_MONTH, REPORT_YEAR, TOP_K, location_counts
from taxilens.operators.enrich import attach_zone_names

# Records arrive up to weeks late; the state is one row per service and hour.
WATERMARK_DELAY = "21 days"
WINDOW_LENGTH = "1 hour"


@dataclass(frozen=True)
class KeyedStream:
    """A streaming aggregate and the columns that key its rows."""

    frame: DataFrame
    keys: tuple[str, ...]


def rides_by_hour(trips: DataFrame) -> KeyedStream:
    """Running trips per service and pickup hour of day."""
    return KeyedStream(
        trips.groupBy("service", F.hour("pickup_ts").alias("hour")).agg(
            F.count(F.lit(1)).alias("rides_count")
        ),
        ("service", "hour"),
    )


def tips_by_zone(trips: DataFrame) -> KeyedStream:
    """Running tip totals per service and pickup zone (null zone as 0, null tip as 0)."""
    return KeyedStream(
        trips.groupBy("service", location_key("PULocationID").alias("zone_id")).agg(
            F.sum(F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("total_tips")
        ),
        ("service", "zone_id"),
    )


def fares_by_day(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> KeyedStream:
    """Running fare totals per service and dropoff date within the report month."""
    return KeyedStream(
        trips.where(in_month("dropoff_ts", year, month))
        .groupBy("service", F.to_date("dropoff_ts").alias("date"))
        .agg(F.sum("fare_amount").alias("total_fares")),
        ("service", "date"),
    )


def service_summary(trips: DataFrame) -> KeyedStream:
    """Running rides, passengers and fares per service."""
    return KeyedStream(
        trips.groupBy("service").agg(
            F.count(F.lit(1)).alias("rides"),
            F.coalesce(F.sum("passenger_count"), F.lit(0).cast("long")).alias("passengers"),
            F.sum("fare_amount").alias("total_fares"),
        ),
        ("service",),
    )


def location_totals(trips: DataFrame) -> KeyedStream:
    """Running pickup and dropoff counts per service and location."""
    return KeyedStream(location_counts(trips), ("service", "loc_id"))


def rank_locations(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` locations per service from a (static) table of location counts."""
    return breakdowns.rank_locations(counts, k).select(
        "service", "loc_id", "pickup_count", "dropoff_count", "total_count"
    )


def hourly_windows(
    trips: DataFrame, delay: str = WATERMARK_DELAY, year: int = REPORT_YEAR, month: int = REPORT_MONTH
) -> KeyedStream:
    """Running rides per service and one-hour pickup window of the report month.

    The watermark trails the largest pickup time seen by ``delay``. Once it passes the
    end of a window, the window's count is final: its state is dropped and later records
    for it are discarded. Pickups outside the month are left out, so that a single clock
    that runs ahead can't close every window; ``rides_outside_month`` counts them.
    """
    event = (
        trips.where(in_month("pickup_ts", year, month))
        .withColumn("_event", wall_clock_instant("pickup_ts"))
        .withWatermark("_event", delay)
    )
    windows = (
        event.groupBy("service", F.window("_event", WINDOW_LENGTH).alias("w"))
        .agg(F.count(F.lit(1)).alias("rides"))
        .select(
            "service",
            wall_clock_of(F.col("w.start")).alias("window_start"),
            wall_clock_of(F.col("w.end")).alias("window_end"),
            "rides",
        )
    )
    return KeyedStream(windows, ("service", "window_start", "window_end"))


def rides_outside_month(
    trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH
) -> KeyedStream:
    """Running trips per service whose pickup time lies outside the report month."""
    return KeyedStream(
        trips.where(~in_month("pickup_ts", year, month)).groupBy("service").agg(F.count(F.lit(1)).alias("rides")),
        ("service",),
    )


def late_arrivals(receipts: DataFrame) -> KeyedStream:
    """Running receipts per service and hour of arrival, and how many came late.

    Late means hours (at least one, under 24) or days after the pickup. A receipt without
    a pickup time, or from before it, counts in ``records`` only.
    """
    delay = wall_clock_micros("received_at") - wall_clock_micros("pickup_datetime")
    hour, day = F.lit(3_600_000_000), F.lit(86_400_000_000)
    return KeyedStream(
        receipts.groupBy("service", hour_start("received_at").alias("arrival_hour")).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if((delay >= hour) & (delay < day)).alias("hours_late"),
            F.count_if(delay >= day).alias("days_late"),
        ),
        ("service", "arrival_hour"),
    )


def merge_record_copies(sums: DataFrame) -> DataFrame:
    """Add up partial sums of receipts: the copies of each record, its first and its last."""
    return sums.groupBy("service", "record_id").agg(
        F.sum("copies").alias("copies"), F.min("first").alias("first"), F.max("last_received_at").alias("last_received_at")
    )


def receipts_per_record(receipts: DataFrame) -> DataFrame:
    """The receipts of one batch, added up per record. Receipts without a record id are left out."""
    first = F.struct("received_at", "receipt_id", "pickup_datetime")
    return merge_record_copies(
        receipts.where(F.col("record_id").isNotNull()).select(
            "service", "record_id", F.lit(1).cast("long").alias("copies"), first.alias("first"),
            F.col("received_at").alias("last_received_at"),
        )
    )


def record_register(sums: DataFrame) -> DataFrame:
    """The register's columns; the pickup time is the one sent first."""
    return sums.select(
        "service", "record_id", "copies", F.col("first.received_at").alias("first_received_at"),
        "last_received_at", F.col("first.pickup_datetime").alias("pickup_datetime"),
    )


def zone_names(trips: DataFrame, zone_names_dim: DataFrame) -> DataFrame:
    """Each arriving trip with its pickup and dropoff zone names (stream-static join)."""
    return attach_zone_names(
        trips.select(
            "service", "VendorID", "pickup_ts", "dropoff_ts", "PULocationID", "DOLocationID", "fare_amount"
        ),
        zone_names_dim,
    )
