"""Many breakdowns from one scan: a grouping-sets aggregate of the trip table.

The batch report job needs a dozen small per-service breakdowns (per payment
type, pickup hour, dropoff hour, dropoff weekday, vendor, report-month day,
pickup date, pickup zone, pickup and dropoff location, and per service).
Computed one by one, each re-reads the trips. ``summary_sets`` computes all
of them in a single ``GROUPING SETS`` aggregation: each trip is expanded
once per set inside the scan's stage, partial aggregation collapses that to
at most one row per set key and task, and a single shuffle finishes every
set. The result has one row per (set, key), a few thousand rows in all, and
:func:`summary_view` reads one set back with its key under a plain name.

The aggregates match the standalone operators in
:mod:`taxilens.operators.breakdowns` and :mod:`taxilens.operators.metrics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import duration_seconds, in_month, weekday_num
from taxilens.functions.values import location_key
from taxilens.operators.breakdowns import REPORT_MONTH, REPORT_YEAR

# Grouping sets by name: the key columns of each set (besides ``service``).
SETS: dict[str, tuple[str, ...]] = {
    "service": (),
    "payment_type": ("payment_type",),
    "dropoff_hour": ("dropoff_hour",),
    "pickup_hour": ("pickup_hour",),
    "dropoff_weekday": ("dropoff_weekday",),
    "vendor": ("vendor_id",),
    "month_dropoff_date": ("month_dropoff_date",),
    "pickup_date": ("pickup_date",),
    "pickup_zone": ("pickup_zone",),
    "pickup_location": ("pickup_location",),
    "dropoff_location": ("dropoff_location",),
}
KEYS: tuple[str, ...] = tuple(dict.fromkeys(k for keys in SETS.values() for k in keys))
GROUPING_COLUMNS: tuple[str, ...] = ("service",) + KEYS


def _grouping_id(keys: tuple[str, ...]) -> int:
    """``grouping_id()`` of a set: a bit per grouping column, 1 where it is not grouped."""
    width = len(GROUPING_COLUMNS)
    return sum(
        1 << (width - 1 - i) for i, c in enumerate(GROUPING_COLUMNS) if c != "service" and c not in keys
    )


def summary_sets(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """All report breakdowns of the trip table in one grouping-sets aggregation."""
    keyed = trips.select(
        "service",
        "payment_type",
        F.hour("dropoff_ts").alias("dropoff_hour"),
        F.hour("pickup_ts").alias("pickup_hour"),
        weekday_num("dropoff_ts").alias("dropoff_weekday"),
        F.col("VendorID").cast("long").alias("vendor_id"),
        F.when(in_month("dropoff_ts", year, month), F.to_date("dropoff_ts")).alias("month_dropoff_date"),
        F.to_date("pickup_ts").alias("pickup_date"),
        location_key("PULocationID").alias("pickup_zone"),
        F.col("PULocationID").alias("pickup_location"),
        F.col("DOLocationID").alias("dropoff_location"),
        "trip_distance",
        duration_seconds().alias("duration"),
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    sets = [["service", *keys] for keys in SETS.values()]
    return keyed.groupingSets(sets, *GROUPING_COLUMNS).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("rides"),
        F.count("payment_type").alias("payment_type_count"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("duration").alias("avg_duration_in_seconds"),
        F.max("tip_amount").alias("max_tip"),
        F.sum("fare_amount").alias("total_fares"),
        F.sum(F.coalesce(F.col("tip_amount"), F.lit(0.0))).alias("total_tips"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


def summary_view(sets: DataFrame, name: str) -> DataFrame:
    """The rows of one grouping set: ``service``, its key columns and every aggregate."""
    keys = SETS[name]
    measures = [
        "rides",
        "payment_type_count",
        "avg_trip_distance",
        "avg_duration_in_seconds",
        "max_tip",
        "total_fares",
        "total_tips",
        "avg_total_amount",
    ]
    return sets.where(F.col("_set") == F.lit(_grouping_id(keys))).select("service", *keys, *measures)
