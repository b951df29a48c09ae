"""The batch report job: every report of both services written as Parquet.

For each service the job writes fourteen datasets named ``<report>_<service>``
and one shared dataset, ``ticket_avgs``, under one output root, replacing
earlier contents of each folder, so running the job again after a failure
leaves exactly the same 29 datasets. Each service's passenger outliers go to
that service's own folder.

Twelve of each service's datasets are small breakdowns. They are read from
one grouping-sets aggregate of the trips
(:func:`taxilens.operators.summary_sets.summary_sets`), computed in a single
scan and kept as a reliable checkpoint, instead of one scan each. One more
scan gives the scalar metrics and the outliers' thresholds
(:func:`taxilens.operators.metrics.service_totals`), and the row-level
datasets (passenger outliers, trips with zone names) read the trips
themselves. Writes are independent Spark jobs; a small thread pool submits
several at once so short jobs overlap.

The job returns a manifest of what was written (dataset, service, rows read
back from the folder) and logs the scalar metrics of
:func:`taxilens.operators.metrics.service_summary`.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.time import weekday_name_of
from taxilens.operators import breakdowns, enrich, metrics
from taxilens.operators import trips as trip_ops
from taxilens.operators.breakdowns import REPORT_MONTH, REPORT_YEAR
from taxilens.operators.common import sort_bounded
from taxilens.operators.summary_sets import summary_sets, summary_view
from taxilens.session import checkpoint_root, work_dir
from taxilens.sources import SERVICE_NAMES, for_service, trips_from_folder, weather_from_folder, write_report
from taxilens.sources.dimensions import zones_from_folder

log = logging.getLogger(__name__)

TICKET_AVGS = "ticket_avgs"
WRITERS = 4


@dataclass(frozen=True)
class Inputs:
    trips: DataFrame
    zones: DataFrame
    weather: DataFrame
    year: int = REPORT_YEAR
    month: int = REPORT_MONTH
    totals: DataFrame | None = None


# Dataset prefix and the report that fills it, in the program's order.
SERVICE_DATASETS: tuple[tuple[str, Callable[[Inputs], DataFrame]], ...] = (
    ("unusual_trips", lambda i: trip_ops.unusual_passenger_trips(i.trips, totals=i.totals)),
    ("payment_methods", lambda i: breakdowns.top_payment_methods(i.trips)),
    ("top_10_loc", lambda i: breakdowns.top_locations(i.trips)),
    ("hourly_avgs", lambda i: breakdowns.hourly_averages(i.trips)),
    ("weekly_avgs", lambda i: breakdowns.weekday_averages(i.trips)),
    ("avgs", lambda i: metrics.trip_averages(i.trips)),
    ("rides_by_payment", lambda i: breakdowns.rides_by_payment_type(i.trips)),
    ("rides_by_hour", lambda i: breakdowns.rides_by_hour(i.trips)),
    ("max_tip_by_vendor", lambda i: breakdowns.max_tip_by_vendor(i.trips)),
    ("fares_by_day", lambda i: breakdowns.fares_by_day(i.trips, i.year, i.month)),
    ("rides_with_weather", lambda i: enrich.rides_with_weather(i.trips, i.weather)),
    ("rides_with_zone_names", lambda i: enrich.trips_with_zone_names(i.trips, i.zones)),
    ("peak_hour", lambda i: breakdowns.peak_hours(i.trips)),
    ("tips_by_zone", lambda i: enrich.tips_by_zone(i.trips, i.zones)),
)


@dataclass(frozen=True)
class ReportRun:
    """What a report run wrote (``manifest``) and the per-service scalar metrics."""

    manifest: DataFrame
    summary: DataFrame


def _service_dataset(inputs: Inputs, service: str, build) -> DataFrame:
    scoped = replace(inputs, trips=for_service(inputs.trips, service))
    report = build(scoped)
    return report.where(F.col("service") == F.lit(service)).drop("service")


def _shared_service_datasets(
    spark: SparkSession, sets: DataFrame, inputs: Inputs, service: str
) -> dict[str, DataFrame]:
    """The breakdown datasets of one service, read from the grouping-sets aggregate."""

    def view(name: str) -> DataFrame:
        return summary_view(sets, name).where(F.col("service") == F.lit(service))

    def out(df: DataFrame, *order) -> DataFrame:
        return sort_bounded(df, *order).drop("service") if order else df.drop("service")

    by_dropoff_hour = view("dropoff_hour").withColumnRenamed("dropoff_hour", "hour")
    pickups = view("pickup_location").where(F.col("pickup_location").isNotNull()).select(
        "service", F.col("pickup_location").alias("loc_id"), F.col("rides").alias("pickup_count")
    )
    dropoffs = view("dropoff_location").where(F.col("dropoff_location").isNotNull()).select(
        "service", F.col("dropoff_location").alias("loc_id"), F.col("rides").alias("dropoff_count")
    )
    counts = pickups.join(dropoffs, ["service", "loc_id"]).withColumn(
        "total_count", F.col("pickup_count") + F.col("dropoff_count")
    )
    this_service = spark.createDataFrame([(service,)], "service string")
    return {
        "payment_methods": out(
            view("payment_type").select("service", "payment_type", F.col("payment_type_count").alias("count")),
            F.desc("count"),
            F.asc_nulls_last("payment_type"),
        ),
        "top_10_loc": out(
            breakdowns.rank_locations(counts), "_rank"
        ).select("loc_id", "pickup_count", "dropoff_count", "total_count"),
        "hourly_avgs": out(
            by_dropoff_hour.select("service", "hour", "avg_trip_distance", "avg_duration_in_seconds"), "hour"
        ),
        "weekly_avgs": out(
            view("dropoff_weekday").select(
                "service",
                weekday_name_of(F.col("dropoff_weekday")).alias("day_of_week"),
                F.col("dropoff_weekday").alias("day_of_week_num"),
                "avg_trip_distance",
                "avg_duration_in_seconds",
            ),
            "day_of_week_num",
        ),
        "avgs": this_service.join(view("service"), "service", "left").select(
            "avg_trip_distance", "avg_duration_in_seconds"
        ),
        "rides_by_payment": out(view("payment_type").select("service", "payment_type", F.col("rides").alias("rides_count"))),
        "rides_by_hour": out(
            view("pickup_hour").select("service", F.col("pickup_hour").alias("hour"), F.col("rides").alias("rides_count")),
            "hour",
        ),
        "max_tip_by_vendor": out(view("vendor").select("service", "vendor_id", "max_tip")),
        "fares_by_day": out(
            view("month_dropoff_date")
            .where(F.col("month_dropoff_date").isNotNull())
            .select("service", F.col("month_dropoff_date").alias("date"), "total_fares"),
            "date",
        ),
        "rides_with_weather": enrich.order_weather_pairs(
            enrich.pair_with_weather(
                view("pickup_date").select(
                    "service", F.col("pickup_date").alias("date"), F.col("rides").alias("total_rides")
                ),
                inputs.weather,
            )
        ).drop("service"),
        "peak_hour": out(
            by_dropoff_hour.select("service", "hour", F.col("rides").alias("total_rides")),
            F.desc("total_rides"),
            "hour",
        ),
        "tips_by_zone": enrich.name_zone_totals(
            view("pickup_zone").select("service", F.col("pickup_zone").alias("zone_id"), "total_tips"),
            inputs.zones,
        ).drop("service"),
    }


def _ticket_avgs(sets: DataFrame) -> DataFrame:
    per_service = summary_view(sets, "service")

    def price(service: str):
        return F.max(F.when(F.col("service") == F.lit(service), F.col("avg_total_amount")))

    return per_service.agg(price("yellow").alias("yellow_price"), price("green").alias("green_price"))


def planned_datasets(
    inputs: Inputs, shared: bool = True
) -> list[tuple[str, str | None, DataFrame]]:
    """(dataset, service, report) for every dataset the job writes.

    With ``shared`` the breakdowns come from one checkpointed grouping-sets
    aggregate; otherwise every dataset runs its standalone report.
    """
    spark = inputs.trips.sparkSession
    if shared:
        checkpoint_root(spark)
        sets = summary_sets(inputs.trips, inputs.year, inputs.month).checkpoint()
        plan: list[tuple[str, str | None, DataFrame]] = [(TICKET_AVGS, None, _ticket_avgs(sets))]
    else:
        plan = [(TICKET_AVGS, None, metrics.avg_ticket_price(inputs.trips))]
    for service in SERVICE_NAMES:
        derived = _shared_service_datasets(spark, sets, inputs, service) if shared else {}
        for prefix, build in SERVICE_DATASETS:
            df = derived.get(prefix)
            if df is None:
                df = _service_dataset(inputs, service, build)
            plan.append((f"{prefix}_{service}", service, df))
    return plan


def run_full_report(
    spark: SparkSession,
    inputs: Inputs,
    out_root: str,
    writers: int = WRITERS,
    shared: bool = True,
) -> ReportRun:
    """Write every dataset under ``out_root`` and return the manifest and summary."""
    if shared:
        checkpoint_root(spark)
        inputs = replace(inputs, totals=metrics.service_totals(inputs.trips).checkpoint())
    plan = planned_datasets(inputs, shared)

    def write(item):
        name, service, df = item
        written = write_report(df, os.path.join(out_root, name))
        return name, service, written.count()

    with ThreadPoolExecutor(max_workers=max(1, writers)) as pool:
        rows = list(pool.map(write, plan))
    manifest = spark.createDataFrame(rows, "dataset string, service string, row_count bigint")
    summary = metrics.service_summary(inputs.trips, inputs.totals)
    for row in summary.collect():
        log.info("service summary: %s", row.asDict())
    return ReportRun(manifest, summary)


def full_report(
    spark: SparkSession,
    folder: str,
    out_root: str | None = None,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
) -> DataFrame:
    """Run the report job on a table folder; returns the manifest of the 29 datasets.

    ``fares_by_day_*`` cover the given month. Without ``out_root`` the datasets go under the session's shared work folder.
    """
    from taxilens.plans.batch import folder_tag

    out_root = out_root or work_dir(spark, "full_report", folder_tag(folder))
    inputs = Inputs(
        trips_from_folder(spark, folder),
        zones_from_folder(spark, folder),
        weather_from_folder(spark, folder),
        year,
        month,
    )
    return run_full_report(spark, inputs, out_root).manifest
