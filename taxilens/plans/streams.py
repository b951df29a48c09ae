"""Streaming jobs: run a report over a table folder's trip files, then read its state.

Each job starts the stream with an ``availableNow`` trigger (process every
file present, in batches, then stop), waits for it, and returns the current
state of its output table as a batch DataFrame. Output and progress live
under the session's shared work folder, one location per job and input
folder, so running a job again, also in a new process, resumes from its
checkpoint: files already processed are not read again and every row counts
exactly once. A file that is replaced under the same name is not read again.

For a long-running deployment call the ``start_*`` functions of
:mod:`taxilens.streaming.sinks` with a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.common import bounded_broadcast, sort_bounded
from taxilens.operators.dimensions import zone_lookup
from taxilens.plans.batch import folder_tag
from taxilens.session import work_dir
from taxilens.sources import zones_from_folder
from taxilens.streaming import reports
from taxilens.streaming.sinks import (
    latest_of,
    read_changelog,
    read_latest_snapshot,
    start_append,
    start_changelog,
)
from taxilens.streaming.sources import stream_receipts_from_folder, stream_trips_from_folder


# Files per micro-batch: a large backlog is processed in bounded batches
# instead of one batch holding every file.
MAX_FILES_PER_TRIGGER = 1000

# Part of every default stream location: raise it when a stream's state or
# output schema changes, so the new version starts from a fresh checkpoint.
LAYOUT_VERSION = "v3"


def _locations(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = work_dir(spark, "streams", name, LAYOUT_VERSION, folder_tag(folder))
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def run_keyed(
    spark: SparkSession,
    keyed: reports.KeyedStream,
    out_path: str,
    checkpoint: str,
) -> DataFrame:
    """Run a keyed running aggregate to completion and return its current rows."""
    merge = latest_of(list(keyed.keys))
    start_changelog(keyed.frame, out_path, checkpoint, merge=merge).awaitTermination()
    return read_changelog(spark, out_path, merge, keyed.frame.schema)


def _keyed_job(report, name: str, source=stream_trips_from_folder):
    def job(
        spark: SparkSession,
        folder: str,
        out_path: str | None = None,
        checkpoint: str | None = None,
        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    ) -> DataFrame:
        default_out, default_ckpt = _locations(spark, name, folder)
        rows = source(spark, folder, max_files_per_trigger)
        return run_keyed(spark, report(rows), out_path or default_out, checkpoint or default_ckpt)

    job.__name__ = name
    job.__doc__ = report.__doc__
    return job


stream_rides_by_hour = _keyed_job(reports.rides_by_hour, "stream_rides_by_hour")
stream_tips_by_zone = _keyed_job(reports.tips_by_zone, "stream_tips_by_zone")
stream_fares_by_day = _keyed_job(reports.fares_by_day, "stream_fares_by_day")
stream_hourly_windows = _keyed_job(reports.hourly_windows, "stream_hourly_windows")
stream_rides_outside_month = _keyed_job(reports.rides_outside_month, "stream_rides_outside_month")
stream_late_arrivals = _keyed_job(reports.late_arrivals, "stream_late_arrivals", stream_receipts_from_folder)
stream_service_summary = _keyed_job(reports.service_summary, "stream_service_summary")


def stream_record_register(
    spark: SparkSession,
    folder: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """One row per meter record, however often and however late its copies were received.

    Each batch adds up its own receipts, and the table merges those sums, so no state
    is held for records that may never be sent again.
    """
    default_out, default_ckpt = _locations(spark, "stream_record_register", folder)
    out_path, checkpoint = out_path or default_out, checkpoint or default_ckpt
    receipts = stream_receipts_from_folder(spark, folder, max_files_per_trigger)
    schema = reports.receipts_per_record(spark.createDataFrame([], receipts.schema)).schema
    start_changelog(
        receipts, out_path, checkpoint, output_mode="append", transform=reports.receipts_per_record,
        merge=reports.merge_record_copies, state_partitions=None,
    ).awaitTermination()
    return reports.record_register(read_changelog(spark, out_path, reports.merge_record_copies, schema))


def stream_top_locations(
    spark: SparkSession,
    folder: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Ten busiest locations per service, re-ranked and replaced after every batch.

    The running counts are a complete-mode aggregate (one row per location,
    a bounded state); each batch ranks them and writes the whole ranking.
    """
    default_out, default_ckpt = _locations(spark, "stream_top_locations", folder)
    out_path, checkpoint = out_path or default_out, checkpoint or default_ckpt
    trips = stream_trips_from_folder(spark, folder, max_files_per_trigger)
    counts = reports.location_totals(trips).frame
    query = start_changelog(
        counts, out_path, checkpoint, output_mode="complete", transform=reports.rank_locations
    )
    query.awaitTermination()
    schema = reports.rank_locations(spark.createDataFrame([], counts.schema)).schema
    ranking = read_latest_snapshot(spark, out_path, schema)
    return sort_bounded(ranking, F.desc("total_count"), "loc_id", "service")


def stream_zone_names(
    spark: SparkSession,
    folder: str,
    out_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append every arriving trip with its zone names to a Parquet table."""
    default_out, default_ckpt = _locations(spark, "stream_zone_names", folder)
    out_path, checkpoint = out_path or default_out, checkpoint or default_ckpt
    trips = stream_trips_from_folder(spark, folder, max_files_per_trigger)
    names = bounded_broadcast(zone_lookup(zones_from_folder(spark, folder)))
    start_append(reports.zone_names(trips, names), out_path, checkpoint).awaitTermination()
    return spark.read.parquet(out_path)
