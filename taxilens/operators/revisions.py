"""Ride counts per pickup date, kept current by one load a night, with a log of revisions.

Meter records arrive up to weeks late and several times. Each load adds the rides that
arrived that night for the first time. Three tables lie under one folder, each with a
partition per ``load_date``:

* ``rides_counted``: the rides that a load counted,
* ``revisions``: the pickup dates whose count it changed,
* ``ride_counts``: all counts after it; the latest partition is the current table.

A load reads only partitions from before its first night and replaces its own, so one that
stopped halfway or is repeated leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COUNTED, REVISIONS, COUNTS = "rides_counted", "revisions", "ride_counts"
SCHEMAS = {
    COUNTED: "service string, record_id bigint, pickup_date date, load_date date",
    REVISIONS: "service string, pickup_date date, new_rides bigint, rides_so_far bigint, load_date date",
    COUNTS: "service string, pickup_date date, rides bigint, load_date date",
}


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}")
    except AnalysisException:  # nothing loaded yet
        return spark.createDataFrame([], SCHEMAS[table])


def _replace(rows: DataFrame, root: str, table: str) -> None:
    """Write the partitions of the load dates in ``rows``, each in files of a sensible size."""
    (
        rows.hint("rebalance", "load_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(f"{root}/{table}")
    )


def _counts_at(spark: SparkSession, root: str, before: dt.date | None = None) -> DataFrame:
    counts = _read(spark, root, COUNTS)
    if before:
        counts = counts.where(F.col("load_date") < F.lit(before))
    latest = counts.agg(F.max("load_date")).first()[0]
    return counts.where(F.col("load_date") == F.lit(latest)).drop("load_date")


def load_nights(receipts: DataFrame, root: str, first: dt.date, last: dt.date | None = None) -> None:
    """Load the receipts that arrived on ``first``, or on all dates from it up to ``last``.

    Nights are loaded in date order. Several at once, such as a backlog, give the same
    tables as one after the other. A ride counts on the night of its earliest receipt (by
    receipt number if several came at once), under the pickup date that it states.
    Receipts without a record id or a pickup time are left out.
    """
    spark, last = receipts.sparkSession, last or first
    arrived = F.to_date("received_at").between(F.lit(first), F.lit(last))
    usable = F.col("record_id").isNotNull() & F.col("pickup_datetime").isNotNull()
    earliest = F.min(F.struct("received_at", "receipt_id", "pickup_datetime")).alias("r")
    earlier = _read(spark, root, COUNTED).where(F.col("load_date") < F.lit(first))
    new = (
        receipts.where(arrived & usable)
        .groupBy("service", "record_id")
        .agg(earliest)
        .join(earlier, ["service", "record_id"], "left_anti")
    )
    _replace(
        new.select(
            "service", "record_id", F.to_date("r.pickup_datetime").alias("pickup_date"),
            F.to_date("r.received_at").alias("load_date"),
        ),
        root, COUNTED,
    )

    counted = _read(spark, root, COUNTED).where(F.col("load_date").between(F.lit(first), F.lit(last)))
    changes = counted.groupBy("service", "pickup_date", "load_date").agg(F.count(F.lit(1)).alias("new_rides"))
    before = _counts_at(spark, root, first)
    so_far = Window.partitionBy("service", "pickup_date").orderBy("load_date")
    _replace(
        changes.join(before, ["service", "pickup_date"], "left").select(
            "service", "pickup_date", "new_rides",
            (F.coalesce("rides", F.lit(0)) + F.sum("new_rides").over(so_far)).alias("rides_so_far"), "load_date",
        ),
        root, REVISIONS,
    )
    added = changes.select("service", "pickup_date", F.col("new_rides").alias("rides"))
    counts = before.unionByName(added).groupBy("service", "pickup_date").agg(F.sum("rides").alias("rides"))
    _replace(counts.withColumn("load_date", F.lit(last)), root, COUNTS)


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    """One row per pickup date and load that changed its count."""
    return _read(spark, root, REVISIONS).select("service", "pickup_date", "load_date", "new_rides", "rides_so_far")


def read_ride_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rides per service and pickup date after the latest load."""
    return _counts_at(spark, root)
