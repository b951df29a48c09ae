"""Approximate aggregates with stated error bounds.

Sketches keep memory per group fixed however many trips a group holds:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
quantiles, both merged map-side like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.time import duration_seconds
from taxilens.operators.common import per_service

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.02


def approx_zone_pairs_per_day(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct (pickup, dropoff) zone pairs per service and pickup date.

    A pair is packed into one 64-bit value; trips lacking either id add
    nothing, so a date whose trips all lack an id reports 0.
    """
    pair = F.when(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
        F.col("PULocationID").cast("long") * F.lit(1 << 32) + F.col("DOLocationID").cast("long"),
    )
    return trips.groupBy("service", F.to_date("pickup_ts").alias("date")).agg(
        F.approx_count_distinct(pair, rsd).alias("approx_pairs")
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``fare_amount`` per service."""
    return per_service(
        trips,
        F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "service",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_duration_quantiles_by_hour(
    trips: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median duration (seconds) per service and dropoff hour."""
    return trips.groupBy("service", F.hour("dropoff_ts").alias("hour")).agg(
        F.percentile_approx(duration_seconds(), 0.5, accuracy).cast("long").alias("median_duration")
    )


def approx_heavy_pickup_zones(trips: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Pickup zones holding at least ``share`` of their service's trips.

    Location ids form a small domain, so exact per-zone counts cost no more
    than a sketch: partial aggregation leaves one row per zone and task. The
    service total (null zones included) comes from a window over that small
    aggregate.
    """
    per_zone = trips.groupBy("service", F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("approx_rides")
    )
    total = F.sum("approx_rides").over(Window.partitionBy("service"))
    return (
        per_zone.withColumn("_n", total)
        .where(F.col("zone_id").isNotNull() & (F.col("approx_rides") >= F.lit(share) * F.col("_n")))
        .select("service", "zone_id", "approx_rides")
    )
