"""Trip counts that can be published without pointing at single riders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxilens.functions.time import hour_start
from taxilens.functions.values import location_key
from taxilens.operators.common import distinct_records

# No published figure rests on fewer trips.
SMALLEST_GROUP = 10


def open_data_counts(trips: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Trips per group, as finely as groups of at least ``smallest`` trips allow.

    Levels: 1, both zones and the hour of the pickup; 2, both zones and its date; 3, both
    zones and its month; 4, pickup zone and month. A level groups only the trips that no
    finer level publishes, so no trip is counted twice; what is left at the end is
    withheld. Records that are equal in every column are one trip, and a missing zone is 0.

    Trips between the same two zones on one date are brought together once, sorted by hour.
    Levels 1 and 2 are decided there, and only sums per group move on, however many trips
    there are.
    """
    route = ["service", "pickup_zone", "dropoff_zone"]
    rides = distinct_records(
        trips,
        location_key("PULocationID").alias("pickup_zone"),
        location_key("DOLocationID").alias("dropoff_zone"),
        F.to_date("pickup_ts").alias("date"),
        hour_start("pickup_ts").alias("hour"),
        together=["pickup_zone", "dropoff_zone", "date"],
    )
    in_hour = F.count(F.lit(1)).over(Window.partitionBy(*route, "date", "hour"))
    left_on_date = F.count_if(F.col("in_hour") < smallest).over(Window.partitionBy(*route, "date"))
    level = F.when(F.col("in_hour") >= smallest, 1).when(F.col("left_on_date") >= smallest, 2).otherwise(3)
    start = (
        F.when(F.col("level") == 1, F.col("hour"))
        .when(F.col("level") == 2, F.col("date").cast("timestamp_ntz"))
        .otherwise(F.trunc("date", "month").cast("timestamp_ntz"))
    )
    groups = (
        rides.withColumn("in_hour", in_hour)
        .withColumn("left_on_date", left_on_date)
        .withColumn("level", level)
        .groupBy("service", "level", "pickup_zone", "dropoff_zone", start.alias("period_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # only groups of level 3 can be too small here
    small = F.col("trips") < smallest
    return (
        groups.groupBy(
            "service",
            F.when(small, 4).otherwise(F.col("level")).alias("level"),
            "pickup_zone",
            F.when(~small, F.col("dropoff_zone")).alias("dropoff_zone"),
            "period_start",
        )
        .agg(F.sum("trips").alias("trips"))
        .where(F.col("trips") >= smallest)
    )
