"""Typical travel times between zones, also where few cabs drive directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.time import duration_seconds
from taxilens.operators.common import bounded_broadcast
from taxilens.operators.quality import UNKNOWN_ZONES
from taxilens.session import checkpoint_root

MAX_SECONDS = 10_800
FEWEST_TRIPS = 5
# A path's cost in one number: half seconds times this, plus its legs.
LEGS = 1 << 16
# Tasks for a step of the search; a step works on at most the cube of the number of zones.
SEARCH_TASKS = 32


def direct_times(trips: DataFrame, fewest: int = FEWEST_TRIPS) -> DataFrame:
    """Median duration per ordered pair of different known zones with enough usable trips."""
    pickup, dropoff = F.col("PULocationID"), F.col("DOLocationID")
    usable = trips.where(
        (pickup != dropoff) & ~pickup.isin(*UNKNOWN_ZONES) & ~dropoff.isin(*UNKNOWN_ZONES)
    ).select(pickup.alias("from_zone"), dropoff.alias("to_zone"), duration_seconds().alias("seconds"))
    return (
        usable.where(F.col("seconds").between(1, MAX_SECONDS))
        .groupBy("from_zone", "to_zone")
        .agg(F.median("seconds").alias("direct_seconds"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= fewest)
        .drop("n")
    )


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """The shortest time between every two connected zones, over other zones if that is faster.

    ``seconds`` is the least sum of direct times, ``legs`` the fewest of them that reach it.
    Every step joins the paths found so far end to end, so the number of legs covered
    doubles; it ends when no path gets shorter. Only the first step reads trips.
    """
    checkpoint_root(trips.sparkSession)
    direct = direct_times(trips).checkpoint()
    # medians of whole seconds are multiples of a half, so that costs are exact integers
    cost = (F.col("direct_seconds") * 2).cast("long") * LEGS + 1
    paths = direct.select("from_zone", "to_zone", cost.alias("cost"))
    total = None
    while True:
        now = paths.agg(F.count(F.lit(1)), F.sum("cost")).first()
        if now == total:
            break
        total = now
        onward = bounded_broadcast(paths.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("end"), F.col("cost").alias("more")))
        start = paths.repartition(SEARCH_TASKS, "from_zone")
        joined = start.join(onward, (F.col("to_zone") == F.col("via")) & (F.col("from_zone") != F.col("end")))
        longer = joined.select("from_zone", F.col("end").alias("to_zone"), (F.col("cost") + F.col("more")).alias("cost"))
        paths = paths.unionByName(longer).groupBy("from_zone", "to_zone").agg(F.min("cost").alias("cost")).checkpoint()
    return paths.join(direct, ["from_zone", "to_zone"], "left").select(
        "from_zone", "to_zone", "direct_seconds",
        (F.floor(F.col("cost") / LEGS) / 2).cast("double").alias("seconds"),
        (F.col("cost") % LEGS).cast("int").alias("legs"),
    )
