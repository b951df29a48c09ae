"""Fleet planning: cabs under way, demand surges, rides to share, and records that arrive again.

Only the columns at hand are compared and grouped; every per-hour table is bounded by
the hours of one month, and long trips are cut at hour limits, so no single task has to
sweep over the whole month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxilens.functions.time import hour_start, in_month, wall_clock_literal, wall_clock_micros, weekday_num
from taxilens.operators.breakdowns import REPORT_MONTH, REPORT_YEAR
from taxilens.operators.common import distinct_records, gather, sort_bounded, with_fingerprint
from taxilens.sources.trips import SERVICE_NAMES

HOUR = "INTERVAL 1 HOUR"
SURGE_DEVIATIONS = 3.0
# Two rides can share a cab if they start at most this many microseconds apart.
SHARING_MICROS = 5 * 60 * 1_000_000
UNKNOWN_ZONES = (264, 265)


def _month(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, month, 1), dt.datetime(year + (month == 12), month % 12 + 1, 1)


def trips_under_way(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Per service and hour of the month: the most trips under way at once, when, and the mean.

    A trip is under way from its pickup until just before its dropoff. Records that are
    equal in every column are one trip. Quiet hours have a peak of 0 at their start.
    """
    first, end = _month(year, month)
    first_hour, last_hour = wall_clock_literal(first), wall_clock_literal(end - dt.timedelta(hours=1))
    within = (F.col("pickup_ts") < wall_clock_literal(end)) & (F.col("dropoff_ts") > first_hour)
    spells = (
        distinct_records(trips.where((F.col("pickup_ts") < F.col("dropoff_ts")) & within), "pickup_ts", "dropoff_ts")
        .select(
            "service", "pickup_ts", "dropoff_ts",
            F.explode(
                F.sequence(
                    F.greatest(hour_start("pickup_ts"), first_hour), F.least(hour_start("dropoff_ts"), last_hour), F.expr(HOUR)
                )
            ).alias("hour_start"),
        )
        .select(
            "service", "hour_start",
            F.greatest("pickup_ts", "hour_start").alias("start"),
            F.least(F.col("dropoff_ts"), F.col("hour_start") + F.expr(HOUR)).alias("stop"),
        )
        .where(F.col("start") < F.col("stop"))
    )
    begun = spells.select("service", "hour_start", F.col("start").alias("at"), F.lit(1).alias("change"), (wall_clock_micros("stop") - wall_clock_micros("start")).alias("micros"))
    ended = spells.where(F.col("stop") < F.col("hour_start") + F.expr(HOUR)).select(
        "service", "hour_start", F.col("stop").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("micros")
    )
    services = trips.sparkSession.createDataFrame([(s,) for s in SERVICE_NAMES], "service string")
    hours = services.select("service", F.explode(F.sequence(first_hour, last_hour, F.expr(HOUR))).alias("hour_start"))
    quiet = hours.select("service", "hour_start", F.col("hour_start").alias("at"), F.lit(0).alias("change"), F.lit(0).cast("long").alias("micros"))
    moments = begun.unionByName(ended).unionByName(quiet).groupBy("service", "hour_start", "at").agg(
        F.sum("change").alias("change"), F.sum("micros").alias("micros")
    )
    running = F.sum("change").over(Window.partitionBy("service", "hour_start").orderBy("at"))
    per_hour = moments.withColumn("under_way", running).groupBy("service", "hour_start").agg(
        F.max("under_way").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("under_way"), F.col("at"))).alias("peak_at"),
        (F.sum("micros") / F.lit(3_600_000_000.0)).alias("mean_trips"),
    )
    return sort_bounded(per_hour, "hour_start", "service")


def demand_surges(trips: DataFrame, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Hours in which a zone had far more pickups than usual for that weekday and hour.

    Usual is the mean of the zone's other hours of the month with the same weekday and
    hour of day, quiet ones included. A surge exceeds it by three times its square root,
    the deviation of random arrivals (or by 3, if less than one ride is usual).
    """
    _, end = _month(year, month)
    days = (end - dt.timedelta(days=1)).day
    hourly = (
        trips.where(in_month("pickup_ts", year, month) & F.col("PULocationID").isNotNull())
        .groupBy("service", F.col("PULocationID").alias("zone_id"), hour_start("pickup_ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    alike = Window.partitionBy("service", "zone_id", weekday_num("hour_start"), F.hour("hour_start"))
    day = F.dayofmonth("hour_start")
    others = F.floor((day - 1) / 7) + F.floor((F.lit(days) - day) / 7)  # same weekday, earlier and later
    usual = (F.sum("rides").over(alike) - F.col("rides")) / others
    return (
        hourly.withColumn("usual_rides", usual.cast("double"))
        .where(F.col("rides") > F.col("usual_rides") + SURGE_DEVIATIONS * F.sqrt(F.greatest("usual_rides", F.lit(1.0))))
        .select("service", F.col("zone_id").cast("int").alias("zone_id"), "hour_start", "rides", "usual_rides")
    )


def shared_ride_potential(trips: DataFrame) -> DataFrame:
    """How many rides pooling could save: pairs of trips on one route at nearly the same time.

    Trips between the same two known zones can share a cab if their pickups are at most five
    minutes apart. In a run of trips without a longer gap, neighbours can always be paired,
    so the largest number of pairs is half the trips of the run, rounded down. Runs are found
    within each hour first, then joined across hours: a busy route is spread over many tasks,
    and what is left to join depends on the length of the period, not on the number of trips.
    The trips of an hour are brought together once and sorted, which also puts copies of a
    record side by side.
    """
    known = [F.col(c).isNotNull() & ~F.col(c).isin(*UNKNOWN_ZONES) for c in ("PULocationID", "DOLocationID")]
    route = ["service", "PULocationID", "DOLocationID"]
    within_hour = [*route, "hour"]
    records = with_fingerprint(
        trips.where(known[0] & known[1]), *route[1:], hour_start("pickup_ts").alias("hour"), wall_clock_micros("pickup_ts").alias("first")
    )

    def runs(parts: DataFrame, within: list[str], *order_by: str) -> DataFrame:
        """Join parts (``first``, ``last``, ``trips``) that follow each other without a gap."""
        order = Window.partitionBy(*within).orderBy("first", *order_by)
        begins = F.coalesce(F.col("first") - F.lag("last").over(order) > SHARING_MICROS, F.lit(True))
        numbered = parts.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
        return numbered.groupBy(*within, "run").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")
        )

    in_order = Window.partitionBy(*within_hour).orderBy("first", "_h1", "_h2")
    copy = (F.col("_h1") == F.lag("_h1").over(in_order)) & (F.col("_h2") == F.lag("_h2").over(in_order))
    rides = gather(records, *within_hour).select(
        "*", F.col("first").alias("last"), F.when(copy, 0).otherwise(1).alias("trips")
    )
    hourly = runs(rides, within_hour, "_h1", "_h2")
    # trips without a pickup time are trips, but can't be paired
    pairs = F.when(F.col("first").isNotNull(), F.floor(F.col("trips") / 2)).otherwise(0)
    per_zone = (
        runs(hourly.drop("run", "hour"), route)
        .groupBy("service", F.col("PULocationID").alias("zone_id"))
        .agg(F.sum("trips").alias("trips"), F.sum(pairs).alias("shared_pairs"))
    )
    return per_zone.withColumn("saved_share", F.col("shared_pairs") / F.col("trips"))


def duplicate_arrival_delay(receipts: DataFrame) -> DataFrame:
    """How long after its first copy each further copy of a meter record arrived.

    Copies have the same service and record id; receipts without a record id are left
    out. The first copy is the earliest, by receipt number if several came at once.
    """
    known = receipts.where(F.col("record_id").isNotNull())
    first = (
        known.groupBy("service", "record_id")
        .agg(F.min(F.struct("received_at", "receipt_id")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    again = known.join(first, ["service", "record_id"]).where(F.col("receipt_id") != F.col("first.receipt_id"))
    return again.select(
        "receipt_id", "service", "record_id", F.col("first.received_at").alias("first_received_at"), "received_at",
        ((wall_clock_micros("received_at") - wall_clock_micros("first.received_at")) / F.lit(1e6)).alias("delay_seconds"),
    )
