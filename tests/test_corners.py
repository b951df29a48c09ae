"""Corner cases: wall-clock time in a DST zone, NaN, nulls, repartitioning, ties."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from taxilens.plans import batch
from taxilens.sources import trips_from_folder
from taxilens.operators import breakdowns, metrics
from tests.fixtures import write_folder


@pytest.fixture()
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def trip(i, pickup, dropoff, miles=1.0, pu=1, do=2, passengers=1, fare=10.0, tip=1.0, vendor=1, pay=1):
    total = None if fare is None else fare + (tip or 0)
    return (i, vendor, pickup, dropoff, passengers, miles, pu, do, pay, fare, tip, total)


def test_wall_clock_in_daylight_saving_gap(spark, tmp_path, new_york):
    # 02:30 on 2024-03-10 does not exist in New York; the meter reading is kept as is.
    folder = write_folder(
        str(tmp_path),
        [trip(1, "2024-03-10 01:59:59.700000", "2024-03-10 02:30:00.200000")],
        [],
    )
    f = batch.trip_time_features(spark, folder).first()
    assert f.dropoff_ts == dt.datetime(2024, 3, 10, 2, 30, 0, 200000)
    assert (f.hour, f.day_of_week, f.day_of_week_num) == (2, "Sunday", 1)
    assert f.duration_in_seconds == 1801
    assert batch.rides_by_hour(spark, folder).first().hour == 1
    ranked = batch.earliest_latest_ride(spark, folder).where("service = 'yellow'").first()
    assert ranked.earliest_pickup == dt.datetime(2024, 3, 10, 1, 59, 59, 700000)
    assert ranked.latest_dropoff == dt.datetime(2024, 3, 10, 2, 30, 0, 200000)


def test_nan_distance_and_sub_second_times(spark, tmp_path):
    folder = write_folder(
        str(tmp_path),
        [
            trip(1, "2024-02-01 10:00:00.900000", "2024-02-01 10:00:01.100000", miles=float("nan")),
            trip(2, "2024-02-01 11:00:00", "2024-02-01 10:59:00", miles=2.0, fare=-5.0),
        ],
        [],
    )
    summary = batch.service_summary(spark, folder).where("service = 'yellow'").first()
    assert summary.rides_over_distance == 2  # NaN counts as longer than any distance
    assert math.isnan(summary.longest_ride) and summary.shortest_ride == 2.0
    assert math.isnan(summary.avg_speed_mph)
    speed = batch.average_speed(spark, folder).where("service = 'yellow'").first()
    assert speed.total_seconds == 1 - 60
    assert len(batch.long_trips(spark, folder).collect()) == 1
    assert batch.fares_by_day(spark, folder).first().total_fares == 5.0


def test_zero_total_duration_gives_null_speed(spark, tmp_path):
    folder = write_folder(str(tmp_path), [trip(1, "2024-02-01 10:00:00", "2024-02-01 10:00:00")], [])
    row = batch.average_speed(spark, folder).where("service = 'yellow'").first()
    assert row.total_seconds == 0 and row.avg_speed_mph is None


def test_single_passenger_value_gives_null_threshold(spark, tmp_path):
    folder = write_folder(
        str(tmp_path),
        [trip(1, "2024-02-01 10:00:00", "2024-02-01 10:10:00", passengers=3),
         trip(2, "2024-02-01 10:00:00", "2024-02-01 10:10:00", passengers=None)],
        [],
    )
    stats = batch.passenger_stats(spark, folder).where("service = 'yellow'").first()
    assert stats.avg_passenger_count == 3.0 and stats.stddev_passenger_count is None
    assert batch.unusual_passenger_trips(spark, folder).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_earliest_latest_ties_use_full_timestamp(spark, tmp_path, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _check_earliest_latest_ties(spark, tmp_path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _check_earliest_latest_ties(spark, tmp_path):
    folder = write_folder(
        str(tmp_path),
        [
            trip(1, "2024-02-05 00:01:00", "2024-02-05 23:59:00"),
            trip(2, "2024-02-03 00:01:00", "2024-02-03 23:59:00"),
            trip(3, "2024-02-04 00:01:00.000001", "2024-02-04 23:58:59.999999"),
        ],
        [],
    )
    row = batch.earliest_latest_ride(spark, folder).where("service = 'yellow'").first()
    assert row.earliest_pickup == dt.datetime(2024, 2, 3, 0, 1)
    assert row.latest_dropoff == dt.datetime(2024, 2, 5, 23, 59)


def test_top_locations_tie_at_rank_ten_goes_to_smaller_id(spark, tmp_path):
    rows = [trip(i, "2024-02-01 10:00:00", "2024-02-01 10:10:00", pu=i, do=i) for i in range(1, 13)]
    folder = write_folder(str(tmp_path), rows, [])
    got = [r.loc_id for r in batch.top_locations(spark, folder).where("service = 'yellow'").collect()]
    assert got == list(range(1, 11))


def test_weather_impossible_and_iso_dates_dropped(spark, tmp_path):
    weather = [
        ("2/30/2024", 1.0, 1.0),
        ("2024-02-20", 1.0, 1.0),
        (" 2/5/2024", 1.0, 1.0),
        ("2/14/2024", float("nan"), 3.0),
        ("2/14/2024", 2.0, None),
    ]
    folder = write_folder(str(tmp_path), [], [], weather=weather)
    kept = sorted(tuple(r) for r in batch.daily_weather(spark, folder).collect())
    assert kept == [(dt.date(2024, 2, 14), 0.0, 3.0), (dt.date(2024, 2, 14), 2.0, 0.0)]
    rejected = sorted(r.time for r in batch.rejected_weather_rows(spark, folder).collect())
    assert rejected == [" 2/5/2024", "2/30/2024", "2024-02-20"]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    trips = trips_from_folder(spark, small_dir)
    for op in (breakdowns.rides_by_hour, breakdowns.hourly_speed, metrics.service_summary):
        a = sorted(map(tuple, op(trips).collect()), key=str)
        b = sorted(map(tuple, op(trips.repartition(13)).collect()), key=str)
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            for x, y in zip(ra, rb):
                if isinstance(x, float) and not math.isnan(x):
                    assert math.isclose(x, y, rel_tol=1e-9)
                elif not (isinstance(x, float) and math.isnan(x)):
                    assert x == y


def test_counts_sum_to_ride_count(spark, odd_dir):
    rides = {r.service: r.total_rides for r in batch.ride_count(spark, odd_dir).collect()}
    for job, col in ((batch.rides_by_hour, "rides_count"), (batch.peak_hours, "total_rides"),
                     (batch.rides_by_payment_type, "rides_count")):
        sums = {r.service: r.total for r in job(spark, odd_dir).groupBy("service").agg({col: "sum"})
                .withColumnRenamed(f"sum({col})", "total").collect()}
        assert sums == rides


def test_null_vendor_fare_tip_and_timestamp(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from taxilens.sources.tables import YELLOW_TRIPS, table_path
    from tests.fixtures import trip_table

    folder = write_folder(str(tmp_path), [], [])
    rows = [
        trip(1, "2024-02-01 10:00:00", "2024-02-01 10:30:00", fare=None, tip=None, vendor=None),
        trip(2, "2024-02-01 11:00:00", "2024-02-01 11:20:00", fare=8.0, tip=2.0, vendor=2),
        trip(3, "2024-02-01 09:00:00", "2024-02-01 09:10:00", fare=4.0, tip=None, vendor=2),
    ]
    table = trip_table(rows, "tpep")
    # One made-up record lost its pickup time in transit.
    pickups = table.column("tpep_pickup_datetime").to_pylist()
    pickups[2] = None
    table = table.set_column(1, "tpep_pickup_datetime", pa.array(pickups, pa.timestamp("us")))
    pq.write_table(table, table_path(folder, YELLOW_TRIPS))

    tips = {r.vendor_id: r.max_tip for r in batch.max_tip_by_vendor(spark, folder).collect()}
    assert tips == {None: None, 2: 2.0}
    fares = batch.fares_by_day(spark, folder).collect()
    assert [(r.date, r.total_fares) for r in fares] == [(dt.date(2024, 2, 1), 12.0)]
    row = batch.earliest_latest_ride(spark, folder).where("service = 'yellow'").first()
    assert row.earliest_pickup == dt.datetime(2024, 2, 1, 10, 0)
    assert row.latest_dropoff == dt.datetime(2024, 2, 1, 11, 20)
    hours = {r.hour: r.rides_count for r in batch.rides_by_hour(spark, folder).collect()}
    assert hours == {None: 1, 10: 1, 11: 1}
    assert batch.ride_count(spark, folder).where("service = 'yellow'").first().total_rides == 3


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, tmp_path, zone):
    from taxilens.functions.time import wall_clock_instant, wall_clock_of

    def run():
        fares = sorted(tuple(r) for r in batch.fares_by_day(spark, small_dir).collect())
        forecast = batch.zone_demand_forecast(spark, small_dir)
        span = forecast.agg({"hour_start": "min"}).first()[0], forecast.agg({"hour_start": "max"}).first()[0]
        quality = sorted(tuple(r) for r in batch.trip_quality_summary(spark, small_dir).collect())
        frame = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5),)], "ts timestamp_ntz")
        round_trip = frame.select(wall_clock_of(wall_clock_instant("ts")).alias("t")).first().t
        return fares, span, quality, round_trip

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        expected = run()
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert expected[1] == (dt.datetime(2024, 2, 23, 0, 0), dt.datetime(2024, 2, 29, 23, 0))
    assert expected[3] == dt.datetime(2024, 3, 10, 2, 30, 5)
    assert got == expected


@pytest.mark.parametrize(
    "name, key",
    [
        ("hourly_averages", lambda r: r.hour),
        ("weekday_averages", lambda r: r.day_of_week_num),
        ("rides_by_hour", lambda r: r.hour),
        ("fares_by_day", lambda r: r.date),
        ("peak_hours", lambda r: (-r.total_rides, r.hour)),
        ("top_payment_methods", lambda r: -r["count"]),
        ("top_locations", lambda r: (-r.total_count, r.loc_id)),
        ("tips_by_zone", lambda r: r.zone_id),
        ("rides_with_weather", lambda r: (r.total_rides, r.date)),
        ("unusual_passenger_trips", lambda r: -r.passenger_count),
    ],
)
def test_report_order_holds_over_the_whole_result(spark, small_dir, name, key):
    keys = [key(r) for r in getattr(batch, name)(spark, small_dir).collect()]
    assert keys == sorted(keys)
