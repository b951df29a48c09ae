"""Hand-derived answers for seven golden trips, pinning the program's semantics."""

from __future__ import annotations

import datetime as dt

import pytest

from taxilens.plans import batch
from tests.fixtures import golden_folder, split_golden_folder, ts


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return golden_folder(str(tmp_path_factory.mktemp("golden")))


def rows(df, service="yellow"):
    out = []
    for r in df.collect():
        d = r.asDict()
        if d.pop("service", service) == service:
            out.append(tuple(round(v, 4) if isinstance(v, float) else v for v in d.values()))
    return out


def test_daily_weather_drops_bad_dates_and_fills_nulls(spark, golden):
    got = sorted(rows(batch.daily_weather(spark, golden)))
    assert got == [
        (dt.date(2024, 2, 1), 0.0, 4.5),
        (dt.date(2024, 2, 2), 0.0, 0.0),
        (dt.date(2024, 2, 3), 1.2, 2.0),
    ]


def test_long_and_unusual_trips(spark, golden):
    assert [r[4] for r in rows(batch.long_trips(spark, golden))] == [20.0]
    unusual = rows(batch.unusual_passenger_trips(spark, golden))
    assert [r[3] for r in unusual] == [9]


def test_trips_with_zone_names(spark, golden):
    got = sorted(
        (r.pickup_ts, r.PULocationName, r.DOLocationName)
        for r in batch.trips_with_zone_names(spark, golden).collect()
    )
    assert [(n1, n2) for _, n1, n2 in got] == [
        ("Alpha", "Beta"),
        ("Alpha", "Beta"),
        ("Beta", "Alpha"),
        ("Beta", None),
        ("", "Alpha"),
        ("", "Beta"),
        ("Delta", "Alpha"),
        ("Delta East", "Alpha"),
    ]


def test_tips_by_zone(spark, golden):
    got = rows(batch.tips_by_zone(spark, golden))
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert sorted(got, key=lambda r: (r[0], r[1] or "")) == [
        (0, None, 0.0),
        (1, "Alpha", 3.0),
        (2, "Beta", 10.0),
        (4, "Delta", 1.5),
        (4, "Delta East", 1.5),
        (99, None, 0.5),
    ]


def test_rides_with_weather(spark, golden):
    assert rows(batch.rides_with_weather(spark, golden)) == [
        (dt.date(2024, 2, 2), 1, 0.0, 0.0),
        (dt.date(2024, 2, 1), 2, 0.0, 4.5),
    ]


def test_avg_ticket_price_by_service(spark, tmp_path):
    folder = split_golden_folder(str(tmp_path))
    (row,) = batch.avg_ticket_price(spark, folder).collect()
    assert round(row.yellow_price, 4) == 8.5
    assert round(row.green_price, 4) == 34.3333


def test_rides_in_known_zones(spark, golden):
    got = sorted((r.zone_id, r.pickup_ts, r.zone_name) for r in batch.rides_in_known_zones(spark, golden).collect())
    assert [(z, n) for z, _, n in got] == [
        (1, "Alpha"),
        (1, "Alpha"),
        (2, "Beta"),
        (2, "Beta"),
        (4, "Delta"),
        (4, "Delta East"),
    ]


def test_scalar_metrics(spark, golden):
    assert rows(batch.ride_count(spark, golden)) == [(7,)]
    assert rows(batch.earliest_latest_ride(spark, golden)) == [
        (ts("2024-02-02 00:05:00"), ts("2024-02-01 23:55:00"))
    ]
    assert rows(batch.total_passengers(spark, golden)) == [(14,)]
    assert rows(batch.rides_over_distance(spark, golden)) == [(4,)]
    assert rows(batch.distance_range(spark, golden)) == [(0.0, 20.0)]
    assert rows(batch.average_speed(spark, golden)) == [(7200, 42.0, 21.0)]
    assert rows(batch.passenger_stats(spark, golden)) == [(2.3333, 3.266, 8.8653)]
    assert rows(batch.trip_averages(spark, golden)) == [(7.0, 1028.5714)]


def test_empty_service_gets_zero_counts_and_null_measures(spark, golden):
    green = rows(batch.service_summary(spark, golden), service="green")
    assert green == [(0, None, None, 0, 0, None, None, None)]
    assert rows(batch.passenger_stats(spark, golden), service="green") == [(None, None, None)]
    assert rows(batch.unusual_passenger_trips(spark, golden), service="green") == []


def test_hourly_and_weekday_averages(spark, golden):
    assert rows(batch.hourly_averages(spark, golden)) == [
        (0, 7.8333, 1600.0),
        (8, 1.0, 450.0),
        (12, 0.5, 0.0),
        (23, 17.0, 1500.0),
    ]
    assert rows(batch.weekday_averages(spark, golden)) == [
        ("Sunday", 1, 0.5, 150.0),
        ("Thursday", 5, 6.6667, 1100.0),
        ("Friday", 6, 10.75, 1800.0),
    ]


def test_counts_by_payment_hour_vendor_and_day(spark, golden):
    assert sorted(rows(batch.rides_by_payment_type(spark, golden)), key=str) == sorted(
        [(1, 4), (2, 2), (None, 1)], key=str
    )
    assert rows(batch.rides_by_hour(spark, golden)) == [(0, 1), (8, 2), (12, 1), (23, 3)]
    assert sorted(rows(batch.max_tip_by_vendor(spark, golden))) == [(1, 2.0), (2, 10.0)]
    assert rows(batch.fares_by_day(spark, golden)) == [
        (dt.date(2024, 2, 1), 56.0),
        (dt.date(2024, 2, 2), 50.0),
        (dt.date(2024, 2, 4), 8.0),
    ]


def test_rankings(spark, golden):
    # (loc_id, pickup_count, dropoff_count, total_count)
    assert rows(batch.top_locations(spark, golden)) == [(1, 2, 3, 5), (2, 2, 3, 5)]
    assert rows(batch.peak_hours(spark, golden)) == [(0, 3), (8, 2), (12, 1), (23, 1)]
    assert rows(batch.top_payment_methods(spark, golden)) == [(1, 4), (2, 2), (None, 0)]
