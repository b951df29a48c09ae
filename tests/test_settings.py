"""Settings of the reports, and repairs of rare rows, on trips worked out by hand."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from taxilens.operators import breakdowns, enrich, metrics
from taxilens.plans import batch, report
from taxilens.sources.tables import YELLOW_TRIPS, table_path
from taxilens.sources.trips import MissingColumnError
from tests.fixtures import GOLDEN_TRIPS, golden_folder, trip_table, write_folder


@pytest.fixture()
def golden(spark, tmp_path):
    return batch.read_trips(spark, golden_folder(str(tmp_path / "golden")))


def test_reports_group_on_the_time_asked_for(golden):
    by_pickup = {r.hour: r.total_rides for r in breakdowns.peak_hours(golden, time="pickup_ts").collect()}
    assert by_pickup == {23: 3, 8: 2, 0: 1, 12: 1}
    fares = {r.date.day: r.total_fares for r in breakdowns.fares_by_day(golden, 2024, 1, time="pickup_ts").collect()}
    assert fares == {31: 10.0}


def test_plain_first_and_last_ride(golden):
    row = metrics.earliest_latest_ride(golden, by_time_of_day=False).where("service = 'yellow'").first()
    assert (row.earliest_pickup, row.latest_dropoff) == (dt.datetime(2024, 1, 31, 23, 50), dt.datetime(2024, 3, 1, 0, 5))


def test_rides_by_dropoff_zone_and_another_date_pattern(spark, golden, tmp_path):
    zones = batch.read_zones(spark, str(tmp_path / "golden"))
    assert enrich.rides_in_known_zones(golden, zones, "DOLocationID").count() == 7
    weather = spark.createDataFrame([("2024-02-04", 1.5, 3.0)], "time string, precipitation_mm double, temperature_c double")
    paired = enrich.rides_with_weather(golden, weather, pattern="yyyy-MM-dd").collect()
    assert [(r.date, r.total_rides, r.precipitation_mm) for r in paired] == [(dt.date(2024, 2, 4), 2, 1.5)]


def test_report_of_another_month(spark, tmp_path):
    folder = golden_folder(str(tmp_path / "in"))
    report.full_report(spark, folder, str(tmp_path / "out"), 2024, 3).collect()
    fares = spark.read.parquet(str(tmp_path / "out" / "fares_by_day_yellow")).collect()
    assert [(r.date, r.total_fares) for r in fares] == [(dt.date(2024, 3, 1), 8.0)]


def test_nulls_in_different_columns_are_different_records(spark, tmp_path):
    t = "2024-02-01 08:00:00"

    def trip(pickup_zone, dropoff_zone):
        return (1, 1, t, t, 1, 1.0, pickup_zone, dropoff_zone, 1, 5.0, 0.0, 5.0)

    # Made-up trips: two that differ in which zone is missing, and one sent three times.
    rows = [trip(None, 132), trip(132, None)] + 3 * [trip(None, 7)]
    got = batch.duplicate_trip_records(spark, write_folder(str(tmp_path), rows, [])).where("service = 'yellow'").first()
    assert (got.trips, got.repeated_records, got.extra_copies) == (5, 1, 2)


def test_every_missing_column_is_named_and_case_is_ignored(spark, tmp_path):
    folder = write_folder(str(tmp_path), GOLDEN_TRIPS, [])
    table = trip_table(GOLDEN_TRIPS, "tpep", full_layout=True)
    renamed = table.rename_columns(["airport_fee" if c == "Airport_fee" else c for c in table.column_names])
    pq.write_table(renamed, table_path(folder, YELLOW_TRIPS))
    assert batch.read_trips(spark, folder).count() == 7
    for column in table.column_names:
        pq.write_table(table.drop([column]), table_path(folder, YELLOW_TRIPS))
        with pytest.raises(MissingColumnError, match=column):
            batch.read_trips(spark, folder)


def test_forecast_reads_the_trips_once(spark, small_dir):
    plan = batch.zone_demand_forecast(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan.lower()
