"""Sources bind by name, reject missing columns, keep text as stored; the sink replaces."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from taxilens.sources import (
    MissingColumnError,
    TRIP_COLUMNS,
    read_service_trips,
    read_weather,
    read_zones,
    write_report,
    YELLOW,
)
from tests.fixtures import GOLDEN_TRIPS, trip_table


def test_trips_bind_by_name_with_extra_and_reordered_columns(spark, tmp_path):
    path = str(tmp_path / "yellow.parquet")
    pq.write_table(trip_table(GOLDEN_TRIPS, "tpep", extra_columns=True), path)
    df = read_service_trips(spark, path, YELLOW)
    assert tuple(df.columns) == TRIP_COLUMNS
    first = df.orderBy("pickup_ts").first()
    assert (first.service, first.VendorID, first.fare_amount, first.PULocationID) == ("yellow", 1, 10.0, 1)
    assert first.Airport_fee is None and first.trip_type is None
    assert dict(df.dtypes)["pickup_ts"] == "timestamp_ntz"


def test_missing_required_column_is_named(spark, tmp_path):
    path = str(tmp_path / "yellow.parquet")
    pq.write_table(trip_table(GOLDEN_TRIPS, "tpep").drop(["fare_amount", "tpep_dropoff_datetime"]), path)
    with pytest.raises(MissingColumnError, match="tpep_dropoff_datetime.*fare_amount|fare_amount.*tpep_dropoff_datetime"):
        read_service_trips(spark, path, YELLOW)


def test_csv_dimensions_with_published_headers(spark, tmp_path):
    weather_csv = tmp_path / "weather.csv"
    # Made-up weather rows with the published header names, units included.
    weather_csv.write_text(
        "time,weather_code,precipitation_sum (mm),temperature_2m_mean (°C)\n"
        "2/1/2024,3,0.5,4.5\n"
        "2024-02-20,3,,\n"
        " 2/5/2024,1,1.0,NaN\n",
        encoding="utf-8",
    )
    w = read_weather(spark, str(weather_csv))
    assert w.columns == ["time", "precipitation_mm", "temperature_c"]
    got = [tuple(r) for r in w.collect()]
    assert got[0] == ("2/1/2024", 0.5, 4.5)
    assert got[1] == ("2024-02-20", None, None)
    assert got[2][0] == " 2/5/2024"

    zones_csv = tmp_path / "zones.csv"
    zones_csv.write_text(
        'service_zone,zone,LocationID,Borough\nEWR,Newark Airport,1,EWR\nN/A,"  Spaced  ",2,Queens\n',
        encoding="utf-8",
    )
    z = read_zones(spark, str(zones_csv))
    assert z.columns == ["LocationID", "Borough", "zone", "service_zone"]
    assert dict(z.dtypes)["LocationID"] == "bigint"
    assert [r.zone for r in z.orderBy("LocationID").collect()] == ["Newark Airport", "  Spaced  "]


def test_write_report_replaces_folder_contents(spark, tmp_path):
    out = str(tmp_path / "report")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    second = spark.createDataFrame([(9, "z")], "k int, v string")
    assert write_report(first, out).count() == 3
    back = write_report(second, out)
    assert [tuple(r) for r in back.collect()] == [(9, "z")]
    again = write_report(second, out)
    assert [tuple(r) for r in again.collect()] == [(9, "z")]
    assert os.path.isdir(out)


def test_table_folder_falls_back_to_csv_dimensions(spark, tmp_path):
    from taxilens.plans import batch

    folder = tmp_path / "tables"
    folder.mkdir()
    # Made-up dimension files in the published CSV layout, no Parquet copies.
    (folder / "taxi_zones.csv").write_text("LocationID,Borough,zone,service_zone\n7,Queens,Astoria,Boro Zone\n")
    (folder / "weather_daily.csv").write_text(
        "time,precipitation_sum (mm),temperature_2m_mean (°C)\n2/7/2024,0.3,1.5\n", encoding="utf-8"
    )
    assert [tuple(r) for r in batch.read_zones(spark, str(folder)).collect()] == [(7, "Queens", "Astoria", "Boro Zone")]
    assert [tuple(r) for r in batch.read_weather(spark, str(folder)).collect()] == [("2/7/2024", 0.3, 1.5)]
