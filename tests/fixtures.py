"""Small hand-built tables for tests.

All rows are made up for the tests; they imitate the layout of the meter
exports, the zone lookup and the weather file, including their oddities.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from taxilens.sources.tables import GREEN_TRIPS, TAXI_ZONES, WEATHER_DAILY, YELLOW_TRIPS, table_path


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Seven golden trips: (id, vendor, pickup, dropoff, passengers, miles, PU, DO,
# payment, fare, tip, total).
GOLDEN_TRIPS = [
    (1, 1, "2024-01-31 23:50:00", "2024-02-01 00:10:00", 1, 2.0, 1, 2, 1, 10.0, 2.0, 12.0),
    (2, 1, "2024-02-01 08:00:00", "2024-02-01 08:10:00", 1, 1.0, 1, 2, 1, 6.0, 1.0, 7.0),
    (3, 2, "2024-02-01 23:30:00", "2024-02-01 23:55:00", 1, 17.0, 2, 1, 2, 40.0, 0.0, 40.0),
    (4, 2, "2024-02-02 00:05:00", "2024-02-02 00:45:00", 9, 20.0, 2, 3, 1, 50.0, 10.0, 60.0),
    (5, 1, "2024-02-04 08:15:00", "2024-02-04 08:20:00", None, None, 99, 1, None, 5.0, 0.5, 5.5),
    (6, 2, "2024-02-04 12:00:00", "2024-02-04 12:00:00", 1, 0.5, None, 2, 2, 3.0, 0.0, 3.0),
    (7, 1, "2024-02-29 23:45:00", "2024-03-01 00:05:00", 1, 1.5, 4, 1, 1, 8.0, 1.5, 9.5),
]

# Zone 3's name is empty in the published file, which a CSV reader loads as null.
GOLDEN_ZONES = [(1, "Alpha"), (2, "Beta"), (3, None), (4, "Delta"), (4, "Delta East")]

GOLDEN_WEATHER = [
    ("2/1/2024", 0.0, 4.5),
    ("2/2/2024", None, None),
    ("2/3/2024", 1.2, 2.0),
    ("n/a", 9.0, 9.0),
]


# Columns of a full meter export beyond the golden layout, all null here.
EXPORT_EXTRAS = {
    "tpep": {
        "RatecodeID": pa.int64(),
        "store_and_fwd_flag": pa.string(),
        "extra": pa.float64(),
        "mta_tax": pa.float64(),
        "tolls_amount": pa.float64(),
        "improvement_surcharge": pa.float64(),
        "congestion_surcharge": pa.float64(),
        "Airport_fee": pa.float64(),
    },
    "lpep": {
        "RatecodeID": pa.int64(),
        "store_and_fwd_flag": pa.string(),
        "extra": pa.float64(),
        "mta_tax": pa.float64(),
        "tolls_amount": pa.float64(),
        "ehail_fee": pa.float64(),
        "improvement_surcharge": pa.float64(),
        "trip_type": pa.int64(),
        "congestion_surcharge": pa.float64(),
    },
}


def trip_table(rows, prefix: str, extra_columns: bool = False, full_layout: bool = True) -> pa.Table:
    """A meter export of ``rows`` (golden-trip layout) with ``prefix`` timestamps.

    ``full_layout`` adds the remaining export columns as nulls.
    """
    cols = list(zip(*rows)) if rows else [[] for _ in range(12)]
    data = {
        "VendorID": pa.array(cols[1], pa.int32()),
        f"{prefix}_pickup_datetime": pa.array([ts(x) for x in cols[2]], pa.timestamp("us")),
        f"{prefix}_dropoff_datetime": pa.array([ts(x) for x in cols[3]], pa.timestamp("us")),
        "passenger_count": pa.array(cols[4], pa.int64()),
        "trip_distance": pa.array(cols[5], pa.float64()),
        "PULocationID": pa.array(cols[6], pa.int32()),
        "DOLocationID": pa.array(cols[7], pa.int32()),
        "payment_type": pa.array(cols[8], pa.int64()),
        "fare_amount": pa.array(cols[9], pa.float64()),
        "tip_amount": pa.array(cols[10], pa.float64()),
        "total_amount": pa.array(cols[11], pa.float64()),
    }
    if full_layout:
        for name, dtype in EXPORT_EXTRAS[prefix].items():
            data[name] = pa.nulls(len(rows), dtype)
    table = pa.table(data)
    if extra_columns:
        # Reordered, with a column the engine does not know.
        names = list(reversed(table.column_names))
        table = table.select(names).append_column("meter_note", pa.array(["x"] * table.num_rows))
    return table


def write_folder(
    folder: str, yellow, green, zones=GOLDEN_ZONES, weather=GOLDEN_WEATHER, full_layout: bool = True
) -> str:
    """Write a table folder with the given trips, zones and weather; returns the folder."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(trip_table(yellow, "tpep", full_layout=full_layout), table_path(folder, YELLOW_TRIPS))
    pq.write_table(trip_table(green, "lpep", full_layout=full_layout), table_path(folder, GREEN_TRIPS))
    zid, zname = zip(*zones) if zones else ([], [])
    pq.write_table(
        pa.table({"LocationID": pa.array(zid, pa.int64()), "zone": pa.array(zname, pa.string())}),
        table_path(folder, TAXI_ZONES),
    )
    t, p, m = zip(*weather) if weather else ([], [], [])
    pq.write_table(
        pa.table(
            {
                "time": pa.array(t, pa.string()),
                "precipitation_sum": pa.array(p, pa.float64()),
                "temperature_2m_mean": pa.array(m, pa.float64()),
            }
        ),
        table_path(folder, WEATHER_DAILY),
    )
    return folder


def golden_folder(folder: str) -> str:
    """All seven golden trips as yellow trips, no green trips."""
    return write_folder(folder, GOLDEN_TRIPS, [])


def split_golden_folder(folder: str) -> str:
    """Vendor 1 trips as yellow and vendor 2 trips as green."""
    yellow = [r for r in GOLDEN_TRIPS if r[1] == 1]
    green = [r for r in GOLDEN_TRIPS if r[1] == 2]
    return write_folder(folder, yellow, green)
