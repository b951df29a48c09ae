"""Where the input tables live.

A *table folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files). The helpers here only
build paths; reading is done by the typed readers in this package.
"""

from __future__ import annotations

import os

YELLOW_TRIPS = "yellow_trips"
GREEN_TRIPS = "green_trips"
TAXI_ZONES = "taxi_zones"
WEATHER_DAILY = "weather_daily"
METER_RECEIPTS = "meter_receipts"


def table_path(folder: str, table: str) -> str:
    """Path of ``table`` inside a table folder."""
    return os.path.join(folder, f"{table}.parquet")
