"""Readers for trips, zones and weather, and the Parquet report sink."""

from taxilens.sources.dimensions import (
    read_weather,
    read_zones,
    weather_from_folder,
    zones_from_folder,
)
from taxilens.sources.sinks import write_report
from taxilens.sources.tables import (
    GREEN_TRIPS,
    TAXI_ZONES,
    WEATHER_DAILY,
    YELLOW_TRIPS,
    table_path,
)
from taxilens.sources.trips import (
    GREEN,
    NOT_EXPORTED,
    SERVICE_NAMES,
    SERVICES,
    TRIP_COLUMNS,
    TRIP_ROW_COLUMNS,
    YELLOW,
    MissingColumnError,
    Service,
    canonical_trips,
    for_service,
    read_service_trips,
    read_trips,
    trips_from_folder,
)

__all__ = [
    "GREEN",
    "GREEN_TRIPS",
    "MissingColumnError",
    "NOT_EXPORTED",
    "SERVICES",
    "SERVICE_NAMES",
    "Service",
    "TAXI_ZONES",
    "TRIP_COLUMNS",
    "TRIP_ROW_COLUMNS",
    "WEATHER_DAILY",
    "YELLOW",
    "YELLOW_TRIPS",
    "canonical_trips",
    "for_service",
    "read_service_trips",
    "read_trips",
    "read_weather",
    "read_zones",
    "table_path",
    "trips_from_folder",
    "weather_from_folder",
    "write_report",
    "zones_from_folder",
]
