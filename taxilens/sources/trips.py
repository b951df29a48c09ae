"""Trip sources: one canonical trip table for both taxi services.

Each service exports meter records with its own timestamp prefix (``tpep`` for
yellow cabs, ``lpep`` for green cabs) and its own column order. The canonical
trip table binds every column **by name**, renames the two timestamps to
``pickup_ts``/``dropoff_ts``, casts each column to one type, and tags rows with
a ``service`` column. Rows are never cleaned, dropped or deduplicated.

The canonical frame is a ``unionByName`` of the two scans, so Catalyst still
prunes columns and pushes filters into each Parquet scan, and a filter on
``service`` removes the other branch entirely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from taxilens.sources.tables import GREEN_TRIPS, YELLOW_TRIPS, table_path


@dataclass(frozen=True)
class Service:
    """A taxi service and the prefix of its timestamp columns."""

    name: str
    prefix: str
    table: str

    @property
    def pickup_column(self) -> str:
        return f"{self.prefix}_pickup_datetime"

    @property
    def dropoff_column(self) -> str:
        return f"{self.prefix}_dropoff_datetime"


YELLOW = Service("yellow", "tpep", YELLOW_TRIPS)
GREEN = Service("green", "lpep", GREEN_TRIPS)
SERVICES: tuple[Service, ...] = (YELLOW, GREEN)
SERVICE_NAMES: tuple[str, ...] = tuple(s.name for s in SERVICES)

# Canonical trip columns and their types, in output order.
TRIP_SCHEMA: tuple[tuple[str, str], ...] = (
    ("service", "string"),
    ("VendorID", "int"),
    ("pickup_ts", "timestamp_ntz"),
    ("dropoff_ts", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
    ("ehail_fee", "double"),
    ("trip_type", "bigint"),
)
TRIP_COLUMNS: tuple[str, ...] = tuple(n for n, _ in TRIP_SCHEMA)

# Columns that a service does not export; they are null for it. A source that
# lacks any other column is rejected on load.
NOT_EXPORTED: dict[str, tuple[str, ...]] = {
    "yellow": ("ehail_fee", "trip_type"),
    "green": ("Airport_fee",),
}

# The columns of a whole trip as the row-preserving reports return it.
TRIP_ROW_COLUMNS: tuple[str, ...] = (
    "service",
    "VendorID",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


class MissingColumnError(ValueError):
    """A trip source lacks a column the reports need."""


def as_wall_clock(c: Column, source_type) -> Column:
    # Zone-less values are used as they are; zoned ones are read in the session zone.
    return c if isinstance(source_type, TimestampNTZType) else c.cast("timestamp_ntz")


def canonical_trips(raw: DataFrame, service: Service) -> DataFrame:
    """Bind one service's raw meter export to the canonical trip columns.

    Works on batch and streaming frames alike. Extra source columns are
    ignored and any column order is accepted. Names match in any case, as some
    exports write ``airport_fee``. Columns that the service does not export are
    null; any other missing column raises :class:`MissingColumnError`.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    renames = {service.pickup_column: "pickup_ts", service.dropoff_column: "dropoff_ts"}
    canonical = {c.lower(): c for c in TRIP_COLUMNS}
    available = {renames.get(name, canonical.get(name.lower(), name)): name for name in fields}
    absent = ("service", *NOT_EXPORTED[service.name])
    missing = [c for c in TRIP_COLUMNS if c not in available and c not in absent]
    if missing:
        wanted = [
            {"pickup_ts": service.pickup_column, "dropoff_ts": service.dropoff_column}.get(c, c)
            for c in missing
        ]
        raise MissingColumnError(
            f"{service.name} trips lack required column(s): {', '.join(wanted)}"
        )
    cols = []
    for name, dtype in TRIP_SCHEMA:
        if name == "service":
            cols.append(F.lit(service.name).alias(name))
        elif name in available:
            src = available[name]
            c = F.col(f"`{src}`")
            if dtype == "timestamp_ntz":
                c = as_wall_clock(c, fields[src])
            elif fields[src].simpleString() != dtype:
                c = c.cast(dtype)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def read_service_trips(spark: SparkSession, path: str, service: Service) -> DataFrame:
    """Scan one service's Parquet trips into canonical columns."""
    return canonical_trips(spark.read.parquet(path), service)


def read_trips(spark: SparkSession, yellow_path: str, green_path: str) -> DataFrame:
    """Both services' trips as one canonical table with a ``service`` column."""
    return read_service_trips(spark, yellow_path, YELLOW).unionByName(
        read_service_trips(spark, green_path, GREEN)
    )


def trips_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical trips of both services from a table folder."""
    return read_trips(
        spark, table_path(folder, YELLOW.table), table_path(folder, GREEN.table)
    )


def for_service(trips: DataFrame, service: str) -> DataFrame:
    """One service's rows of the canonical table (prunes the other scan)."""
    return trips.where(F.col("service") == F.lit(service))
