"""Dimension sources: the taxi-zone lookup and the daily weather series.

Both are published as headed CSV files; a Parquet copy with the same header
names is read the same way. CSV text is read as strings and cast by column
name, never by position and never by type inference, so a date column is
always kept as text and extra or reordered columns do no harm.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.sources.tables import TAXI_ZONES, WEATHER_DAILY, table_path

# Zone lookup columns and types.
ZONE_SCHEMA: tuple[tuple[str, str], ...] = (
    ("LocationID", "bigint"),
    ("Borough", "string"),
    ("zone", "string"),
    ("service_zone", "string"),
)

# Weather measures kept, with the header names they may carry (with or
# without the unit suffix of the published CSV).
WEATHER_MEASURES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("precipitation_mm", ("precipitation_sum", "precipitation_sum (mm)")),
    ("temperature_c", ("temperature_2m_mean", "temperature_2m_mean (°C)")),
)


def _load(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        # Every field stays text; typed columns are cast by name below.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.format(fmt).load(path)


def read_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Taxi-zone lookup with its header names; text kept byte for byte."""
    raw = _load(spark, path, fmt)
    have = set(raw.columns)
    if "LocationID" not in have:
        raise ValueError("zone lookup lacks column LocationID")
    cols = []
    for name, dtype in ZONE_SCHEMA:
        c = F.col(f"`{name}`").cast(dtype) if name in have else F.lit(None).cast(dtype)
        cols.append(c.alias(name))
    return raw.select(*cols)


def read_weather(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Daily weather with ``time`` as stored text and the two measures renamed."""
    raw = _load(spark, path, fmt)
    have = set(raw.columns)
    if "time" not in have:
        raise ValueError("weather series lacks column time")
    cols = [F.col("time").cast("string").alias("time")]
    for out, names in WEATHER_MEASURES:
        found = next((n for n in names if n in have), None)
        if found is None:
            raise ValueError(f"weather series lacks column {names[0]}")
        cols.append(F.col(f"`{found}`").cast("double").alias(out))
    return raw.select(*cols)


def _from_folder(spark: SparkSession, folder: str, table: str, reader) -> DataFrame:
    """Read ``<table>.parquet`` from a table folder, or ``<table>.csv`` when there is no Parquet copy."""
    try:
        return reader(spark, table_path(folder, table), "parquet")
    except AnalysisException:
        return reader(spark, os.path.join(folder, f"{table}.csv"), "csv")


def zones_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return _from_folder(spark, folder, TAXI_ZONES, read_zones)


def weather_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return _from_folder(spark, folder, WEATHER_DAILY, read_weather)
