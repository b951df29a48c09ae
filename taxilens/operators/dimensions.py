"""Dimension cleaning: zone id/name pairs and the daily weather series.

Dimensions are **not** deduplicated: a repeated zone id or weather date stays
repeated, and every join against it multiplies trip rows. ``zone_id_conflicts``
and ``rejected_weather_rows`` make those data problems visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.values import location_key, strict_date, zero_if_missing

WEATHER_DATE_PATTERN = "M/d/yyyy"


def zone_lookup(zones: DataFrame) -> DataFrame:
    """``zone_id`` (LocationID as int, null as 0) and ``zone_name`` as stored, repeats kept."""
    return zones.select(
        location_key("LocationID").alias("zone_id"),
        F.col("zone").alias("zone_name"),
    )


def daily_weather(weather: DataFrame, pattern: str = WEATHER_DATE_PATTERN) -> DataFrame:
    """Weather rows whose text date parses strictly; missing measures become 0.0.

    Rows whose ``time`` is not a real date written exactly as ``pattern`` are
    dropped (see :func:`rejected_weather_rows`). A date stored twice stays twice.
    """
    parsed = weather.select(
        strict_date("time", pattern).alias("date"),
        zero_if_missing("precipitation_mm").alias("precipitation_mm"),
        zero_if_missing("temperature_c").alias("temperature_c"),
    )
    return parsed.where(F.col("date").isNotNull())


def rejected_weather_rows(weather: DataFrame, pattern: str = WEATHER_DATE_PATTERN) -> DataFrame:
    """Weather rows that :func:`daily_weather` drops, with their values unchanged."""
    return weather.where(strict_date("time", pattern).isNull()).select(
        "time", "precipitation_mm", "temperature_c"
    )


def zone_id_conflicts(zones: DataFrame) -> DataFrame:
    """Zone ids held by two or more lookup rows, with copies and distinct names."""
    return (
        zone_lookup(zones)
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("zone_name").alias("distinct_names"),
        )
        .where(F.col("copies") > 1)
    )
