"""Streaming trip sources: meter exports arriving as Parquet files.

A source path is a folder that receives Parquet files, or one Parquet file
(then its folder is watched for files of that name). The schema is taken
from the files present when the stream is defined, since file streams need
a fixed schema. Rows are bound to the canonical trip columns by name, exactly
as in batch reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from taxilens.sources.tables import METER_RECEIPTS, table_path
from taxilens.sources.trips import GREEN, YELLOW, Service, canonical_trips


def _is_single_file(path: str) -> bool:
    return os.path.isfile(path)


def stream_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of a path as a stream, in the columns of those present."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_single_file(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_service_trips(
    spark: SparkSession, path: str, service: Service, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One service's trips as a canonical streaming DataFrame."""
    return canonical_trips(stream_files(spark, path, max_files_per_trigger), service)


def stream_trips(
    spark: SparkSession,
    yellow_path: str,
    green_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Both services' trips as one canonical stream with a ``service`` column."""
    return stream_service_trips(spark, yellow_path, YELLOW, max_files_per_trigger).unionByName(
        stream_service_trips(spark, green_path, GREEN, max_files_per_trigger)
    )


def stream_trips_from_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return stream_trips(
        spark,
        table_path(folder, YELLOW.table),
        table_path(folder, GREEN.table),
        max_files_per_trigger,
    )


def stream_receipts_from_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The receipt log of a table folder as a stream."""
    return stream_files(spark, table_path(folder, METER_RECEIPTS), max_files_per_trigger)
