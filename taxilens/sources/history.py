"""Many exports of one table, whose columns changed over the years, as one table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from taxilens.sources.trips import as_wall_clock


class UnknownColumnError(ValueError):
    """An export holds a column that the table has no place for."""


def _aligned(export: DataFrame, schema: StructType) -> DataFrame:
    own = {f.name.lower(): f for f in export.schema.fields}
    unknown = sorted(own.keys() - {f.name.lower() for f in schema.fields})
    if unknown or len(own) < len(export.columns):
        raise UnknownColumnError(f"unknown or repeated columns: {', '.join(unknown or export.columns)}")
    columns = []
    for field in schema.fields:
        source = own.get(field.name.lower())
        value = F.col(f"`{source.name}`") if source else F.lit(None)
        if source and isinstance(field.dataType, TimestampNTZType):
            value = as_wall_clock(value, source.dataType)
        elif not source or source.dataType != field.dataType:
            value = value.cast(field.dataType)
        columns.append(value.alias(field.name))
    return export.select(*columns)


def read_history(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """The rows of all Parquet exports, each a file or folder, in the columns of ``schema``.

    Columns are matched by name in any case and order, and cast to the type of
    ``schema``. A column that an export lacks is null for its rows. One that ``schema``
    lacks raises :class:`UnknownColumnError`, so that a renamed column isn't lost
    unnoticed. Exports with equal columns are read by one scan, however many there are.
    """
    alike: dict[str, list[str]] = {}
    for path in paths:
        alike.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    parts = [_aligned(spark.read.parquet(*group), schema) for group in alike.values()]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)
