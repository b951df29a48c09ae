"""Tables that belong together and are replaced together.

Each publication writes its tables into a folder of its own and then adds one row to a
small log. Readers take the newest folder in the log, so they see either all new tables or
all old ones, and a run that stopped halfway is never seen. Folders that the log no longer
points to may be removed once nobody reads them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "published"
LOG_SCHEMA = "number long, version string"


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
        newest = log.agg(F.max(F.struct("number", "version")).alias("row")).first()["row"]
    except AnalysisException:  # nothing published yet
        newest = None
    return (newest["number"], newest["version"]) if newest else (0, None)


def publish(tables: dict[str, DataFrame], root: str) -> None:
    """Write all ``tables`` and then make them visible together under ``root``."""
    spark = next(iter(tables.values())).sparkSession
    version = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{root}/versions/{version}/{name}")
    number = _newest(spark, root)[0] + 1
    # a single file, which appears at once
    row = spark.createDataFrame([(number, version)], LOG_SCHEMA).coalesce(1)
    row.write.mode("append").parquet(f"{root}/{LOG}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published state of one table."""
    version = _newest(spark, root)[1]
    if not version:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return spark.read.parquet(f"{root}/versions/{version}/{name}")
