"""Exactly-once sinks for streaming reports, and readers of their current state.

Running reports use a **changelog table**: every micro-batch writes the rows it
changed into its own folder ``batch_id=<n>`` of the output path, replacing that folder
if the batch is replayed. Spark replays a batch with the same id and the same input
after a restart (the checkpoint records what each batch read), so a replay rewrites
identical data and nothing counts twice.

Every tenth batch also merges the nine folders before it into its own, every hundredth
the ninety-nine before it, and so on. The latest batch id alone tells which few folders
hold the whole state (:func:`current_folders`), so reading costs about the same after
10 and after 1,000 batches, and each row is rewritten once per power of ten. Folders
that were merged into a later one stay where they are; they may be removed once nobody
reads them.

Rankings that are replaced as a whole use a **snapshot table**: each batch
writes the complete ranking into its own folder, and the current ranking is
the highest batch.

Row streams use Spark's Parquet file sink, whose commit log makes output
exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

BATCH_COLUMN = "batch_id"
# State partitions for aggregates over bounded key domains (hours, zones,
# days): enough for parallel state updates, few enough to keep every
# micro-batch cheap. Fixed in the checkpoint at the first start.
STATE_PARTITIONS = 16
# Folders of a changelog that are merged into one.
MERGED_BATCHES = 10

# From the rows of several folders, with their batch ids, to one row per key.
Merge = Callable[[DataFrame], DataFrame]


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a query with ``n`` shuffle (state) partitions, then restore the session setting."""
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def current_folders(batch_id: int) -> list[int]:
    """The batches whose folders together hold all changes up to ``batch_id``, newest first."""
    folders, count = [], batch_id + 1
    while count:
        folders.append(count - 1)
        count -= _merged_into(count - 1)
    return folders


def _merged_into(batch_id: int) -> int:
    """How many batches the folder of ``batch_id`` covers: the largest power of ten dividing its number."""
    covered = 1
    while (batch_id + 1) % (covered * MERGED_BATCHES) == 0:
        covered *= MERGED_BATCHES
    return covered


def latest_of(keys: list[str]) -> Merge:
    """A merge that keeps the row of each key's latest batch."""

    def merge(log: DataFrame) -> DataFrame:
        names = [c for c in log.columns if c != BATCH_COLUMN]
        values = [c for c in names if c not in keys]
        latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
        return latest.select(*[c if c in keys else F.col(f"_v.{c}").alias(c) for c in names])

    return merge


def _batch_writer(out_path: str, transform: Callable[[DataFrame], DataFrame] | None, merge: Merge | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        first = batch_id + 1 - _merged_into(batch_id)
        if merge and first < batch_id:
            earlier = [n for n in current_folders(batch_id - 1) if n >= first]
            log = _read_folders(batch.sparkSession, out_path, earlier, rows.schema)
            rows = merge(log.unionByName(rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))))
        rows.write.mode("overwrite").parquet(_folder(out_path, batch_id))

    return write


def start_changelog(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    output_mode: str = "update",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    merge: Merge | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start writing ``stream`` into a changelog table, or without ``merge`` into a snapshot table."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out_path, transform, merge))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _state_partitions(stream.sparkSession, state_partitions):
        return writer.start()


def start_append(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start appending ``stream`` to a Parquet table with exactly-once commits."""
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_partitions(stream.sparkSession, state_partitions):
        return writer.start()


def _folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def _latest_batch(spark: SparkSession, path: str) -> int | None:
    """The highest batch whose folder is complete. Lists names only; no data file is opened."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(hadoop.Path(root, f"{BATCH_COLUMN}=*")) or []
    ids = sorted((int(f.getPath().getName().split("=")[1]) for f in found), reverse=True)
    return next((n for n in ids if files.exists(hadoop.Path(_folder(path, n), "_SUCCESS"))), None)


def _read_folders(spark: SparkSession, path: str, batches: list[int], schema: StructType) -> DataFrame:
    schema = StructType(list(schema.fields)).add(BATCH_COLUMN, LongType())
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[_folder(path, n) for n in batches])


def read_changelog(spark: SparkSession, path: str, merge: Merge, schema: StructType) -> DataFrame:
    """Current state of a changelog table: one row per key."""
    latest = _latest_batch(spark, path)
    return merge(_read_folders(spark, path, [] if latest is None else current_folders(latest), schema))


def read_latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Current state of a snapshot table: all rows of its highest batch."""
    latest = _latest_batch(spark, path)
    return _read_folders(spark, path, [] if latest is None else [latest], schema).drop(BATCH_COLUMN)
