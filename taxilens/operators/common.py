"""Helpers shared by operators: per-service aggregates, bounded broadcasts, repeated records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxilens.sources.trips import SERVICE_NAMES, TRIP_COLUMNS, for_service

# Dimension tables (zones, weather days, per-service statistics) are broadcast
# only when a count proves them below this many rows.
MAX_BROADCAST_ROWS = 2_000_000

# Rows that one task compares with each other; larger tables get more tasks, not larger ones.
ROWS_PER_TASK = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unmarked, so Spark plans a shuffled join and adaptive
    execution splits any skewed partition at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def per_service(trips: DataFrame, *aggs: Column, services=SERVICE_NAMES) -> DataFrame:
    """One row per service of global aggregates, also for a service without trips.

    Each service is aggregated on its own (a filter on ``service`` prunes the
    other service's scan), so an empty service still yields its row of zero
    counts and null measures.
    """
    parts = [
        for_service(trips, s).agg(*aggs).select(F.lit(s).alias("service"), "*")
        for s in services
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sort_bounded(df: DataFrame, *order) -> DataFrame:
    """Order a small report whose rows are bounded by a fixed key domain.

    For results with one row per hour, weekday, day of a month, payment type
    or zone, a single sorted partition is cheaper than a range-partitioned
    global sort, which first runs a sampling job over the result. Never use
    it on row-preserving outputs; those use ``orderBy``.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def record_fingerprint(columns: Iterable[str]) -> list[Column]:
    """Two 64-bit hashes that tell whole records apart, null from every value included.

    Comparing them instead of the records moves 16 bytes a row. Spark's hash skips nulls,
    so both also take in which columns are null.
    """
    cols = [F.col(c) for c in columns]
    cols += [c.isNull() for c in cols]
    return [F.xxhash64(*cols).alias("_h1"), F.xxhash64(F.lit("taxilens"), *cols).alias("_h2")]


def gather(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """Bring rows with equal ``keys`` into the same task, about ``ROWS_PER_TASK`` rows to a task.

    Grouping by these keys, or by more, then needs no further shuffle. Where nearly every row is
    a group of its own, this also spares each reading task a table of all rows it has read.
    Without ``count``, the number of rows, they are counted first.
    """
    count = rows.count() if count is None else count
    return rows.repartition(count // ROWS_PER_TASK + 1, *keys)


def with_fingerprint(trips: DataFrame, *columns: str | Column) -> DataFrame:
    """``service`` and ``columns`` of every trip, and the fingerprint of its whole record."""
    own = [c for c in TRIP_COLUMNS if c != "service"]
    return trips.select("service", *columns, *record_fingerprint(own))


def distinct_records(trips: DataFrame, *columns: str | Column, together: Iterable[str] = ()) -> DataFrame:
    """``columns`` of every trip, records that are equal in all columns counted once.

    Records are spread over the tasks by their fingerprints. With ``together``, names of some of the
    ``columns``, trips of a service that agree in these come into one task instead, sorted by all
    ``columns``. Copies then stand side by side, and grouping by ``together`` needs no further shuffle.
    """
    records = with_fingerprint(trips, *columns)
    kept = records.columns[:-2]
    if not together:
        record = ["service", "_h1", "_h2"]
        return gather(records, *record).dropDuplicates(record).select(*kept)
    in_order = Window.partitionBy(*kept).orderBy("_h1", "_h2")
    copy = (F.col("_h1") == F.lag("_h1").over(in_order)) & (F.col("_h2") == F.lag("_h2").over(in_order))
    marked = gather(records, "service", *together).withColumn("copy", F.coalesce(copy, F.lit(False)))
    return marked.where(~F.col("copy")).select(*kept)
