"""Report sink: an unpartitioned Parquet dataset per report."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, replacing what the folder held.

    Returns the folder read back, so callers see exactly what was committed.
    Writing the same report twice leaves the same dataset as writing it once.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
