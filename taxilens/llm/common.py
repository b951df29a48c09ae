"""Helpers shared by the corpus operators: tables, intermediate results, and text rules."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.session import work_dir
from taxilens.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A text is a sequence of words: maximal runs of ASCII letters and digits and
# of all characters beyond ASCII. Everything else separates words.
WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a table folder."""
    return spark.read.parquet(table_path(folder, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and return it read back.

    The result is computed once, survives the loss of executors and cuts the
    lineage. Each call uses a new folder below ``spark.checkpoint.dir``; it must
    outlive the returned DataFrame, so it is left to that folder's retention.
    """
    path = work_dir(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, size: Column, most: int) -> DataFrame:
    """Mark a stored table for broadcast joins if its rows, and ``size`` of each, add up to ``most``.

    ``size`` counts the elements of a row whose length has no limit. Beyond ``most`` Spark
    plans a shuffled join.
    """
    total = df.agg(F.sum(size + 1)).first()[0] or 0
    return F.broadcast(df) if total <= most else df


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    ``lower`` would also change letters beyond ASCII; on texts that are pure
    ASCII it does the same and is much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    Spark inlines a column into the expressions above it. Inside a lambda that
    would compute it again for every element; a lambda variable is not inlined.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of ``text`` in lower case, in order; null has none."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_SEPARATORS)
    return F.array_remove(parts, "")
