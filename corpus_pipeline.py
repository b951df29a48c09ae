"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept, applies one operator of
``taxilens.llm`` to all of them, and makes its decisions take effect. The result of a
stage is written as Parquet and read back, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table, stored
from taxilens.llm.decontaminate import contamination
from taxilens.llm.mixing import take_mixture
from taxilens.llm.queries import toxic_scores_of
from taxilens.llm.shingle_join import near_duplicates
from taxilens.llm.site_lines import drop_boilerplate_lines


def _packed(docs: DataFrame) -> DataFrame:
    """What the operators read, and the whole document as ``row``, safe from columns that they add."""
    return docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is more likely clean than toxic, learned from the labels.

    Null and empty texts are judged like any other, repeated rows alike.
    """
    scored = toxic_scores_of(_packed(docs), read_table(spark, folder, "labels"))
    return scored.where(F.col("toxicity") < 0.5).select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages.

    ``n_chars`` is counted anew. Null texts stay null.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    cleaned = drop_boilerplate_lines(_packed(docs))
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Repeated rows are one document. Different texts under one id are documents of their
    own, so each of them is judged by itself. Documents without an id can't be named in a
    group and stay. Null and empty texts have no duplicates.
    """
    named = _packed(docs).where(F.col("doc_id").isNotNull())
    content = F.xxhash64("text")
    texts = named.groupBy(F.col("doc_id").alias("shared")).agg(F.min(content).alias("a"), F.max(content).alias("b"))
    shared = stored(texts.where("a != b").select("shared"), "shared-ids")
    key = F.when(F.col("shared").isNull(), F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
    keyed = named.join(shared, F.col("doc_id") == F.col("shared"), "left").withColumn("key", key)

    groups = near_duplicates(keyed, "key").select(F.col("doc_id").alias("key"), "component_id").distinct()
    members = keyed.select("key", "doc_id").join(groups, "key")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    kept = keyed.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*").unionByName(docs.where(F.col("doc_id").isNull()))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none."""
    checked = contamination(_packed(docs), read_table(spark, folder, "benchmark"))
    return checked.where(~F.col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mixture, with how often each is repeated as ``repeats``.

    Null and empty texts count no words, and a null source is a source of its own.
    """
    return take_mixture(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
