"""Corpus jobs: each takes a session and a table folder and returns a DataFrame.

Every job applies one operator of this package, with its production settings, to
a whole table and returns one row per document (or vector).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.alignment import align_tokenizers
from taxilens.llm.byte_model import language_scores
from taxilens.llm.classifier import Features, character_features, score, train, word_features
from taxilens.llm.common import read_table
from taxilens.llm.decontaminate import contamination
from taxilens.llm.licenses import license_notices
from taxilens.llm.mixing import mix_sources
from taxilens.llm.packing import pack_pieces, token_pieces
from taxilens.llm.shingle_join import near_duplicates
from taxilens.llm.site_lines import drop_boilerplate_lines
from taxilens.llm.tokens import tokenizer_file
from taxilens.llm.vector_links import vector_links
from taxilens.operators.common import bounded_broadcast

# Labels (a number and a flag each) up to this many are broadcast to the documents.
MAX_BROADCAST_LABELS = 1_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: a checksum of its id as text, so it never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def label_scores(
    docs: DataFrame, labels: DataFrame, label: str, features: Features, folds: int, held_out: int
) -> DataFrame:
    """Score every document for a label, learned from the folds other than ``held_out``.

    Returns ``doc_id``, ``text``, ``score``, ``held_out`` and ``predicted``. Null and empty texts
    have a score too, repeated rows the same one, and a null id is in no fold.
    """
    docs = docs.select("doc_id", "text")
    known = labels.select(F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isNotNull() & (fold(F.col("of"), folds) != held_out))
    known = bounded_broadcast(known, MAX_BROADCAST_LABELS)
    model = train(docs.join(known, F.col("doc_id") == F.col("of")), features, F.xxhash64("doc_id"))
    return score(docs, model).withColumns(
        {
            "held_out": fold(F.col("doc_id"), folds) == held_out,
            "predicted": (F.col("score") >= 0.5).cast("int"),
        }
    )


def toxic_scores_of(docs: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the toxicity as ``name``, learned from every labelled document.

    Null and empty texts have a score too, and repeated rows the same one.
    """
    known = labels.select(F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("label"))
    known = bounded_broadcast(known.where(F.col("label").isNotNull()), MAX_BROADCAST_LABELS)
    labelled = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("of"))
    return score(docs, train(labelled, character_features, F.xxhash64("doc_id")), score=name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, judged by its words."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    scored = label_scores(docs, labels, "quality", word_features, folds=3, held_out=1)
    return scored.select("doc_id", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, judged by its character n-grams."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    scored = label_scores(docs, labels, "toxic", character_features, folds=5, held_out=0)
    return scored.select("doc_id", "held_out", "score", "predicted")


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their own source repeats on many of its pages."""
    docs = drop_boilerplate_lines(read_table(spark, folder, "documents"))
    return docs.select("doc_id", "source", "n_lines", "n_dropped", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the items of the benchmark."""
    docs, items = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture with set source weights takes from every document."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicates of every embedding and the group that they form."""
    return vector_links(read_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and where its fixed phrases stand."""
    found = license_notices(read_table(spark, folder, "documents")).select("doc_id", "notices.*")
    starts, named = F.col("phrases.word"), F.col("phrases.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, F.col("templates.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("templates.containment"), F.lit(0.0))
        ).alias("score"),
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every text is for a language model trained on nine tenths of the documents."""
    docs = read_table(spark, folder, "documents")
    return language_scores(docs, learn=fold(F.col("doc_id"), 10) != 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document go when all are packed into sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer align in every document."""
    groups = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    first, second = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokenizers(read_table(spark, folder, "documents"), first, second, groups=groups)
    return aligned.withColumnRenamed("groups", "groups_sha256")
