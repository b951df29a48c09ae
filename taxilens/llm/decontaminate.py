"""Benchmark decontamination by winnowing.

A document leaks a benchmark item if it holds ``span`` consecutive words of it
(the whole item, if the item is shorter). Comparing every window of every document
is not needed: of the word k-grams in each window only the one with the smallest
hash is kept as a fingerprint. Two equal windows keep the same fingerprint, so
joining the fingerprints of documents and items finds every shared span, and
extending a hit to both sides shows how long it is.

Everything runs as DataFrame expressions. Texts are never shuffled unless so many
documents hold a fingerprint of the benchmark that their list can't be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.common import broadcast_if_small, fresh_name, let, stored, words_of
from taxilens.operators.common import bounded_broadcast

SPAN = 10
GRAM = 5
# Fingerprints (8 bytes each), and the fingerprints or items of all matches, are broadcast up to this many.
MAX_BROADCAST_ROWS = 1_000_000


def _grams(words: Column, k: int) -> Column:
    """Hashes of all runs of ``k`` words, in order; none if there are fewer words."""
    starts = F.sequence(F.lit(1), F.size(words) - (k - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, k)))
    return F.when(F.size(words) >= k, hashes).otherwise(F.array().cast("array<bigint>"))


def _winnowed(words: Column, k: int, window: int) -> Column:
    """The distinct smallest hashes of all runs of ``window`` k-grams."""
    def smallest(grams: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(grams) - (window - 1))
        return F.transform(starts, lambda i: F.array_min(F.slice(grams, i, window)))

    return F.when(
        F.size(words) >= k + window - 1, F.array_distinct(let(_grams(words, k), smallest))
    ).otherwise(F.array().cast("array<bigint>"))


def _with_neighbours(words: Column, pos: Column, gram: int | Column, most: int | Column) -> list[Column]:
    """The ``gram`` words from ``pos`` on, and up to ``most`` words on each side, nearest first."""
    pos, gram, most = (x if isinstance(x, Column) else F.lit(x) for x in (pos, gram, most))
    near = F.least(pos, most)
    return [
        F.slice(words, pos + 1, gram).alias("own"),
        F.reverse(F.slice(words, pos - near + 1, near)).alias("before"),
        F.slice(words, pos + gram + 1, most).alias("after"),
    ]


def benchmark_fingerprints(
    items: DataFrame, item_id: str = "item_id", text: str = "text", span: int = SPAN, k: int = GRAM
) -> DataFrame:
    """Every place in a benchmark item where a fingerprint may stand.

    Returns ``hash``, ``item``, ``gram`` (words hashed), ``need`` (words that must match), the
    hashed words ``own`` and the words ``before`` and ``after`` them that a match may take in,
    nearest first. Items with fewer than ``span`` words are hashed whole; items without words
    have no rows.
    """
    words = items.select(F.col(item_id).alias("item"), words_of(F.col(text)).alias("words"))
    n = F.size("words")
    kept = let(F.col("words"), lambda w: _winnowed(w, k, span - k + 1))
    long_items = (
        words.where(n >= span)
        .withColumn("kept", kept)
        .select("item", "words", "kept", F.posexplode(let(F.col("words"), lambda w: _grams(w, k))).alias("at", "hash"))
        .where(F.array_contains("kept", F.col("hash")))
        .select(
            "hash", "item", F.lit(k).alias("gram"), F.lit(span).alias("need"),
            *_with_neighbours(F.col("words"), F.col("at"), k, span - k),
        )
    )
    short_items = words.where((n > 0) & (n < span)).select(
        F.xxhash64("words").alias("hash"), "item", n.alias("gram"), n.alias("need"),
        *_with_neighbours(F.col("words"), F.lit(0), n, 0),
    )
    return long_items.unionByName(short_items)


def _shared_start(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common from their start on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return let(same, lambda s: F.coalesce(F.nullif(F.array_position(s, False), F.lit(0)) - 1, F.size(s)))


def leaked_spans(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    span: int = SPAN,
    k: int = GRAM,
) -> DataFrame:
    """Spans of documents that also stand in a benchmark item.

    Returns ``doc``, ``text_hash``, ``item``, ``first`` and ``last`` (words of the
    document, from 0). Spans of one document may overlap or repeat. ``text_hash``
    tells rows apart that share an id; a null id is an id like any other.
    """
    prints = stored(benchmark_fingerprints(items, item_id, item_text, span, k), "benchmark-fingerprints")
    short = [r.gram for r in prints.where(F.col("need") < span).select("gram").distinct().collect()]
    keyed = docs.select(
        F.col(doc_id).alias("doc"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("doc_text")
    ).where(F.col("doc_text").isNotNull())

    def fingerprints(words: Column) -> Column:
        return F.concat(_winnowed(words, k, span - k + 1), *[_grams(words, n) for n in sorted(short)])

    matches = stored(
        keyed.select(
            "doc", "text_hash", F.explode(let(words_of(F.col("doc_text")), fingerprints)).alias("hash")
        )
        .join(bounded_broadcast(prints.select("hash").distinct(), MAX_BROADCAST_ROWS), "hash")
        .groupBy("doc", "text_hash")
        .agg(F.collect_set("hash").alias("hashes")),
        "benchmark-matches",
    )

    # Only documents with a match are looked at again, to find where it stands.
    match = broadcast_if_small(matches.toDF("of_doc", "of_hash", "hashes"), F.size("hashes"), MAX_BROADCAST_ROWS)
    again = keyed.join(
        match, keyed.doc.eqNullSafe(match.of_doc) & (keyed.text_hash == match.of_hash)
    )

    def places(words: Column) -> Column:
        """Where the runs of words stand whose hash matched, with the words around them only."""
        return F.concat(*[located(words, n, span - k if n == k else 0) for n in sorted({k, *short})])

    def located(words: Column, n: int, most: int) -> Column:
        runs = F.transform(_grams(words, n), lambda h, i: F.struct(h.alias("hash"), i.alias("pos")))
        hits = F.filter(runs, lambda x: F.array_contains("hashes", x["hash"]))
        return F.transform(
            hits,
            lambda x: F.struct(x["hash"], x["pos"], F.lit(n).alias("gram"), *_with_neighbours(words, x["pos"], n, most)),
        )

    hits = again.select("doc", "text_hash", F.explode(let(words_of(F.col("doc_text")), places)).alias("hit"))
    hits = hits.select("doc", "text_hash", "hit.*").alias("d").join(prints.alias("i"), ["hash", "gram"])
    pos, gram, need = F.col("pos"), F.col("gram"), F.col("need")
    # a short item is matched whole, without its neighbours
    before, after = (
        F.when(need > gram, _shared_start(F.col(f"d.{side}"), F.col(f"i.{side}"))).otherwise(0)
        for side in ("before", "after")
    )
    return (
        hits.where(F.col("d.own") == F.col("i.own"))
        .select("doc", "text_hash", "item", "pos", "gram", "need", before.alias("left"), after.alias("right"))
        .where(F.col("left") + gram + F.col("right") >= need)
        .select(
            "doc", "text_hash", "item",
            (pos - F.col("left")).cast("int").alias("first"), (pos + gram + F.col("right") - 1).cast("int").alias("last"),
        )
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    span: int = SPAN,
    k: int = GRAM,
) -> DataFrame:
    """All columns of ``docs`` with what each document shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside a shared span), ``n_items``,
    ``item_ids`` (as sorted strings) and ``contaminated``; these replace input
    columns of the same names. Null and empty texts have no words and are clean;
    repeated rows get equal results; without items every document is clean.
    """
    spans = leaked_spans(docs, items, doc_id, text, item_id, item_text, span, k).distinct()
    covered = (
        spans.select("doc", "text_hash", F.explode(F.sequence("first", "last")).alias("word"))
        .distinct()
        .groupBy("doc", "text_hash")
        .agg(F.count(F.lit(1)).alias("_n_hit"))
    )
    leaked = spans.groupBy("doc", "text_hash").agg(
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("_item_ids")
    )
    result = stored(
        covered.alias("c").join(
            leaked.alias("l"),
            F.col("c.doc").eqNullSafe(F.col("l.doc")) & (F.col("c.text_hash") == F.col("l.text_hash")),
        ).select("c.doc", "c.text_hash", "_n_hit", "_item_ids"),
        "contamination",
    )
    names = [fresh_name(docs, x) for x in ("_doc", "_text_hash", "_n_hit", "_item_ids")]
    result = broadcast_if_small(result.toDF(*names), F.size(names[3]), MAX_BROADCAST_ROWS)
    of_doc, of_hash, n_hit, ids = (F.col(x) for x in names)
    joined = docs.join(
        result, docs[doc_id].eqNullSafe(of_doc) & (F.xxhash64(docs[text]) == of_hash), "left"
    )
    return joined.withColumns(
        {
            "n_words": F.size(words_of(joined[text])).cast("long"),
            "n_hit": F.coalesce(n_hit, F.lit(0)).cast("long"),
            "n_items": F.coalesce(F.size(ids), F.lit(0)).cast("long"),
            "item_ids": F.coalesce(ids, F.array().cast("array<string>")),
            "contaminated": n_hit.isNotNull(),
        }
    ).drop(*names)
