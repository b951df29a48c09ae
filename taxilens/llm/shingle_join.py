"""Near-duplicate documents by an exact join on shared word shingles.

A document is the set of its runs of five words. Two documents are linked if the
intersection of their sets is at least three quarters of the union. The join finds
all links, and never compares all pairs:

1. Shingle counts. Blocks of documents send their distinct shingles to the part of
   the hash range that counts them, and learn which ones other documents hold too. A
   document has a partner only if three quarters of its shingles are shared, which
   ends the search for most documents.
2. Equal sets are merged into one.
3. T-occurrence search. In order of rarity, two linked sets have one of their first
   shingles in common. The documents with such a shingle form an inverted list. The
   document whose shingles are the most common is the head of its lists: among copies
   with different changes that is the original, or close to it. Each document is searched for with the head
   that most of its lists have, by DivideSkip: the short lists of the query's shingles
   are merged with a heap, the long ones are only probed for documents that can still
   reach the required overlap. This connects most groups with one search a document.
4. Lists whose documents are not all connected by now are searched again, with each
   document outside of the list's largest group as a query. After this no link
   between two groups can be missing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.common import stored
from taxilens.llm.components import components
from taxilens.llm.hashing import distinct, mixed, run_hashes, text_bytes, word_hashes

WORDS = 5
# Similarity as a fraction of whole numbers, so that the bound is met exactly.
SHARE = (3, 4)
# Text held at once by a task, in bytes.
BLOCK = 8 << 20
LOW = np.uint64(32)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of all words if there are fewer."""
    hashes = word_hashes(text_bytes(text))
    return distinct(run_hashes(hashes, min(words, max(len(hashes), 1))))


def required(a: int, b: int) -> int:
    """Smallest intersection of sets of sizes ``a`` and ``b`` that links them."""
    part, whole = SHARE
    return -(-part * (a + b) // (part + whole))


def t_occurrence(query: np.ndarray, records: list[np.ndarray], needed: list[int]) -> list[int]:
    """Numbers of the records that share at least their ``needed`` elements with ``query``.

    Elements must be distinct within the query and within each record. DivideSkip: with
    L long lists set aside, a record must occur in at least ``needed`` - L short ones.
    """
    elements = np.concatenate(records)
    owner = np.repeat(np.arange(len(records)), [len(r) for r in records])
    query = np.sort(query)
    at = np.minimum(np.searchsorted(query, elements), len(query) - 1)
    hit = query[at] == elements
    at, owner = at[hit], owner[hit]
    by_element = np.argsort(at, kind="stable")
    lists = np.split(owner[by_element], np.cumsum(np.bincount(at, minlength=len(query)))[:-1])
    lists = sorted((x for x in lists if len(x)), key=len)
    skipped = max(0, min(min(needed) - 1, len(lists)))
    short, long_ = lists[: len(lists) - skipped], lists[len(lists) - skipped :]
    counts = np.zeros(len(records), dtype=np.int64)
    for record, places in groupby(heapq.merge(*(x.tolist() for x in short))):
        counts[record] = sum(1 for _ in places)
    needed = np.asarray(needed)
    left = np.flatnonzero((counts > 0) & (counts + len(long_) >= needed))
    for i, probed in enumerate(long_):
        place = np.minimum(np.searchsorted(probed, left), len(probed) - 1)
        counts[left] += probed[place] == left
        left = left[counts[left] + len(long_) - i - 1 >= needed[left]]
    return left.tolist()


def _requests(shards: int):
    def ask(block: pd.DataFrame) -> pd.DataFrame:
        found = distinct_counts([shingles(t) for t in block["text"]])
        return split_by_range(found[0], found[1], int(block["block"].iloc[0]), shards)

    return ask


def distinct_counts(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of all parts, and how often each occurs."""
    values = np.sort(np.concatenate(parts))
    start = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[start], np.diff(np.append(start, len(values)))


def split_by_range(keys: np.ndarray, counts: np.ndarray, block: int, shards: int) -> pd.DataFrame:
    """One row per part of the hash range, with the keys' next 32 bits and capped counts."""
    width = np.uint64(64 - (shards - 1).bit_length())
    ends = np.searchsorted(keys >> width, np.arange(shards + 1, dtype=np.uint64))
    low = (keys >> (width - LOW)).astype(np.uint32)
    often = np.minimum(counts, 255).astype(np.uint8)
    rows = [(s, block, low[i:j].tobytes(), often[i:j].tobytes()) for s, (i, j) in enumerate(zip(ends, ends[1:])) if j > i]
    return pd.DataFrame(rows, columns=["shard", "block", "keys", "counts"])


def _answer(shard: pd.DataFrame) -> pd.DataFrame:
    """Which keys several documents hold, and in how many blocks or documents, for each block."""
    keys = [np.frombuffer(k, dtype=np.uint32) for k in shard["keys"]]
    every = np.concatenate(keys)
    counts = np.concatenate([np.frombuffer(c, dtype=np.uint8) for c in shard["counts"]]).astype(np.int64)
    order = np.argsort(every, kind="stable")
    values = every[order]
    start = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    total = np.add.reduceat(counts[order], start)
    back = np.empty(len(every), dtype=np.int64)
    back[order] = np.repeat(total, np.diff(np.append(start, len(values))))
    rows, i = [], 0
    for block, k in zip(shard["block"], keys):
        often = back[i : i + len(k)]
        i += len(k)
        shared = often > 1
        if shared.any():
            rows.append((shard["shard"].iloc[0], block, k[shared].tobytes(), often[shared].astype(np.uint32).tobytes()))
    return pd.DataFrame(rows, columns=["shard", "block", "keys", "counts"])


def _shared_sets(shards: int):
    def look_up(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        bits = (shards - 1).bit_length()
        answers = answers.sort_values("shard")
        parts = [np.frombuffer(k, dtype=np.uint32) | (np.uint64(s) << LOW) for s, k in zip(answers["shard"], answers["keys"])]
        known = np.concatenate([np.zeros(0, dtype=np.uint64), *parts])
        counts = np.concatenate([np.zeros(0, dtype=np.uint32), *(np.frombuffer(c, dtype=np.uint32) for c in answers["counts"])])
        rows = []
        for doc, text in zip(block["doc"], block["text"]):
            own = shingles(text)
            n, shared, signature, common = len(own), None, None, None
            if n and len(known):
                short = own >> (np.uint64(64 - bits) - LOW)
                at = np.minimum(np.searchsorted(known, short), len(known) - 1)
                hit = known[at] == short
                if hit.sum() * SHARE[1] >= n * SHARE[0]:
                    rare_first = np.lexsort((own[hit], counts[at[hit]]))
                    shared = own[hit][rare_first].tobytes()
                    common = counts[at[hit]].sum() / n
                    both = np.array([own.sum(dtype=np.uint64), mixed(own).sum(dtype=np.uint64), n], dtype=np.uint64)
                    signature = both.tobytes()
            rows.append((doc, n, shared, signature, common))
        return pd.DataFrame(rows, columns=["doc", "n", "shared", "signature", "common"])

    return look_up


def _first_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingles of each set of which a linked set must hold one.

    ``left`` counts the shingles from there on: no linked set shares more of them.
    """
    for batch in batches:
        parts = []
        for doc, n, shared, common in zip(batch["doc"], batch["n"], batch["shared"], batch["common"]):
            own = np.frombuffer(shared, dtype=np.int64)
            keys = own[: len(own) + 1 + n * SHARE[0] // -SHARE[1]]
            parts.append(pd.DataFrame({"key": keys, "doc": doc, "n": n, "left": len(own) - np.arange(len(keys)), "common": common}))
        if parts:
            yield pd.concat(parts)


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among pairs of a query and a document, sorted by query."""
    for batch in batches:
        links = []
        for query, rows in batch.groupby("query", sort=False):
            records = [np.frombuffer(x, dtype=np.uint64) for x in rows["shared"]]
            own, size = np.frombuffer(rows["query_shared"].iloc[0], dtype=np.uint64), int(rows["query_n"].iloc[0])
            found = t_occurrence(own, records, [required(size, n) for n in rows["n"].tolist()])
            links += [(query, x) for x in rows["doc"].iloc[found]]
        yield pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``query``, ``doc``) that are linked."""
    queries = sets.select(F.col("doc").alias("query"), F.col("n").alias("query_n"), F.col("shared").alias("query_shared"))
    part, whole = SHARE
    near = (F.col("n") * whole >= F.col("query_n") * part) & (F.col("query_n") * whole >= F.col("n") * part)
    rows = pairs.join(sets.select("doc", "n", "shared"), "doc").join(queries, "query").where(near)
    return rows.sortWithinPartitions("query").mapInPandas(_search, "a long, b long")


def _shingle_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per row of ``docs``; with its shared shingles if it may have a partner."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK + 1
    shards = 1 << max(4, int(blocks).bit_length())
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc"),
        F.col(text).alias("text"),
        F.pmod(F.xxhash64(doc_id), F.lit(blocks)).alias("block"),
    )
    packet = "shard long, block long, keys binary, counts binary"
    asked = rows.groupBy("block").applyInPandas(_requests(shards), packet)
    answered = asked.groupBy("shard").applyInPandas(_answer, packet)
    schema = "doc long, n long, shared binary, signature binary, common double"
    both = rows.groupBy("block").cogroup(answered.groupBy("block"))
    return both.applyInPandas(_shared_sets(shards), schema)


def _likely_pairs(lists: DataFrame) -> DataFrame:
    """Each document with the head that most of its inverted lists have."""
    heads = lists.groupBy("key").agg(F.max_by("doc", F.struct("common", "doc")).alias("query"))
    together = (
        lists.select("key", "doc")
        .join(heads, "key")
        .where(F.col("doc") != F.col("query"))
        .groupBy("doc", "query")
        .agg(F.count(F.lit(1)).alias("lists"))
    )
    return together.groupBy("doc").agg(
        F.max_by("query", F.struct("lists", -F.col("query"))).alias("query")
    )


def _open_pairs(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of different groups that share a list and may still be linked.

    In each list, the documents outside of its largest group are paired with all others.
    """
    grouped = lists.join(groups, lists.doc == groups.node, "left").select(
        "key", "doc", "n", "left", F.coalesce("component", "doc").alias("group")
    )
    sizes = grouped.groupBy("key", "group").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("key").agg(
        F.max_by("group", F.struct("size", "group")).alias("largest"),
        F.count(F.lit(1)).alias("groups"),
    )
    # stored, so that Spark can split a list with very many documents
    mixed = stored(largest.where(F.col("groups") > 1).drop("groups"), "mixed-keys")
    several = stored(grouped.join(mixed, "key"), "mixed-lists")
    asking = several.where(F.col("group") != F.col("largest")).select(
        F.col("key").alias("asked_key"),
        F.col("doc").alias("query"),
        F.col("n").alias("query_n"),
        F.col("left").alias("query_left"),
        F.col("group").alias("from"),
    )
    part, whole = SHARE
    enough = F.least("left", "query_left") * (part + whole) >= (F.col("n") + F.col("query_n")) * part
    meet = (F.col("asked_key") == F.col("key")) & (F.col("from") != F.col("group")) & enough
    pair = F.least("query", "doc").alias("query"), F.greatest("query", "doc").alias("doc")
    return asking.join(several, meet).select(*pair).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links can reach, the own id included. Words
    are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer than five words is one shingle; null and blank texts have none and are
    linked with nothing. Ids are whole numbers. Rows with the same id count as one
    document with several texts; rows with a null id have a null component.
    """
    sets = stored(_shingle_sets(docs, doc_id, text), "shingle-sets")
    candidates = sets.where(F.col("signature").isNotNull() & F.col("doc").isNotNull())

    # Equal sets are one: the document with the smallest id stands for all.
    # The classes are stored, so that Spark can split a large one when it is joined.
    classes = stored(candidates.groupBy("signature").agg(F.min("doc").alias("a")), "classes")
    equal = candidates.select("signature", F.col("doc").alias("b")).join(classes, "signature")
    equal = equal.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    first = classes.select("signature", F.col("a").alias("doc"))
    single = stored(
        candidates.join(first, ["signature", "doc"]).dropDuplicates(["signature"]), "distinct-sets"
    )

    schema = "key long, doc long, n long, left long, common double"
    lists = stored(single.mapInPandas(_first_shingles, schema), "inverted-lists")
    links = stored(_links(_likely_pairs(lists), single).unionByName(equal), "links")
    groups = stored(components(links), "groups")
    more = stored(_links(_open_pairs(lists, groups), single), "links")
    if more.head(1):
        groups = components(groups.toDF("a", "b").unionByName(more))
    return sets.join(groups, sets.doc == groups.node, "left").select(
        F.col("doc").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"),
    )
