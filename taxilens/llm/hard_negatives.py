"""Hard negatives for training embeddings: near vectors of other labels.

For an anchor, the nearest vectors of its own label are its positives. A hard negative of
such a pair has another label and a score below the positive's, but not far below.

The search is exact and reads the vectors dimension by dimension (BOND). For each anchor,
the dimensions where it is largest come first. After every few dimensions, the least and
the greatest value that the others can still add bound the score of each candidate. Those
that can't reach the wanted scores any more are dropped, so most are never read in full.

All anchors meet all vectors, in tiles of bounded size that run in parallel. Only the best
few of each tile leave it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.common import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Scores of negatives in percent of the positive's score.
SHARE = (50, 95)
# Larger whole numbers in a vector could make scores overflow.
MOST = 1 << 24
# Numbers that the vectors of a tile hold at most, fewest vectors in it, and tiles wanted at least.
TILE = 1 << 22
TILE_ROWS = 8192
TILES = 64
# Dimensions read between two looks at the bounds.
STEP = 16
ANY = (-(1 << 62), 1 << 62)


def best_in_ranges(
    anchor: np.ndarray, columns: np.ndarray, ids: np.ndarray, ranges: list[tuple[int, int]], n: int, ends: np.ndarray
) -> list[list[tuple[int, int]]]:
    """For each range of scores the ``n`` best (id, score) in it; ties go to the smaller id.

    ``columns`` has a row for each dimension and a column for each candidate; ``ends`` holds the
    smallest and the greatest number of each row. Of two ranges that aren't empty, one must
    have both the smaller start and the smaller end.
    """
    real = [r for r in ranges if r[0] <= r[1]]
    if not len(ids) or not real:
        return [[] for _ in ranges]
    lowest, top = min(real), max(last for _, last in real)
    order = np.argsort(-np.abs(anchor), kind="stable")
    added = np.sort(anchor * ends, axis=0)[:, order]
    # what the dimensions from each one on add at least and at most
    least, most = np.cumsum(added[:, ::-1], axis=1)[:, ::-1]
    left, score = np.arange(len(ids)), np.zeros(len(ids), dtype=columns.dtype)
    for at in range(0, len(order), STEP):
        read, after = order[at : at + STEP], at + STEP
        part = columns[read] if len(left) == len(ids) else columns[read[:, None], left]
        score = score + anchor[read] @ part
        low, high = (least[after], most[after]) if after < len(order) else (0, 0)
        wanted = (score >= lowest[0] - high) & (score <= top - low)
        # the best of the lowest range lie in every range that reaches below them
        sure = score[(score >= lowest[0] - low) & (score <= lowest[1] - high)]
        if len(sure) > n:
            wanted &= score >= np.partition(sure, -n)[-n] + low - high
        if 2 * np.count_nonzero(wanted) < len(left) or after >= len(order):
            left, score = left[wanted], score[wanted]
    best = np.lexsort((ids[left], -score))
    left, score = ids[left[best]], score[best]
    found = []
    for first, last in ranges:
        inside = np.flatnonzero((score >= first) & (score <= last))[:n]
        found.append(list(zip(left[inside].tolist(), score[inside].astype(np.int64).tolist())))
    return found


def _matrix(vectors: Iterable[np.ndarray], dim: int) -> np.ndarray:
    """One column per vector; shorter ones end in zeros."""
    matrix = np.zeros((len(vectors), dim), dtype=np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return np.ascontiguousarray(matrix.T)


def _exact_type(dim: int, *tables: np.ndarray) -> type:
    """The fastest type of numbers that holds all scores exactly."""
    score = dim * max(int(np.abs(table).max(initial=0)) for table in tables) ** 2
    return np.float32 if score < 1 << 22 else np.float64 if score < 1 << 51 else np.int64


def _search_tile(dim: int, n: int, same_label: bool, share: tuple[int, int]):
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            columns, ids, labels = _matrix(rows["vector"], dim), rows["id"].to_numpy(), rows["label"].to_numpy()
            vectors = _matrix(anchors["vector"], dim).T
            exact = _exact_type(dim, columns, vectors)
            columns, vectors = columns.astype(exact), vectors.astype(exact)
            for label, alike in anchors.reset_index(drop=True).groupby("label"):
                use = np.flatnonzero((labels == label) == same_label)
                part, part_ids = columns[:, use], ids[use]
                ends = np.array([part.min(axis=1, initial=0), part.max(axis=1, initial=0)])
                for anchor, vector, positives in zip(alike["id"].tolist(), vectors[alike.index], alike["positives"]):
                    scores = [int(p["score"]) for p in positives]
                    ranges = [(-(-share[0] * s // 100), share[1] * s // 100) for s in scores] or [ANY]
                    # one more, as an anchor may find itself
                    best = best_in_ranges(vector, part, part_ids, ranges, n + same_label, ends)
                    for number, few in enumerate(best):
                        found += [(anchor, number, i, score) for i, score in few if i != anchor]
        return pd.DataFrame(found, columns=["anchor", "number", "id", "score"], dtype="int64")

    return search


def _best(anchors: DataFrame, rows: DataFrame, n: int, same_label: bool, share: tuple[int, int] = SHARE) -> DataFrame:
    """The best rows of each anchor, or of each of its positives, with their ``rank``."""
    size, dim = rows.agg(F.count("id"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    asked, most = anchors.count(), max(1, TILE // max(dim, 1))
    row_parts = -(-size // min(most, max(TILE_ROWS, size // TILES))) or 1
    anchor_parts = -(-asked // most) or 1

    def spread(table: DataFrame, own: int, other: int, tile: Column) -> DataFrame:
        """A copy of each row for each part of the other table."""
        copies = table.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own)))
        return copies.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1)))).withColumn("tile", tile)

    left = spread(anchors, anchor_parts, row_parts, F.col("own") * row_parts + F.col("other"))
    right = spread(rows, row_parts, anchor_parts, F.col("other") * row_parts + F.col("own"))
    tiles = left.groupBy("tile").cogroup(right.groupBy("tile"))
    search = _search_tile(dim, n, same_label, share)
    found = tiles.applyInPandas(search, "anchor long, number long, id long, score long")
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, label: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers: ``scale`` times each component, rounded down."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    number = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(number, lambda x: F.coalesce(F.abs(x) * scale < MOST, F.lit(False)) & ~F.isnan(x))
    kept = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable)
    content = F.min(F.struct(F.col(label).cast("long").alias("label"), whole.cast("array<int>").alias("vector")))
    return kept.groupBy(F.col(vec_id).cast("long").alias("id")).agg(content.alias("row")).select("id", "row.*")


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    share: tuple[int, int] = SHARE,
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its ``positives``.

    ``is_anchor`` is a condition on the columns of ``rows``. A score is the inner product of
    two vectors of whole numbers (see ``whole_vectors``); ties go to the smaller id. A
    negative's score lies within ``share`` percent of the positive's, ends included. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.

    Rows without an id, label or vector take no part, nor do those with a null, NaN or
    infinite component or one that is 65,536 or more. Shorter vectors end in zeros. Repeated
    rows are one; of different rows with one id, the one with the smallest label and vector
    counts. Ids and labels are whole numbers. Without anchors the result is empty.
    """
    vectors = stored(whole_vectors(rows, vec_id, vector, label), "vectors")
    chosen = rows.where(is_anchor).select(F.col(vec_id).cast("long").alias("id")).distinct()
    none = F.array().cast("array<struct<id:long,score:long>>")
    anchors = stored(vectors.join(chosen, "id", "left_semi").withColumn("positives", none), "anchors")
    near = _best(anchors, vectors, positives, same_label=True)
    # in the order of their rank, so that ``number`` counts them
    ranked = F.array_sort(F.collect_list(F.struct("rank", "id", "score")))
    pairs = stored(
        near.groupBy("anchor").agg(F.transform(ranked, lambda p: F.struct(p["id"], p["score"])).alias("positives")),
        "positives",
    )
    asking = anchors.drop("positives").join(pairs.withColumnRenamed("anchor", "id"), "id")
    found = _best(stored(asking, "anchors"), vectors, negatives, same_label=False, share=share)
    positive = F.get("positives", F.col("number").cast("int"))
    return found.join(pairs, "anchor").select(
        F.col("anchor").alias("anchor_id"),
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
