"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their cosine exceeds a threshold. Two
vectors that are almost parallel pass almost the same filters, so only vectors that
share a filter are compared. The directions form product codes: each half of the
dimensions has a small random code, and every pair of code words is one direction. So
thousands of filters are decoded from a few dozen scores, because a word of the first
half matters only if the best word of the second half lifts it over the threshold.

The code grows with the number of vectors, so the number of vectors per filter stays
the same. As narrower filters separate close vectors more often, the number of codes
grows too, until random pairs at the least cosine share a filter as often as wanted. A
fixed random rotation beforehand makes every pair behave like such a random one. A
filter with very many vectors is compared in tiles, each in a task of its own. Equal
vectors are merged beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.common import stored
from taxilens.llm.components import components

MIN_COSINE = 0.95
# The share of pairs at the least cosine that share a filter, and the pairs to measure it.
RECALL = 0.998
SAMPLE = 2000
# Fewest independent codes, filters passed per code and vector on average, vectors per filter.
CODES = 4
PASSED = 8
PER_FILTER = 400
TILE = 1024
# Shorter vectors are rotated into this many dimensions, where narrow filters still exist.
LEAST_DIM = 64


def code_words(dim: int, code: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors for the two halves of the dimensions; the same on every call."""
    rng = np.random.default_rng([dim, code, words])
    halves = []
    for size in (dim - dim // 2, dim // 2):
        x = rng.standard_normal((words, size))
        halves.append(x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300) / math.sqrt(2))
    return halves[0], halves[1]


def _passed(vectors: np.ndarray, words: int, code: int) -> list[np.ndarray]:
    dim = vectors.shape[1]
    threshold = NormalDist().inv_cdf(1 - min(0.5, PASSED / words**2)) / math.sqrt(dim)
    first, second = code_words(dim, code, words)
    found = []
    for a, b in zip(vectors[:, : first.shape[1]] @ first.T, vectors[:, first.shape[1] :] @ second.T):
        near = [
            (code * words + x) * words + np.flatnonzero(a[x] + b >= threshold)
            for x in np.flatnonzero(a + b.max() >= threshold)
        ]
        found.append(np.concatenate([np.zeros(0, dtype=np.int64), *near]))
    return found


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """A random rotation of ``dim`` dimensions into ``LEAST_DIM`` or more; the same on every call."""
    size = max(dim, LEAST_DIM)
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((size, size)))[0][:dim]


def passed_filters(vectors: np.ndarray, words: int, codes: int) -> list[np.ndarray]:
    """For each unit vector the numbers of all filters that it passes, in order."""
    rotated = vectors @ rotation(vectors.shape[1])
    return [np.concatenate(f) for f in zip(*(_passed(rotated, words, code) for code in range(codes)))]


def codes_needed(dim: int, words: int, min_cosine: float) -> int:
    """How many codes it takes until ``RECALL`` of random pairs at ``min_cosine`` share a filter.

    Vectors with more dimensions than ``dim`` need no more codes than this.
    """
    rng = np.random.default_rng(0)
    one, other = rng.standard_normal((2, SAMPLE, max(dim, LEAST_DIM)))
    one = _unit(one)
    other = _unit(other - (one * other).sum(axis=1, keepdims=True) * one)
    other = min_cosine * one + math.sqrt(max(0.0, 1 - min_cosine**2)) * other
    apart = np.ones(SAMPLE, dtype=bool)
    codes = 0
    while codes < CODES or apart.mean() > 1 - RECALL:
        left = np.flatnonzero(apart)
        pairs = zip(left, _passed(one[left], words, codes), _passed(other[left], words, codes))
        for i, a, b in pairs:
            apart[i] = not np.isin(a, b).any()
        codes += 1
    return codes


def _unit(vectors: np.ndarray) -> np.ndarray:
    # by the largest component first, so that squares neither overflow nor vanish
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filtered(words: int, codes: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["vector"].map(len)):
                unit = _unit(np.stack(rows["vector"].to_list()).astype(float))
                filters = passed_filters(unit, words, codes)
                rows = rows.assign(
                    vector=[v.tobytes() for v in unit],
                    filters=[f.tobytes() for f in filters],
                    filter=filters,
                    dim=dim,
                )
                yield rows.explode("filter").dropna(subset=["filter"]).astype({"filter": "int64"})

    return decode


def _groups(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links can reach."""
    label = np.arange(len(near))
    while True:
        low = np.minimum(label, np.where(near, label, len(label)).min(axis=1))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _compare(min_cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        vectors = np.stack([np.frombuffer(v) for v in rows["vector"]])
        near = vectors @ vectors.T >= min_cosine
        np.fill_diagonal(near, False)
        part = rows["part"].to_numpy()
        if rows["one"].iloc[0] != rows["other"].iloc[0]:
            near &= part[:, None] != part[None, :]
        # A pair that shares several filters counts in the first one only.
        filters = [np.frombuffer(f, dtype=np.int64) for f in rows["filters"]]
        earlier = [f[f < rows["filter"].iloc[0]] for f in filters]
        names, column = np.unique(np.concatenate(earlier), return_inverse=True)
        holds = np.zeros((len(rows), len(names)), dtype=np.float32)
        holds[np.repeat(np.arange(len(rows)), [len(e) for e in earlier]), column] = 1
        counted = near & (holds @ holds.T == 0)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": counted @ rows["copies"].to_numpy(), "low": ids[_groups(near)]})

    return compare


def vector_links(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a cosine of ``min_cosine`` or more;
    every link is verified in double precision. ``component_id`` is the smallest id that
    links can reach, the own id included, and ``kept`` marks the vector with that id. The
    filters may miss a pair, the less likely the closer it is: at ``min_cosine`` itself
    about ``1 - RECALL`` of the pairs, whatever the number of vectors. The lower
    ``min_cosine``, the more filters that takes.

    Vectors that are null, empty or zero, or that hold null, NaN or infinite components
    are linked with nothing. Vectors of different lengths are never compared. Repeated
    rows count as vectors of their own; rows with a null id have no component.
    """
    x = F.col(embedding)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = F.coalesce(finite & F.exists(x, lambda v: v != 0) & F.col(vec_id).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), x.alias("vector"), good.alias("good"))
    valid = rows.where("good")
    copies = valid.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    single = stored(copies, "distinct-vectors")
    count, dim = single.agg(F.count(F.lit(1)), F.min(F.size("vector"))).first()
    words = max(8, math.ceil(math.sqrt(count * PASSED / PER_FILTER)))
    codes = codes_needed(dim or 1, words, min_cosine)

    schema = "vector binary, id long, copies long, filters binary, filter long, dim int"
    passed = stored(single.mapInPandas(_filtered(words, codes), schema), "passed-filters")
    sizes = passed.groupBy("filter", "dim").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    tiled = (
        passed.join(sizes, ["filter", "dim"])
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumns({"one": F.least("part", "with"), "other": F.greatest("part", "with")})
        .drop("with", "parts")
    )
    found = stored(
        tiled.groupBy("filter", "dim", "one", "other").applyInPandas(
            _compare(min_cosine), "id long, links long, low long"
        ),
        "vector-links",
    )
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b")))
    result = (
        single.join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    joined = valid.join(result, "vector").select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where("not good").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
