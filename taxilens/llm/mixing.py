"""Mixing sources to target weights by balanced sampling with the cube method.

A mixture gives every source a number of words. If a source has to be taken r
times over, each of its documents is taken floor(r) times whole, and once more with
probability r - floor(r). Drawing these last copies independently would miss the
target by chance. The cube method instead moves the inclusion probabilities of a few
documents at a time along a direction that changes neither the expected number of
documents nor the expected number of words, until they hit 0 or 1. What can't be
moved any further is a small landing problem, solved by trying all combinations.

The longest documents are decided first, each against all others together, as nothing
small could make up for them later. The flight runs in groups of bounded size, so that a
large source is spread over many tasks. Each group leaves a few undecided documents;
these form the groups of the next round, until one group per source is left.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxilens.llm.common import broadcast_if_small, fresh_name, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2.0
# Documents decided in one group; each group leaves LEFT undecided, or all if it has fewer.
GROUP = 2000
LEFT = 8
# Documents left for the last step, which tries all 2^n combinations.
LANDING = 16
# Characters and rows of the table of sources up to which it is broadcast.
MAX_BROADCAST = 10_000_000
EPSILON = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.array_remove(parts, "")).cast("long")


def source_targets(
    totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``totals``, one row per ``source`` with its ``words``, and ``target``, the words to take from it.

    Sources in order of their names, null last, get the ``weights`` in turn and
    divide ``share`` times the total size among them. None gets more than
    ``max_repeats`` times its own size; what is above goes to the others by weight.
    """
    # The id holds the number of the sorted part in its upper bits and the place there in its lower 33.
    ordered = totals.orderBy(F.col("source").asc_nulls_last()).withColumn("id", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("part", F.shiftright("id", 33)), "sources")
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    place = F.col("before") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    starts = F.broadcast(parts.select("part", before.alias("before")))  # a row per part
    weighted = stored(ordered.join(starts, "part").select(*totals.columns, weight.alias("weight")), "source-weights")

    # Words per unit of weight: it grows as more sources reach their limit.
    unit, limited, limit = 0.0, None, F.lit(float(max_repeats)) * F.col("words")
    while True:
        full = F.lit(unit) * F.col("weight") > limit
        now = weighted.agg(
            F.count_if(full).alias("limited"), F.sum("words").alias("words"),
            F.sum(F.when(full, F.col("words")).otherwise(0)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("free"),
        ).first()
        if now.limited == limited:
            return weighted.withColumn("target", F.least(F.lit(unit) * F.col("weight"), limit)).drop("weight")
        limited = now.limited
        unit = max(0.0, share * now.words - max_repeats * now.taken) / now.free if now.free else math.inf


def fly(chance: list[float], size: Sequence[float], rng: random.Random, leave: int = LEFT) -> None:
    """Decide all but ``leave`` (two at least) of the chances, in place.

    Neither the sum of the chances nor the sum of chance times size changes, and
    each chance keeps its value on average.
    """
    waiting = iter(range(len(chance)))
    undecided = sum(EPSILON < c < 1 - EPSILON for c in chance)
    active: list[int] = []
    while undecided > max(leave, 2):
        while len(active) < 3:
            i = next(waiting)
            if EPSILON < chance[i] < 1 - EPSILON:
                active.append(i)
        a, b, c = (size[i] for i in active)
        # orthogonal to (1, 1, 1) and to the sizes
        move = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        ahead = min((1 - chance[i] if m > 0 else chance[i]) / abs(m) for i, m in zip(active, move) if m)
        back = min((chance[i] if m > 0 else 1 - chance[i]) / abs(m) for i, m in zip(active, move) if m)
        step = ahead if rng.random() * (ahead + back) < back else -back
        for i, m in zip(active, move):
            moved = chance[i] + step * m
            chance[i] = 0.0 if moved < EPSILON else 1.0 if moved > 1 - EPSILON else moved
        still = [i for i in active if 0 < chance[i] < 1]
        undecided -= len(active) - len(still)
        active = still


def decide_largest(chance: list[float], size: Sequence[float], rng: random.Random, count: int = LANDING) -> None:
    """Decide the ``count`` largest, in place, each by moving the chances of all others a little.

    Sums and averages are kept as in :func:`fly`. It stops early if too few others are
    undecided to make up for a large one.
    """
    p, s = np.array(chance), np.array(size, dtype=float)
    for i in np.argsort(-s, kind="stable")[:count]:
        while EPSILON < p[i] < 1 - EPSILON:
            others = np.flatnonzero((p > EPSILON) & (p < 1 - EPSILON) & (np.arange(len(p)) != i))
            x = np.stack([np.ones(len(others)), s[others]])
            square = x @ x.T
            if len(others) <= count or abs(np.linalg.det(square)) < 1e-6 * square[0, 0] * square[1, 1]:
                break
            move = np.zeros(len(p))
            move[i], move[others] = 1.0, -x.T @ np.linalg.solve(square, [1.0, s[i]])
            with np.errstate(divide="ignore", invalid="ignore"):
                ahead = np.nanmin(np.where(move > 0, 1 - p, p) / np.abs(move), initial=np.inf, where=move != 0)
                back = np.nanmin(np.where(move > 0, p, 1 - p) / np.abs(move), initial=np.inf, where=move != 0)
            p = p + move * (ahead if rng.random() * (ahead + back) < back else -back)
            p[p < EPSILON], p[p > 1 - EPSILON] = 0.0, 1.0
    chance[:] = p.tolist()


def land(chance: list[float], size: Sequence[float]) -> None:
    """Decide the remaining chances, in place, so that the words taken come closest to what is expected."""
    open_ = [i for i, c in enumerate(chance) if 0 < c < 1]
    if not open_:
        return
    picks = np.array(list(itertools.product((0, 1), repeat=len(open_))), dtype=float)
    p, s = np.array([chance[i] for i in open_]), np.array([size[i] for i in open_], dtype=float)
    off = np.abs(picks @ s - p @ s), np.abs(picks.sum(1) - p.sum())
    for i, pick in zip(open_, picks[np.lexsort(off[::-1])[0]]):
        chance[i] = float(pick)


def _decide(group: pd.DataFrame) -> pd.DataFrame:
    """One group's share of the work; the only group of a source also lands."""
    group = group.sort_values(["order", "size"], kind="stable")
    chance, size = group["chance"].tolist(), (group["size"] * group["copies"]).astype(float).tolist()
    only, rng = group["groups"].iloc[0] == 1, random.Random(int(group["order"].iloc[0]))
    decide_largest(chance, size, rng)
    fly(chance, size, rng, LANDING if only else LEFT)
    if only:
        land(chance, size)
    return group.assign(chance=chance)


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """How often the mixture takes each document: one row per row of ``docs``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of
    the source), ``repeats`` and ``taken`` (``size`` times ``repeats``). Runs over the
    same rows agree. Null and empty texts have size 0; a null source is a source of
    its own. Rows that agree in id, source and size share one decision. Null ids are
    allowed and count as one id.
    """
    keys = ["doc_id", "source", "size"]
    sized = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")),
        "document-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
    ratio = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)
    whole = F.floor(ratio + EPSILON).cast("int")
    plan = stored(
        source_targets(totals, weights, share, max_repeats).select(
            F.col("source").alias("of"), F.col("words").alias("source_size"), "target", whole.alias("whole"),
            F.greatest(F.lit(0.0), ratio - whole).alias("chance"), F.ceil(F.col("n") / GROUP).cast("int").alias("groups"),
        ),
        "mixture-plan",
    )
    most = plan.agg(F.max("groups")).first()[0] or 0
    plan = broadcast_if_small(plan, F.coalesce(F.length("of"), F.lit(0)), MAX_BROADCAST)
    rows = stored(sized.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")), "mixture-documents")
    open_ = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        *keys, "copies", "chance", F.xxhash64(*keys).alias("order"), "groups"
    )
    decided = []
    while most:
        now = stored(open_.groupBy("source", F.pmod("order", "groups")).applyInPandas(_decide, open_.schema), "mixture")
        settled = F.col("chance").isin(0.0, 1.0)
        decided.append(now.where(settled))
        open_ = now.where(~settled).withColumn("groups", F.ceil(F.col("groups") * LEFT / GROUP).cast("int"))
        most = math.ceil(LEFT * most / GROUP) if most > 1 else 0
    if not decided:
        decided.append(open_)
    extra = reduce(DataFrame.unionByName, decided).select(*[F.col(k).alias(f"_{k}") for k in keys], "chance")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    repeats = (F.col("whole") + F.col("chance")).cast("int")
    return (
        sized.join(extra, same)
        .join(plan.drop("chance", "groups"), F.col("source").eqNullSafe(F.col("of")))
        .select(*keys, "source_size", "target", repeats.alias("repeats"), (F.col("size") * repeats).alias("taken"))
    )


def take_mixture(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **settings
) -> DataFrame:
    """The documents of the mixture, with all their columns and ``repeats``, 1 or more.

    Documents that the mixture leaves out are gone. ``repeats`` replaces an input
    column of that name. Settings and the treatment of odd rows are those of
    :func:`mix_sources`.
    """
    taken = mix_sources(docs, doc_id, source, text, **settings).where(F.col("repeats") > 0)
    doc, of, size, times = (fresh_name(docs, x) for x in ("doc", "of", "size", "times"))
    keys = {doc: docs[doc_id], of: docs[source], size: word_count(docs[text])}
    taken = taken.select("doc_id", "source", "size", "repeats").distinct().toDF(*keys, times)
    same = reduce(lambda a, b: a & b, [taken[name].eqNullSafe(value) for name, value in keys.items()])
    return docs.join(taken, same).withColumn("repeats", F.col(times)).drop(*keys, times)
