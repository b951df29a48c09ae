"""Packing of tokenised documents into training sequences of a fixed length.

Few sequences with little padding are wanted, and hardly any document cut. Lengths are
whole numbers up to the sequence length, so all that the packing depends on is how many
pieces have each length: a small table, whatever the size of the corpus.

1. Linear grouping. The long pieces, in order of length, form groups of equal numbers, and
   count as long as the longest of their group. That leaves a few sizes.
2. Configurations. A linear program finds how many sequences to fill in which way with
   these sizes, adding one configuration at a time while it saves sequences.
3. The actual pieces take the places of their group. They are a little shorter.
4. The short pieces, longest first, go where the least room is left for them (best fit).

The plan says which pieces of a length go to which sequences by their number among all
pieces of that length. Spark numbers the pieces and looks their places up in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.common import fresh_name, stored
from taxilens.llm.tokens import PART, by_size, word_encoder

CAPACITY = 2048
# Groups of long pieces; those over an eighth of a sequence are long.
GROUPS = 64
LONG = 8
# Three quarters of the long pieces are placed, then the rest is grouped anew, so many times:
# the finer the last groups, the less is lost by rounding up.
ROUNDS = 4
# A configuration is added only if it saves at least this share of a sequence.
SAVING = 1e-3
# Pieces of one length are numbered in so many separate parts, or more of this many rows each.
PARTS = 256
PART_ROWS = 1_000_000


def token_pieces(
    docs: DataFrame,
    tokenizer: bytes,
    capacity: int = CAPACITY,
    end: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The tokens of every document, with ``end`` after them, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``tokens`` (unsigned 32-bit numbers, little-endian). ``tokenizer`` is the
    content of the file of a tokenizer that drops white space. Null and empty texts have the
    end token alone. Repeated rows and null ids are kept.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = zip(batch["id"], batch["text"].fillna(""))
            for group in by_size(rows, 4 * PART, lambda row: len(row[1])):
                ids, sizes = encoder([text for _, text in group])
                tokens = np.insert(ids, np.cumsum(sizes), end).astype("<u4")
                first = np.cumsum(sizes + 1) - sizes - 1
                found = [
                    (doc, at // capacity, at, tokens[i + at : i + min(at + capacity, n + 1)])
                    for (doc, _), i, n in zip(group, first.tolist(), sizes.tolist())
                    for at in range(0, n + 1, capacity)
                ]
                yield pd.DataFrame(
                    [(doc, piece, at, len(x), x.tobytes()) for doc, piece, at, x in found],
                    columns=["doc_id", "piece", "start", "length", "tokens"],
                ).astype({"doc_id": batch["id"].dtype})

    key = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(encode, f"doc_id {key}, piece int, start long, length long, tokens binary")


@dataclass
class _Run:
    """``count`` sequences filled alike, the first of them numbered ``sequence``.

    ``items`` holds, for each length in them, the number of the first piece, how many
    pieces each sequence takes, and where in the sequence they start.
    """

    sequence: int
    count: int
    free: int
    items: list[tuple[int, int, int, int]] = field(default_factory=list)

    def tail(self, n: int) -> _Run:
        """The same run without its first ``n`` sequences."""
        items = [(size, number + n * each, each, at) for size, number, each, at in self.items]
        return _Run(self.sequence + n, self.count - n, self.free, items)


def _best_filling(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence, as how often to take each size."""
    best, taken = np.zeros(capacity + 1), []
    while True:
        more, choice = best.copy(), np.full(capacity + 1, -1)
        for i, (size, value) in enumerate(zip(sizes, worth)):
            with_it = best[: capacity + 1 - size] + value
            better = with_it > more[size:] + 1e-12
            more[size:][better], choice[size:][better] = with_it[better], i
        if (choice < 0).all():
            break
        best = more
        taken.append(choice)
    filling, room = np.zeros(len(sizes)), capacity
    for choice in reversed(taken):
        if (i := choice[room]) >= 0:
            filling[i] += 1
            room -= sizes[i]
    return best[capacity], filling


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill sequences with ``wanted`` pieces of each size, and how often to use each.

    Gilmore and Gomory's column generation, then whole numbers: what rounding down
    leaves over is filled largest first.
    """
    ways = np.diag(capacity // sizes).astype(float)
    for _ in range(20 * len(sizes)):
        worth = np.linalg.solve(ways.T, np.ones(len(sizes)))
        value, filling = _best_filling(sizes, worth, capacity)
        if value <= 1 + SAVING:
            break
        times, change = np.linalg.solve(ways, wanted), np.linalg.solve(ways, filling)
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        ways[:, ratio.argmin()] = filling
    times = np.floor(np.linalg.solve(ways, wanted) + 1e-7).clip(0).astype(int)
    found = [(way.astype(int), n) for way, n in zip(ways.T.round(), times.tolist()) if n]
    left = wanted - sum((way * n for way, n in found), np.zeros(len(sizes), dtype=int))
    while (left > 0).any():
        way, room = np.zeros(len(sizes), dtype=int), capacity
        for i in np.argsort(-sizes):
            way[i] = max(0, min(left[i], room // sizes[i]))
            room -= way[i] * sizes[i]
        n = int((left[way > 0] // way[way > 0]).min())
        found.append((way, n))
        left = left - way * n
    return found


def _grouped(lengths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linear grouping: the sizes that stand for all lengths, and how many pieces each has.

    ``lengths`` fall. Each group of equally many pieces has the size of its longest one.
    """
    before = np.cumsum(counts) - counts
    group = -(-int(counts.sum()) // GROUPS)
    starts = np.arange(0, counts.sum(), group)
    longest = lengths[np.searchsorted(before, starts, side="right") - 1]
    members = np.diff(np.append(starts, counts.sum()))
    sizes, which = np.unique(longest, return_inverse=True)
    return sizes, np.bincount(which, members).astype(int)


def _long_runs(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[_Run]:
    """Sequences with all long pieces; ``lengths`` fall.

    A place for a size takes the longest piece that the size allows; the last place of a
    sequence takes the longest piece for which there is room.
    """
    left, used = np.zeros((2, capacity + 1), dtype=int)
    left[lengths] = counts
    runs: list[_Run] = []
    for last in [False] * ROUNDS + [True]:
        lengths = np.flatnonzero(left)[::-1]
        if not len(lengths):
            break
        sizes, wanted = _grouped(lengths, left[lengths])
        for way, times in configurations(sizes, wanted, capacity):
            places = np.repeat(sizes, way)[::-1].tolist()
            runs += _filled(places, times if last else times * 3 // 4, left, used, capacity)
    sequence = 0
    for run in runs:
        run.sequence = sequence
        sequence += run.count
    return runs


def _filled(places: list[int], times: int, left: np.ndarray, used: np.ndarray, capacity: int) -> list[_Run]:
    """Fill up to ``times`` sequences with the places given; ``left`` and ``used`` count pieces by length."""
    runs = []
    while times:
        chosen, room = Counter(), capacity
        for i, size in enumerate(places):
            fits = np.flatnonzero(left[: (room if i == len(places) - 1 else size) + 1])
            if len(fits):
                longest = int(fits[-1])
                chosen[longest] += 1
                left[longest] -= 1
                room -= longest
        if not chosen:
            break
        n = min(times, *(1 + int(left[x]) // each for x, each in chosen.items()))
        run = _Run(0, n, capacity)
        for x, each in chosen.items():
            run.items.append((x, int(used[x]), each, capacity - run.free))
            run.free -= x * each
            left[x] -= (n - 1) * each
            used[x] += n * each
        runs.append(run)
        times -= n
    return runs


def packing_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are.

    Of the pieces of length ``length``, those numbered from ``number`` on go to the
    sequences from ``sequence`` on, ``each`` to every one, from ``offset`` on, up to the
    number in the next row of this length.
    """
    order = np.argsort(-lengths)
    lengths, counts = lengths[order], counts[order]
    long = lengths * LONG > capacity
    runs = _long_runs(lengths[long], counts[long], capacity) if long.any() else []
    sequences = sum(run.count for run in runs)
    open_runs: list[list[_Run]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        open_runs[run.free].append(run)
    for size, left in zip(lengths[~long].tolist(), counts[~long].tolist()):
        number, room = 0, size
        while left:
            while room <= capacity and not open_runs[room]:
                room += 1
            if room > capacity:
                room = capacity
                fresh = -(-left // (capacity // size))
                open_runs[room].append(_Run(sequences, fresh, capacity))
                sequences += fresh
            run = open_runs[room].pop()
            each = min(left, room // size)
            n = min(run.count, left // each)
            if n < run.count:
                open_runs[room].append(run.tail(n))
            items = [*run.items, (size, number, each, capacity - room)]
            open_runs[room - each * size].append(replace(run, count=n, free=room - each * size, items=items))
            number, left = number + n * each, left - n * each
    rows = [
        (size, number, run.sequence, each, at)
        for same in open_runs for run in same for size, number, each, at in run.items
    ]
    plan = pd.DataFrame(rows, columns=["length", "number", "sequence", "each", "offset"], dtype="int64")
    return plan.sort_values(["length", "number"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """All columns of ``pieces`` with ``sequence_id`` and ``offset``, the place of each piece.

    The pieces of a sequence follow each other without gaps from offset 0. ``length`` must be
    between 1 and ``capacity``; other lengths raise an error. New columns replace input
    columns of the same names. An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row, part, number = (fresh_name(pieces, x) for x in ("row", "part", "number"))
    kept = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    parts = max(PARTS, kept.count() // PART_ROWS)
    kept = kept.withColumn(part, F.pmod(F.xxhash64(row), F.lit(parts)))
    counts = stored(
        kept.groupBy(F.col(length).cast("long").alias("size"), F.col(part).alias("of")).count(), "piece-counts"
    )
    fits = F.col("size").between(1, capacity)
    wrong = counts.where(~F.coalesce(fits, F.lit(False))).head()
    if wrong:
        raise ValueError(f"a piece has the length {wrong['size']}, not 1 to {capacity}")
    lengths = counts.groupBy("size").agg(F.sum("count").alias("count")).toPandas()
    plan = packing_plan(lengths["size"].to_numpy(), lengths["count"].to_numpy(), capacity)

    # Number the pieces of each length: within its part, after all earlier parts.
    before = F.sum("count").over(Window.partitionBy("size").orderBy("of")) - F.col("count")
    earlier = counts.select("size", "of", before.alias("before"))
    within = F.row_number().over(Window.partitionBy(length, part).orderBy(row)) - 1
    numbered = kept.withColumn(number, within).join(
        earlier, (F.col(length) == F.col("size")) & (F.col(part) == F.col("of"))
    )
    numbered = numbered.withColumn(number, F.col(number) + F.col("before"))

    # One number for length and number, as the plan's rows are looked up by both.
    step = int(lengths["count"].max() or 0) + 1 if len(lengths) else 1
    starts = (plan["length"] * step + plan["number"]).to_numpy()
    first, to, each, at = (plan[c].to_numpy() for c in ("number", "sequence", "each", "offset"))

    @F.pandas_udf("sequence long, offset long")
    def place(size: pd.Series, own: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(starts, size.to_numpy() * step + own.to_numpy(), side="right") - 1
        later = own.to_numpy() - first[row]
        return pd.DataFrame(
            {"sequence": to[row] + later // each[row], "offset": at[row] + later % each[row] * size.to_numpy()}
        )

    placed = numbered.withColumn(number, place(F.col(length).cast("long"), number))
    return placed.select(
        *pieces.columns, F.col(f"{number}.sequence").alias("sequence_id"), F.col(f"{number}.offset").alias("offset")
    )


def sequences(placed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``length`` and ``tokens``.

    ``placed`` holds the tokens of the pieces and their places, as ``pack_pieces`` returns them.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    tokens = F.aggregate(pieces, F.lit(b""), lambda joined, piece: F.concat(joined, piece["tokens"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), tokens.alias("tokens"))
