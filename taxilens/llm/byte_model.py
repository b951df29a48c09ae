"""Language-model scores by prediction by partial matching (PPM) over bytes.

The model predicts each byte from the bytes before it. It starts with the longest
context seen in training. If the next byte was never seen there, it pays for an escape
and goes on with a context one byte shorter. The bytes seen in the longer context are
excluded there, as they would have been coded already. The escape probability grows with
the number of different bytes that followed a context: each of them gives up half a
count for it (method D).

The trie of all contexts doesn't fit on one machine, so documents and trie meet half-way.
Blocks of documents send their distinct runs of context and next byte, with training
counts, to the part of the trie that holds the last two context bytes. All longer
contexts that end so are there too. It adds up the counts of all blocks, computes the
probability of each run once, and sends it back to the blocks that asked. Only the two
shortest contexts are known everywhere; their size is fixed.

Words travel the same way, for a smoothed unigram score to compare with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.common import stored
from taxilens.llm.hashing import distinct, mixed, text_bytes, word_hashes

ORDER = 5
SYMBOLS = 257  # all bytes, and the end of the text
END = 256
SMOOTHING = 0.1
# Text that a task holds at once, and text handled in one go within it, in bytes.
BLOCK = 16 << 20
PIECE = 1 << 20
RUNS, WORDS = 0, 1


def runs(text: bytes) -> Iterator[np.ndarray]:
    """Each byte of the text, and its end, with the ``ORDER`` bytes before it.

    A run is one number: the nearest context byte in the highest bits, the predicted
    symbol in the lowest nine. So all runs whose contexts end alike are neighbours when
    sorted. Before the text stand zero bytes.
    """
    padded = bytes(ORDER) + text + bytes(8)
    context = np.uint64((1 << 8 * ORDER) - 1)
    for start in range(0, len(text) + 1, PIECE):
        count = min(PIECE, len(text) + 1 - start)
        loaded = np.ndarray((count,), dtype="<u8", buffer=padded, offset=start, strides=(1,))
        found = ((loaded & context) << np.uint64(9)) | ((loaded >> np.uint64(8 * ORDER)) & np.uint64(255))
        if start + count > len(text):
            found[-1] = (found[-1] & ~np.uint64(511)) | np.uint64(END)
        yield found


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of the counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[start], np.add.reduceat(counts, start)


class _Tally:
    """Distinct keys of many arrays with their training counts, in bounded memory."""

    def __init__(self) -> None:
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.pending = {True: [], False: []}
        self.size = 0

    def add(self, keys: np.ndarray, learn: bool) -> None:
        self.pending[learn].append(keys)
        self.size += len(keys)
        if self.size > 2 * PIECE:
            self.settle()

    def settle(self) -> None:
        for learn, arrays in self.pending.items():
            if arrays:
                keys = np.sort(np.concatenate(arrays))
                start = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
                counts = np.diff(np.append(start, len(keys))) if learn else np.zeros(len(start), dtype=np.int64)
                self.waiting.append((keys[start], counts))
        self.pending, self.size = {True: [], False: []}, 0
        if len(self.waiting) > 1:
            self.waiting = [_add_up(*(np.concatenate(x) for x in zip(*self.waiting)))]

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        self.settle()
        return self.waiting[0] if self.waiting else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _part_of(kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """Where a key is counted: runs by their last two context bytes, words by themselves."""
    place = mixed(keys >> np.uint64(9 + 8 * (ORDER - 2))) if kind == RUNS else keys
    return (place >> np.uint64(32)) % np.uint64(parts)


def _requests(parts: int):
    def ask(block: pd.DataFrame) -> pd.DataFrame:
        tallies = {RUNS: _Tally(), WORDS: _Tally()}
        for text, learn in zip(block["text"], block["learn"]):
            data = text_bytes(text)
            for found in runs(data):
                tallies[RUNS].add(found, bool(learn))
            tallies[WORDS].add(word_hashes(data), bool(learn))
        rows = []
        for kind, tally in tallies.items():
            keys, counts = tally.result()
            part = _part_of(kind, keys, parts)
            for p in distinct(part):
                mine = part == p
                rows.append((kind, int(p), block["block"].iloc[0], keys[mine].tobytes(), counts[mine].astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["kind", "part", "block", "keys", "counts"])

    return ask


def run_scores(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 of the probability of the last symbol of each run, given its context.

    ``keys`` are distinct runs, among them all training runs whose last two context bytes
    occur. ``pairs`` counts each symbol (column) after each byte (row) in training.
    """
    symbol, nearest = (keys & np.uint64(511)).astype(int), (keys >> np.uint64(9 + 8 * (ORDER - 1))).astype(int)
    single, follows = pairs.sum(axis=0), pairs > 0
    score, open_ = np.zeros(len(keys)), np.ones(len(keys), dtype=bool)
    gone = np.zeros(len(keys))  # symbols that the longer context has excluded
    for order in range(ORDER, -1, -1):
        # here: count of the symbol; seen and kinds: count and number of all symbols
        if order >= 2:
            code = ((keys >> np.uint64(9 + 8 * (ORDER - order))) << np.uint64(9)) | (keys & np.uint64(511))
            pair, first, of_pair = np.unique(code, return_index=True, return_inverse=True)
            total = np.bincount(of_pair, weights=counts, minlength=len(pair))
            _, context = np.unique(pair >> np.uint64(9), return_inverse=True)
            here, seen = total[of_pair], np.bincount(context, weights=total)[context][of_pair]
            kinds = np.bincount(context, weights=total > 0)[context][of_pair]
        elif order == 1:
            here, seen, kinds = pairs[nearest, symbol], pairs.sum(axis=1)[nearest], follows.sum(axis=1)[nearest]
        else:
            here, seen, kinds = single[symbol], single.sum(), (single > 0).sum()
        if order == ORDER:
            excluded = np.zeros(len(keys))
        elif order:
            # one run stands for each symbol that the longer context has seen
            excluded = np.bincount(longer[standing], weights=here[standing], minlength=longer.max(initial=0) + 1)[longer]
        else:
            excluded = (follows @ single)[nearest]
        left, kinds_left = seen - excluded, kinds - gone
        can = open_ & (kinds_left > 0)
        part = np.where(here > 0, here - 0.5, kinds_left / 2)[can] / left[can]
        score[can] += np.log10(part)
        open_ = open_ & (here == 0)
        gone = kinds
        if order >= 2:
            longer, standing = context[of_pair], first[total > 0]
    # symbols never seen in training share what is left
    score[open_] -= math.log10(max(1, SYMBOLS - int((single > 0).sum())))
    return score


def _answers(pairs: np.ndarray):
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        kind = rows["kind"].iloc[0]
        asked = [np.frombuffer(k, dtype=np.uint64) for k in rows["keys"]]
        counts = np.concatenate([np.frombuffer(c, dtype=np.uint32) for c in rows["counts"]]).astype(np.int64)
        keys, total = _add_up(np.concatenate(asked), counts)
        values = run_scores(keys, total, pairs) if kind == RUNS else total.astype(float)
        out = [values[np.searchsorted(keys, a)].tobytes() for a in asked]
        known = int((total > 0).sum()) if kind == WORDS else 0
        return rows[["kind", "part", "block"]].assign(values=out, known=[known] + [0] * (len(rows) - 1))

    return answer


def _scores(parts: int, texts: int):
    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tallies = {RUNS: _Tally(), WORDS: _Tally()}
        data = [text_bytes(t) for t in block["text"]]
        for text in data:
            for found in runs(text):
                tallies[RUNS].add(found, False)
            tallies[WORDS].add(word_hashes(text), False)
        keys, values = {}, {}
        for kind, tally in tallies.items():
            keys[kind] = tally.result()[0]
            part, values[kind] = _part_of(kind, keys[kind], parts), np.zeros(len(keys[kind]))
            for row in answers[answers["kind"] == kind].itertuples():
                values[kind][part == row.part] = np.frombuffer(row.values)
        log_count = np.log10(values[WORDS] + SMOOTHING)
        rows = []
        for doc, learn, text in zip(block["doc"], block["learn"], data):
            at = np.searchsorted(keys[WORDS], np.sort(word_hashes(text)))
            probability = sum(values[RUNS][np.searchsorted(keys[RUNS], np.sort(r))].sum() for r in runs(text))
            known = int((values[WORDS][at] > 0).sum()) + (texts > 0)
            rows.append((doc, not learn, len(at) + 1, known, log_count[at].sum() + math.log10(texts + SMOOTHING), probability))
        return pd.DataFrame(rows, columns=["doc", "held_out", "n_tokens", "n_known", "log_counts", "score"])

    return score


def _byte_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(256 << 9, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            for found in runs(text_bytes(text)):
                pair = ((found >> np.uint64(9 + 8 * (ORDER - 1))) << np.uint64(9)) | (found & np.uint64(511))
                counts += np.bincount(pair.astype(np.int64), minlength=256 << 9)
    pair = np.flatnonzero(counts)
    yield pd.DataFrame({"pair": pair, "n": counts[pair]})


def language_scores(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: how probable its text is for a model of the others.

    The model learns from rows where ``learn`` is true (null: false). Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts) and
    ``score`` (log10 probability of the bytes and the end). A-Z count as lower case. Null
    texts are empty: they consist of the end only. Repeated rows get equal results.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    size, texts = rows.agg(F.sum(F.octet_length("text")), F.count_if("learn")).first()
    blocks = (size or 0) // BLOCK + 1
    parts = 1 << max(5, int(blocks).bit_length())
    pairs = np.zeros((256, 512))
    counted = rows.where("learn").select("text").mapInPandas(_byte_pairs, "pair long, n long")
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).toLocalIterator():  # 256 x 257 at the most
        pairs[row.pair >> 9, row.pair & 511] = row.n
    pairs = pairs[:, :SYMBOLS]

    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(blocks)))
    request = "kind int, part long, block long, keys binary, counts binary"
    asked = blocked.groupBy("block").applyInPandas(_requests(parts), request)
    answers = stored(
        asked.groupBy("kind", "part").applyInPandas(_answers(pairs), "kind int, part long, block long, values binary, known long"),
        "model-answers",
    )
    distinct_tokens = (answers.agg(F.sum("known")).first()[0] or 0) + (texts > 0)
    scored = stored(
        blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
            _scores(parts, texts),
            f"doc {rows.schema['doc'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, log_counts double, score double",
        ),
        "language-scores",
    )
    tokens = scored.where("not held_out").agg(F.sum("n_tokens")).first()[0] or 0
    per_token = math.log10(tokens + SMOOTHING * (distinct_tokens + 1))
    return scored.select(
        F.col("doc").alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * per_token).alias("base_score"), "score",
    )
