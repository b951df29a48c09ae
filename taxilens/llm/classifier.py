"""Linear text classifiers on n-gram indicators scaled by naive Bayes log-count ratios.

Training has three steps:

1. Count, over all labelled documents, in how many of each class every hashed n-gram
   occurs. The log of the ratio of the two shares is the n-gram's scale: n-grams
   equally common in both classes get a scale near 0 and can't disturb the fit.
2. Fit a linear model with hinge loss on the scaled indicators by dual coordinate
   descent, on a bounded sample of the labelled documents in one task.
3. Turn the margin into a probability with a logistic curve, fitted on a part of the
   sample that step 2 didn't see.

The model is one array of weights of fixed size, so scoring is a map over documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.hashing import byte_gram_hashes, distinct, pieces, run_hashes, text_bytes, word_hashes

BITS = 20
SLICE = 1 << 14
CHARACTERS = (5, 8)
# Labelled documents used for the linear fit; counts use all of them.
FIT_DOCUMENTS = 6_000
# Their texts have about this many bytes at most, so that the sample fits into one task.
FIT_BYTES = 1 << 25
CALIBRATION_SHARE = 0.25
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 10

Features = Callable[[str | None], np.ndarray]


def _distinct(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Distinct buckets of hashes."""
    buckets = [distinct((hashes >> np.uint64(64 - BITS)).astype(np.int32)) for hashes in parts]
    return distinct(np.concatenate(buckets))


# Letters and digits reduced to their kind; other ASCII characters stay.
_KINDS = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if 97 <= b <= 122 or b > 127 else b
    for b in range(256)
)


def word_features(text: str | None) -> np.ndarray:
    """Distinct n-grams of a text's words, as bucket numbers.

    These are words and pairs of adjacent words, the same for the words' shapes
    (capitals, digits, punctuation), and runs of one word repeated.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words, shapes = word_hashes(data.lower()), word_hashes(data.translate(_KINDS))
    repeats = (words[1:] == words[:-1]).astype(np.uint64)
    return _distinct(
        [run_hashes(x, n) for x in (words, shapes + np.uint64(1)) for n in (1, 2)]
        + [run_hashes(repeats, n) for n in range(2, 10)]
    )


def character_features(text: str | None) -> np.ndarray:
    """Distinct runs of 5 and of 8 bytes of a text, as bucket numbers.

    The long runs hold the start of a word with the blank before it. Very long texts
    are cut into pieces at white space.
    """
    return _distinct(
        byte_gram_hashes(b" " + piece, n) for piece in pieces(text_bytes(text)) for n in CHARACTERS
    )


@dataclass(frozen=True)
class TextClassifier:
    """Weights per bucket, and the logistic curve from margin to probability."""

    features: Features
    weights: np.ndarray | None
    scale: np.ndarray | None
    bias: float
    slope: float
    offset: float

    def probability(self, text: str | None) -> float:
        margin = _margin(self.features(text), self.weights, self.scale, self.bias)
        return float(_logistic(self.slope * margin + self.offset))


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _margin(found: np.ndarray, weights: np.ndarray, scale: np.ndarray, bias: float) -> float:
    values = scale[found]
    length = np.sqrt(values @ values) or 1.0
    return float(weights[found] @ values / length + bias)


def log_count_ratios(counts: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Log of the ratio of the shares of positive and negative documents holding each n-gram."""
    share = (counts + SMOOTHING) / (np.asarray(totals, dtype=float) + 2 * SMOOTHING)
    return np.log(share[:, 1] / share[:, 0])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, seed: int = 0):
    """Weights and bias of the L2-regularised hinge loss, by dual coordinate descent.

    Rows are scaled to unit length. Errors in the rarer class cost more, so that both
    classes weigh the same.
    """
    sign = np.where(labels == 1, 1.0, -1.0)
    limit = np.where(labels == 1, *(COST * len(labels) / (2.0 * max(1, (labels == c).sum())) for c in (1, 0)))
    values = [scale[r] for r in rows]
    values = [v / (np.sqrt(v @ v) or 1.0) for v in values]
    weights, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            found, x = rows[i], values[i]
            slope = sign[i] * (weights[found] @ x + bias) - 1.0
            norm = x @ x + 1.0  # the bias is a feature that is always 1
            new = min(max(alpha[i] - slope / norm, 0.0), limit[i])
            step = (new - alpha[i]) * sign[i]
            if step:
                weights[found] += step * x
                bias += step
                largest = max(largest, abs(step))
                alpha[i] = new
        if largest < 1e-3:
            break
    return weights, bias


def fit_logistic(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels (Newton's method)."""
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    # targets a little inside 0 and 1 keep the curve finite if the classes are separable
    n1, n0 = (labels == 1).sum(), (labels == 0).sum()
    y = np.where(labels == 1, (n1 + 1.0) / (n1 + 2.0), 1.0 / (n0 + 2.0))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(x @ beta)
        gradient = x.T @ (p - y) + 1e-3 * beta
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of one slice of the buckets as one dense array."""
    counts = np.zeros((SLICE, 2))
    counts[rows["feature"] % SLICE] = rows[["n0", "n1"]]
    return pd.DataFrame({"slice": [rows["feature"].iloc[0] // SLICE], "counts": [counts.tobytes()]})


def _squeezed(features: np.ndarray) -> bytes:
    """Feature numbers, which rise, in about a byte each."""
    return zlib.compress(np.diff(features, prepend=0).astype("<i4").tobytes(), 1)


def _restored(squeezed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(squeezed), dtype="<i4"), dtype=np.int32)


def train(labelled: DataFrame, features: Features, order: Column) -> TextClassifier | float:
    """Fit a classifier on ``labelled`` (``text``, ``label`` 0 or 1).

    ``order`` decides which documents are in the sample of the linear fit: a hash that
    spreads over 64 bits. If all documents have the same label there is nothing to tell apart:
    then the result is this label, or 0 without any document.
    """
    data = labelled.select("text", "label", order.alias("order")).where(F.col("label").isin(0, 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((1 << BITS, 2), dtype=np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[features(text), int(label)] += 1
        found = np.flatnonzero(counts.sum(1))
        yield pd.DataFrame({"feature": found, "n0": counts[found, 0], "n1": counts[found, 1]})

    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))
    per_class = {r.label: r for r in data.groupBy("label").agg(F.count(F.lit(1)).alias("n"), size.alias("bytes")).collect()}
    totals = tuple(per_class[c].n if c in per_class else 0 for c in (0, 1))
    if not all(totals):
        return float(totals[1] > 0)
    packed = (
        data.mapInPandas(count, "feature long, n0 long, n1 long").groupBy("feature")
        .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        .groupBy(F.floor(F.col("feature") / SLICE).alias("slice"))
        .applyInPandas(_pack, "slice long, counts binary")
    )
    counts = np.zeros((1 << BITS, 2))
    for row in packed.toLocalIterator():  # 2^BITS pairs of counts, in slices
        counts[row.slice * SLICE :][:SLICE] = np.frombuffer(row.counts).reshape(-1, 2)
    scale = log_count_ratios(counts, totals)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_squeezed(features(t)) for t in batch["text"]]
            yield pd.DataFrame({"order": batch["order"], "label": batch["label"], "found": found})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(list(batches)).sort_values(["order", "label"])
        rows = [_restored(f) for f in sample.pop("found")]
        labels = sample["label"].to_numpy()
        held = np.zeros(len(rows), dtype=bool)
        for c in (0, 1):  # some of each class, if it has two documents
            mine = np.flatnonzero(labels == c)
            held[mine[: int(len(mine) * CALIBRATION_SHARE)]] = True
        weights, bias = fit_hinge([r for r, h in zip(rows, held) if not h], labels[~held], scale)
        part = held if len(set(labels[held])) == 2 else ~held
        margin = np.array([_margin(r, weights, scale, bias) for r, p in zip(rows, part) if p])
        slope, offset = fit_logistic(margin, labels[part])
        yield pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias], "slope": [slope], "offset": [offset]})

    # Each class gives up to half of the sample.
    share = [
        min(1.0, FIT_DOCUMENTS / 2 / per_class[c].n, FIT_BYTES / 2 / max(1, per_class[c].bytes)) for c in (0, 1)
    ]
    drawn = F.pmod("order", F.lit(1 << 30)) < F.when(F.col("label") == 1, share[1]).otherwise(share[0]) * (1 << 30)
    found = data.where(drawn).mapInPandas(extract, "order long, label int, found binary")
    model = found.repartition(1).mapInPandas(
        fit, "weights binary, bias double, slope double, offset double"
    ).first()
    # the sample holds the classes in other shares than the labelled documents do
    offset = model.offset - float(np.log(share[1] / share[0]))
    return TextClassifier(features, np.frombuffer(model.weights), scale, model.bias, model.slope, offset)


def score(
    docs: DataFrame, model: TextClassifier | float, text: str = "text", score: str = "score"
) -> DataFrame:
    """All columns of ``docs`` and the probability of label 1; ``model`` may be a fixed one.

    Null and empty texts hold no n-grams and get the probability of the bias alone.
    A column named ``score`` is replaced.
    """
    if isinstance(model, float):
        return docs.withColumn(score, F.lit(model))
    # two arrays of fixed size: 2^BITS weights and scales
    arrays = docs.sparkSession.sparkContext.broadcast((model.weights, model.scale))
    rest = replace(model, weights=None, scale=None)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        weights, scale = arrays.value
        whole = replace(rest, weights=weights, scale=scale)
        return pd.Series([whole.probability(t) for t in texts], dtype=float)

    return docs.withColumn(score, probability(F.col(text)))
