"""Scores equal a plain model that keeps all contexts in one dictionary."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from taxilens.llm.byte_model import END, ORDER, language_scores
from tests.llm.rows import ODD, documents, prose


class PlainModel:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            padded = bytes(ORDER) + text
            for i, symbol in enumerate([*text, END]):
                for k in range(ORDER + 1):
                    self.after[padded[i + ORDER - k : i + ORDER]][symbol] += 1

    def log10(self, context, symbol):
        p, excluded = 1.0, set()
        for k in range(ORDER, -1, -1):
            found = self.after.get(context[len(context) - k :], {})
            left = {s: n for s, n in found.items() if s not in excluded}
            if symbol in left:
                return math.log10(p * (left[symbol] - 0.5) / sum(left.values()))
            if left:
                p *= len(left) / 2 / sum(left.values())
            excluded |= set(found)
        return math.log10(p / (257 - len(self.after.get(b"", {}))))

    def score(self, text):
        padded = bytes(ORDER) + text
        return sum(self.log10(padded[i : i + ORDER], s) for i, s in enumerate([*text, END]))


def test_equals_a_plain_model(spark):
    rows = [(i, prose(i, 30)) for i in range(20, 60)] + [r for r in ODD if r[0] != 8]
    learn = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True))
    got = language_scores(documents(spark, rows), learn).collect()
    data = {r[0]: (r[1] or "").encode().lower() for r in rows}
    training = [(r[1] or "").encode().lower() for r in rows if r[0] is None or r[0] % 4]
    model, counts = PlainModel(training), Counter(w for t in training for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        tokens = [*data[r.doc_id].split(), None]
        assert r.score == pytest.approx(model.score(data[r.doc_id]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))
        assert r.held_out == (r.doc_id is not None and r.doc_id % 4 == 0)
    assert sum(10 ** model.log10(b"\0kalo", s) for s in range(257)) == pytest.approx(1)


def test_long_text_and_no_training(spark):
    docs = documents(spark, [(1, prose(1, 400_000)), (2, "a")])
    rows = {r.doc_id: r for r in language_scores(docs, F.col("doc_id") == 2).collect()}
    assert rows[1].n_tokens == 400_001 and rows[1].n_known == 1
    untrained = language_scores(docs.where("doc_id = 2"), F.lit(False)).first()
    assert untrained.score == pytest.approx(-2 * math.log10(257)) and untrained.train_tokens == 0
    assert language_scores(docs.limit(0), F.lit(True)).count() == 0
