"""Classifiers learn from labelled rows and hold on rows they haven't seen."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.llm.classifier import character_features, fit_hinge, log_count_ratios, score, train, word_features
from tests.llm.rows import ODD, documents, prose


@pytest.mark.parametrize("features", [word_features, character_features])
def test_held_out_accuracy(spark, features):
    rows = [(i, prose(i) + (" dreadful nonsense " if i % 3 == 0 else " ") + prose(i + 5000)) for i in range(400)]
    docs = documents(spark, rows)
    labelled = docs.where("doc_id < 200").withColumn("label", (F.col("doc_id") % 3 == 0).cast("int"))
    model = train(labelled, features, F.xxhash64("doc_id"))
    unseen = score(docs.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in unseen]) >= 0.95
    odd = score(documents(spark, ODD).withColumnRenamed("lang", "score"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert score(docs.limit(0), model).count() == 0


def test_one_class_or_no_labels_gives_no_model(spark):
    docs = documents(spark, ODD)
    for label in (F.lit(1), F.lit(None).cast("int")):
        model = train(docs.withColumn("label", label), word_features, F.xxhash64("doc_id"))
        assert {r.score for r in score(docs, model).collect()} == {model}


def test_ratios_and_margins():
    counts = np.array([[9.0, 1.0], [5.0, 5.0], [0.0, 8.0]])
    ratio = log_count_ratios(counts, (10, 10))
    assert ratio[0] < 0 < ratio[2] and ratio[1] == 0
    rows = [np.array([0, 1]), np.array([1, 2])] * 10
    labels = np.array([0, 1] * 10)
    weights, bias = fit_hinge(rows, labels, ratio)
    assert weights[[1, 2]] @ ratio[[1, 2]] + bias > 0 > weights[[0, 1]] @ ratio[[0, 1]] + bias
