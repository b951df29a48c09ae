"""Linked vectors are those of a comparison of all pairs, at least nine in ten."""

import numpy as np
import pytest

from taxilens.llm.vector_links import TILE, codes_needed, passed_filters, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate(vectors)], SCHEMA)


def test_recall_and_precision_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((900, 48))
    near = base[rng.integers(0, 300, 600)] + 0.2 * rng.standard_normal((600, 48))
    vectors = np.concatenate([base, near, base[:50]]).astype(np.float32)
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    got = {r.vec_id: r for r in vector_links(table(spark, vectors)).collect()}
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links.sum(axis=1)).all()
    assert found.sum() >= 0.9 * links.sum() > 0
    assert all(got[i].component_id <= i and got[i].kept == (got[i].component_id == i) for i in got)
    assert all(got[1500 + i].component_id == got[i].component_id for i in range(50))


@pytest.mark.parametrize("words", [8, 45, 142, 448])  # as for up to 10 million vectors
@pytest.mark.parametrize("first_half", [1, 20])
def test_pairs_share_a_filter_at_every_size(words, first_half):
    rng = np.random.default_rng(3)
    scale = np.repeat([first_half, 1], 32)
    one, other = rng.standard_normal((2, 500, 64)) * scale
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.95 * one + (1 - 0.95**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    codes = codes_needed(64, words, 0.95)
    shared = [np.isin(a, b).any() for a, b in zip(passed_filters(one, words, codes), passed_filters(other, words, codes))]
    assert np.mean(shared) >= 0.985


def test_a_large_group_is_compared_in_tiles(spark):
    rng = np.random.default_rng(2)
    n = TILE + 200
    vectors = rng.standard_normal(32) + 0.01 * rng.standard_normal((n, 32))
    rows = vector_links(table(spark, vectors)).collect()
    assert {r.n_links for r in rows} == {n - 1} and {r.component_id for r in rows} == {0}


def test_vectors_that_link_with_nothing(spark):
    odd = [None, [], [0, 0], [1, None], [1, float("nan")], [1, float("inf")], [1, 2], [2, 4], [1, 2, 0], [1, 2]]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(table(spark, odd)).collect()}
    assert got == {i: (0, i) for i in (0, 1, 2, 3, 4, 5, 8)} | {i: (2, 6) for i in (6, 7, 9)}
    assert vector_links(table(spark, odd).limit(0)).count() == 0
