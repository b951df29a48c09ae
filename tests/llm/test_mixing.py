"""Mixtures meet their targets, keep probabilities on average, and repeat exactly."""

import random

import pytest

from taxilens.llm.mixing import GROUP, fly, mix_sources, source_targets, take_mixture
from tests.llm.rows import ODD, documents


def plain_targets(sizes, weights, share, max_repeats):
    """Fill up the sources that are full, one after the other."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, free = {}, names
    while free:
        unit = (share * sum(sizes.values()) - sum(targets.values())) / sum(weight[s] for s in free)
        full = min(free, key=lambda s: sizes[s] / weight[s])
        if unit * weight[full] <= max_repeats * sizes[full]:
            return targets | {s: unit * weight[s] for s in free}
        targets[full] = max_repeats * sizes[full]
        free = [s for s in free if s != full]
    return targets


def test_targets_share_by_weight_up_to_a_limit(spark):
    def targets(sizes, *settings):
        totals = spark.createDataFrame(list(sizes.items()), "source string, words long")
        return {r.source: r.target for r in source_targets(totals, *settings).collect()}

    got = targets({"b": 100, None: 1000, "a": 10}, (5, 2, 1), 1.5, 2.0)
    assert got["a"] == 20 and got["b"] == 200  # both at twice their size
    assert got[None] == pytest.approx(1.5 * 1110 - 220)
    assert targets({"a": 0, "b": 0}) == {"a": 0.0, "b": 0.0}
    assert targets({}) == {}
    assert targets({"a": 3, "b": 5}, (1,), 4.0, 2.0) == {"a": 6.0, "b": 10.0}  # less than the share asks for

    rng = random.Random(2)
    many = {f"s{i}é" if i % 7 else f"S{i}": int(rng.paretovariate(0.7)) for i in range(3000)} | {None: 17, "": 4}
    assert targets(many) == pytest.approx(plain_targets(many, (5, 2, 1), 1.5, 2.0))


def test_flight_keeps_totals_and_averages():
    size = [random.Random(1).randint(1, 500) for _ in range(40)]
    total = [0.0] * 40
    for seed in range(2000):
        chance = [0.3] * 40
        fly(chance, size, random.Random(seed), leave=2)
        assert sum(0 < c < 1 for c in chance) <= 2
        assert sum(chance) == pytest.approx(12) and sum(c * s for c, s in zip(chance, size)) == pytest.approx(0.3 * sum(size))
        total = [t + c for t, c in zip(total, chance)]
    assert all(abs(t / 2000 - 0.3) < 0.06 for t in total)


def test_flight_with_equal_sizes():
    chance = [0.5] * 9
    fly(chance, [7] * 9, random.Random(3), leave=2)
    assert sum(chance) == pytest.approx(4.5)


def test_mixture_meets_targets_over_several_groups(spark):
    rng = random.Random(5)
    n = 2 * GROUP + 500
    rows = [(i, "w " * rng.randint(1, 30), "hot" if i % 3 else f"s{i % 5}") for i in range(n)] + [(n, "w " * 900, "s0")]
    docs = documents(spark, rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    taken, target, size = {}, {}, {}
    for r in got:
        assert r.taken == r.repeats * r.size and 0 <= r.repeats <= 2
        taken[r.source] = taken.get(r.source, 0) + r.taken
        size[r.source], target[r.source] = r.source_size, r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 5 for s in taken)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)


def test_odd_rows(spark):
    docs = documents(spark, ODD).withColumnRenamed("lang", "repeats")
    rows = mix_sources(docs).collect()
    assert len(rows) == len(ODD)
    assert len({r.repeats for r in rows if r.doc_id == 5}) == 1  # repeated rows share a decision
    taken = take_mixture(docs)
    assert taken.columns == [*[c for c in docs.columns if c != "repeats"], "repeats"] or set(taken.columns) == set(docs.columns)
    assert taken.count() == sum(r.repeats > 0 for r in rows)
    assert take_mixture(docs.limit(0)).count() == 0
