"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.llm import hard_negatives as module
from taxilens.llm.hard_negatives import best_in_ranges, hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, anchor string"


def plain(rows, anchors, share=(50, 95)):
    """Every score of every pair, in plain Python."""
    whole = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole[vec_id] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    found = set()
    for a in anchors & set(whole):
        scored = sorted(
            (-sum(x * y for x, y in zip(whole[a][0], v)), i, l) for i, (v, l) in whole.items() if i != a
        )
        for s, p, _ in [x for x in scored if x[2] == whole[a][1]][:5]:
            fits = [(-n, i) for n, i, l in scored if l != whole[a][1] and share[0] * -s <= -100 * n <= share[1] * -s]
            found |= {(a, p, rank, i, -s, n) for rank, (n, i) in enumerate(fits[:3], 1)}
    return found


def made_up(n: int, dim: int = 12) -> list[tuple]:
    """Vectors around a few centres, with ties, repeats and unusable rows."""
    draw = random.Random(2)
    centres = [[draw.gauss(0, 0.3) for _ in range(dim)] for _ in range(4)]
    rows = [
        (i, [c + round(draw.gauss(0, 0.1), 1) for c in draw.choice(centres)], draw.randrange(3), "x") for i in range(n)
    ]
    odd = [
        (None, [0.1] * dim, 1, "x"), (1000, None, 1, "x"), (1005, [0.2] * dim, None, "x"), (1010, [math.nan] * dim, 1, "x"),
        (1015, [math.inf] * dim, 1, "x"), (1020, [None] * dim, 1, "x"), (1025, [0.3, 0.1], 1, "x"), (1030, [0.0] * dim, 9, "x"),
        (1035, [-0.2] * dim, 2, "x"), (1040, [], 1, "x"),
    ]
    return rows + odd + rows[:7] + rows[5:6]


@pytest.mark.parametrize("tile", [None, 40])
def test_equals_all_pairs(spark, monkeypatch, tile):
    if tile:  # many small tiles on both sides
        monkeypatch.setattr(module, "TILE", 12 * tile)
        monkeypatch.setattr(module, "TILE_ROWS", tile)
    rows = made_up(300)
    table = spark.createDataFrame(rows, ROWS).repartition(3)
    got = hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    expected = plain(rows, {r[0] for r in rows if r[0] is not None and r[0] % 5 == 0})
    assert len(found) == len(set(found)) > 100
    assert set(found) == expected


def test_no_rows_or_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(made_up(20), ROWS), F.col("vec_id") < 0).count() == 0


def test_ranges_resolve_exactly():
    draw = np.random.default_rng(1)
    columns, anchor, ids = draw.integers(-50, 50, (40, 500)), draw.integers(-50, 50, 40), draw.permutation(500)
    score = anchor @ columns
    ranges = [(0, 2000), (1500, 9000), (10**9, 10**9 + 1), (-300, -300), (5, 4)]
    ends = np.array([columns.min(axis=1), columns.max(axis=1)])
    for (low, high), found in zip(ranges, best_in_ranges(anchor, columns, ids, ranges, 4, ends)):
        inside = sorted((-s, i) for s, i in zip(score.tolist(), ids.tolist()) if low <= s <= high)[:4]
        assert found == [(i, -s) for s, i in inside]
