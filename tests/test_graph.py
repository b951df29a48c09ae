"""Weighted PageRank equals the exact solution of its linear system."""

from __future__ import annotations

import numpy as np
import pytest

from taxilens.operators.graph import zone_flow_rank
from taxilens.plans import batch
from taxilens.sources import trips_from_folder
from tests.fixtures import write_folder


def exact_pagerank(pairs, damping=0.85):
    """Dense brute force: solve r = (1-d)/N + d (P^T r + dangling mass / N)."""
    nodes = sorted({x for p in pairs for x in p if x is not None})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in pairs:
        if u is not None and v is not None:
            w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = damping * p.T + (1 - damping) / n
    vals, vecs = np.linalg.eig(g)
    r = np.real(vecs[:, np.argmax(np.real(vals))])
    return {z: r[idx[z]] / r.sum() for z in nodes}


def test_small_graph_with_dangling_node_self_loop_and_nulls(spark, tmp_path):
    # Made-up trips: zone 5 only receives trips (dangling), zone 3 has a self loop,
    # and some trips lack a pickup or dropoff id.
    pairs = [(1, 2), (1, 2), (2, 3), (3, 3), (3, 1), (2, 5), (4, 5), (1, 4), (None, 6), (7, None)]
    rows = [
        (i, 1, "2024-02-01 10:00:00", "2024-02-01 10:10:00", 1, 1.0, pu, do, 1, 5.0, 1.0, 6.0)
        for i, (pu, do) in enumerate(pairs)
    ]
    folder = write_folder(str(tmp_path), rows[:6], rows[6:])
    got = {r.zone_id: r.rank for r in zone_flow_rank(trips_from_folder(spark, folder)).collect()}
    want = exact_pagerank(pairs)
    assert set(got) == set(want) == {1, 2, 3, 4, 5, 6, 7}
    for z in want:
        assert got[z] == pytest.approx(want[z], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_matches_exact_solution_on_odd_tables(spark, odd_dir):
    trips = batch.read_trips(spark, odd_dir)
    pairs = [(r.PULocationID, r.DOLocationID) for r in trips.select("PULocationID", "DOLocationID").collect()]
    want = exact_pagerank(pairs)
    got = {r.zone_id: r.rank for r in batch.zone_flow_rank(spark, odd_dir).collect()}
    assert set(got) == set(want)
    assert max(abs(got[z] - want[z]) for z in want) < 1e-9
