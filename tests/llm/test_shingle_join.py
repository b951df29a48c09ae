"""Groups of near-duplicates equal those of a comparison of all pairs."""

import random

import numpy as np

from taxilens.llm.components import components
from taxilens.llm.shingle_join import near_duplicates, required, t_occurrence
from tests.llm.rows import ODD, documents, prose


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = {d: shingle_set(t) for d, t in rows}
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {d: (len(sets[d]), root[d]) for d in sets}


def changed(text, rng, times):
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "changed" + str(rng.random())
    return " ".join(words)


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(i, prose(i, rng.choice([3, 8, 40, 120]))) for i in range(60)]
    for i in range(60, 160):  # copies of copies, with more and more changes
        rows.append((i, changed(rows[rng.randrange(i)][1], rng, rng.randint(0, 3))))
    passage = prose(999, 60)  # shared by documents that differ otherwise
    rows += [(i, passage + " " + prose(i, rng.choice([5, 15, 25, 60]))) for i in range(160, 200)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == expected(rows)


def test_documents_of_the_same_passages_are_not_linked(spark):
    """Documents put together from the same passages share much, but not enough to be linked."""
    rng = random.Random(6)
    passages = [prose(i, 50) for i in range(60)]
    rows = [(i, " ".join(rng.sample(passages, 8))) for i in range(200)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(20)]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == {i: i % 1000 for i, _ in rows}


def test_odd_rows(spark):
    rows = near_duplicates(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert all(r.component_id == r.doc_id for r in rows)
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id in (1, 2, 3, 4)} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_t_occurrence_finds_all_records_with_enough_in_common():
    rng = np.random.default_rng(4)
    for _ in range(50):
        query = rng.choice(200, 40, replace=False).astype(np.uint64)
        records = [rng.choice(np.concatenate([query, np.arange(200, 240, dtype=np.uint64)]), rng.integers(1, 50), replace=False) for _ in range(30)]
        needed = [required(len(query), len(r)) for r in records]
        same = [i for i, r in enumerate(records) if len(np.intersect1d(query, r)) >= needed[i]]
        assert t_occurrence(query, records, needed) == same


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
