"""Shared spans equal those of a comparison of all windows."""

import re

from taxilens.llm.decontaminate import contamination
from tests.llm.rows import ODD, documents, prose

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(text, items, span=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(span, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit)


def test_equals_brute_force(spark):
    items = [(i, prose(100 + i, 30)) for i in range(6)] + [(7, "Only Four Words here"), (8, None), (9, "..."), (10, prose(100, 30)), (11, "lone")]
    w = [t.split() if t else [] for _, t in items]
    rows = [
        *ODD,
        (20, prose(1) + " " + " ".join(w[0][3:13]) + " " + prose(2)),  # just long enough
        (21, prose(1) + " " + " ".join(w[1][3:12]) + " end " + prose(2)),  # one word short
        (22, items[2][1].upper() + "! " + items[3][1].replace(" ", " - ")),
        (23, "xx only, four; WORDS here yy only four words"),
        (24, " ".join(w[4][:12] + w[4][8:25])),
        (25, "w " * 50 + "lone"),
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    out = contamination(documents(spark, rows).withColumnRenamed("n_chars", "n_hit"), table)
    got = sorted((str(r.doc_id), r.text or "", r.n_words, r.n_hit, list(r.item_ids), r.contaminated) for r in out.collect())
    assert got == sorted((str(r[0]), r[1] or "", *expected(r[1], items)) for r in rows)
    assert sum(r[-1] for r in got) == 5


def test_empty_tables(spark):
    docs = documents(spark, ODD)
    items = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.contaminated for r in contamination(docs, items).collect())
    assert contamination(docs.limit(0), items).count() == 0


def test_long_text_with_many_matches(spark):
    """Each match keeps its own words only, so 50,000 words with 10,000 matches are no problem."""
    item = [f"w{i}" for i in range(20)]
    words = (item * 2500)[:50_000]
    items = spark.createDataFrame([("long", " ".join(item)), ("one", "w3")], "item_id string, text string")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "x " * 50_000 + "w3")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, items).collect()}
    assert got == {1: (50_000, 50_000, ["long", "one"]), 2: (50_001, 1, ["one"])}
