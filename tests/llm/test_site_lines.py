"""Boilerplate lines are found by their share of a site's pages, and pages stay whole otherwise."""

from collections import Counter

from taxilens.llm.site_lines import drop_boilerplate_lines
from tests.llm.rows import ODD, documents, prose


def test_matches_a_count_by_hand(spark):
    menu, footer = "Home | News | About", "All rights reserved"
    rows = [(i, f"{menu}\n{prose(i)}\n{prose(1000 + i)}" + f"\n{footer}" * (i % 10 == 0), "big" if i < 60 else "other") for i in range(100)]
    got = {r.doc_id: r for r in drop_boilerplate_lines(documents(spark, rows), max_ratio=0.2, min_pages=5).collect()}
    pages = Counter(r[2] for r in rows)
    holding = Counter((r[2], line) for r in rows for line in set(r[1].split("\n")))
    for i, text, site in rows:
        lines = text.split("\n")
        kept = [x for x in lines if not (holding[site, x] >= 5 and holding[site, x] > 0.2 * pages[site])]
        assert got[i].text == "\n".join(kept)
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))
    assert menu not in got[0].text and footer in got[0].text


def test_copies_of_a_page_stay_whole(spark):
    rows = [(i, f"{prose(1)}\n{prose(2)}") for i in range(30)]
    assert {r.text for r in drop_boilerplate_lines(documents(spark, rows)).collect()} == {rows[0][1]}


def test_short_pages_lose_a_long_menu(spark):
    menu = prose(1)
    rows = [(i, f"{menu}\n{prose(10 + i, 5)}") for i in range(30)] + [(30, menu)]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(documents(spark, rows)).collect()}
    assert got == {i: prose(10 + i, 5) for i in range(30)} | {30: menu}


def test_small_sites_lose_lines_on_all_pages(spark):
    rows = [(10 * n + i, f"{prose(n)}\n{prose(10 * n + i)}", f"site{n}") for n in (2, 3, 4) for i in range(n)]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(documents(spark, rows)).collect()}
    assert got == {i: text if site == "site2" else prose(i) for i, text, site in rows}


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, ODD).withColumnsRenamed({"lang": "_site", "n_chars": "n_dropped"})
    out = drop_boilerplate_lines(docs)
    assert out.columns == [*docs.columns, "n_lines"]
    rows = out.collect()
    assert sorted((r.text or "") for r in rows) == sorted((r[1] or "") for r in ODD)
    assert [r.n_lines for r in rows if r.doc_id == 1] == [0]
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0
