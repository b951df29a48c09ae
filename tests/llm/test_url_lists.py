"""Captures are judged by the list entries that were valid when they were fetched."""

import datetime as dt

from taxilens.llm.url_lists import judge_captures, validity_intervals


def day(n):
    return dt.datetime(2024, 1, n)


# All lists and addresses are made up for the test.
ENTRIES = [
    ("spam", "bad.example", day(5), "block"), ("spam", "bad.example", day(10), None), ("spam", "bad.example", day(20), "block"),
    ("spam", "good.bad.example", day(6), "allow"), ("adult", "BAD.example", day(8), "block"), ("adult", "bad.example", day(8), "allow"),
    ("spam", None, day(1), "block"), (None, "x.example", day(1), "block"), ("spam", "x.example", None, "block"), ("spam", "bad.example", day(5), "block"),
]
CAPTURES = [
    (1, "http://bad.example/a", day(4)), (2, "https://WWW.Bad.example:8080/a?x=http://q", day(5)), (3, "http://u@good.bad.example#f", day(7)),
    (4, "http://bad.example", day(9)), (5, "http://bad.example", day(12)), (6, "http://bad.example.", day(25)), (7, "http://notbad.example", day(25)),
    (8, None, day(9)), (9, "http://bad.example", None), (10, "no url", day(9)), (1, "http://bad.example/a", day(4)),
]


def test_entries_hold_until_the_next_one(spark):
    entries = spark.createDataFrame(ENTRIES, "list string, domain string, listed_at timestamp, verdict string")
    got = {(r.list, r.domain, r.verdict, r.valid_from, r.valid_to) for r in validity_intervals(entries).collect()}
    assert got == {
        ("spam", "bad.example", "block", day(5), day(10)), ("spam", "bad.example", "block", day(20), None),
        ("spam", "good.bad.example", "allow", day(6), None), ("adult", "bad.example", "block", day(8), None),
    }


def test_captures_as_of_their_fetch_time(spark):
    entries = spark.createDataFrame(ENTRIES, "list string, domain string, listed_at timestamp, verdict string")
    captures = spark.createDataFrame(CAPTURES, "host long, url string, fetched_at timestamp").withColumnRenamed("host", "id")
    rows = judge_captures(captures, entries).collect()
    assert len(rows) == len(CAPTURES)
    got = {r.id: (r.blocked_by, r.n_active) for r in rows}
    assert got == {
        1: ([], 0), 2: (["spam"], 1), 3: ([], 2), 4: (["adult", "spam"], 2), 5: (["adult"], 1), 6: (["adult", "spam"], 2),
        7: ([], 0), 8: ([], 0), 9: ([], 0), 10: ([], 0),
    }
    assert judge_captures(captures, entries.limit(0)).where("blocked").count() == 0
    assert judge_captures(captures.limit(0), entries).count() == 0
