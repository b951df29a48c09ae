"""Nightly loads: one by one, together and repeated, they leave the same tables."""

from __future__ import annotations

import datetime as dt

from taxilens.operators.revisions import load_nights, read_revisions, read_ride_counts

SCHEMA = "receipt_id long, service string, record_id long, received_at timestamp_ntz, pickup_datetime timestamp_ntz"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 2, day, hour)


# Made up: record 1 comes three times and states another pickup later; 4 has no pickup time at first.
RECEIPTS = [
    (1, "yellow", 1, at(2, 5), at(1)), (2, "yellow", 1, at(2, 6), at(2)), (3, "yellow", 1, at(5), at(1)),
    (4, "yellow", 2, at(3, 1), at(1)), (5, "green", 1, at(3), at(1)), (6, "yellow", None, at(3), at(1)),
    (7, "yellow", 4, at(3), None), (8, "yellow", 4, at(5, 23), at(1)), (9, "yellow", 5, at(5), at(20)),
]


def state(spark, root):
    return sorted(map(tuple, read_revisions(spark, root).collect())), sorted(map(tuple, read_ride_counts(spark, root).collect()))


def test_nights_one_by_one_together_and_again(spark, scratch):
    receipts = spark.createDataFrame(RECEIPTS, SCHEMA)
    for day in (2, 3, 4, 5):
        load_nights(receipts, f"{scratch}/single", at(day).date())
    log, counts = state(spark, f"{scratch}/single")
    day = {n: dt.date(2024, 2, n) for n in range(1, 21)}
    assert log == [
        ("green", day[1], day[3], 1, 1), ("yellow", day[1], day[2], 1, 1), ("yellow", day[1], day[3], 1, 2),
        ("yellow", day[1], day[5], 1, 3), ("yellow", day[20], day[5], 1, 1),
    ]
    assert counts == [("green", day[1], 1), ("yellow", day[1], 3), ("yellow", day[20], 1)]
    load_nights(receipts, f"{scratch}/single", day[3])
    load_nights(receipts, f"{scratch}/single", day[5])
    assert state(spark, f"{scratch}/single") == (log, counts)
    load_nights(receipts, f"{scratch}/together", day[1], day[9])
    assert state(spark, f"{scratch}/together") == (log, counts)
