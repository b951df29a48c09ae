"""Clean trips and their quarantine: reasons by hand, and tables that change together."""

from __future__ import annotations

import pytest

from taxilens.operators import common
from taxilens.operators.clean import clean_trips, count_records, rejected_trips
from taxilens.plans import batch
from taxilens.sources.published import publish, read_published
from tests.fixtures import GOLDEN_TRIPS, write_folder
from tests.test_plans import formatted

# Made up for the test: the golden trips, a repeated one, and one of each other fault.
MORE = [
    GOLDEN_TRIPS[1],
    (8, 1, "2024-02-05 10:00:00", "2024-02-05 09:00:00", 1, -1.0, 1, 2, 1, 5.0, 0.0, 5.0),
    (9, 1, "2024-02-05 10:00:00", "2024-02-05 11:00:00", 1, float("nan"), 1, 2, 1, 5.0, 0.0, 5.0),
    (9, 1, "2024-02-05 10:00:00", "2024-02-05 11:00:00", 1, float("nan"), 1, 2, 1, 5.0, 0.0, 5.0),
    (10, 1, "2024-02-05 10:00:00", "2024-02-05 11:00:00", None, 1000.0, 1, 2, 1, -5.0, 0.0, -5.0),
    (11, 1, "2024-02-05 10:00:00", "2024-02-05 11:00:00", 1, 1000.5, 264, None, 1, 5.0, 0.0, 5.0),
]


@pytest.fixture()
def folder(scratch):
    return write_folder(f"{scratch}/in", GOLDEN_TRIPS + MORE, GOLDEN_TRIPS[1:2])


def test_reasons_and_copies(spark, folder, scratch):
    clean = batch.clean_trip_table(spark, folder, f"{scratch}/out")
    found = {(r.service, r.fare_amount, r.trip_distance): r.copies for r in clean.collect()}
    assert found == {
        ("yellow", 6.0, 1.0): 2, ("green", 6.0, 1.0): 1, ("yellow", 40.0, 17.0): 1, ("yellow", 50.0, 20.0): 1,
        ("yellow", 8.0, 1.5): 1, ("yellow", -5.0, 1000.0): 1,
    }
    rejected = read_published(spark, f"{scratch}/out", "rejected_trips").collect()
    assert sorted((r.copies, r.reasons) for r in rejected) == [
        (1, ["distance missing"]),
        (1, ["distance over 1,000 miles"]),
        (1, ["dropoff not after pickup"]),
        (1, ["dropoff not after pickup", "distance negative"]),
        (1, ["pickup outside the month"]),
        (2, ["distance missing"]),
    ]


def test_a_stopped_run_is_never_seen(spark, folder, scratch):
    out = f"{scratch}/out"
    with pytest.raises(FileNotFoundError):
        read_published(spark, out, "clean_trips")
    before = sorted(map(str, batch.clean_trip_table(spark, folder, out).collect()))
    broken = spark.range(3).selectExpr("raise_error('stopped') AS x")
    with pytest.raises(Exception, match="stopped"):
        publish({"rejected_trips": spark.range(5), "clean_trips": broken}, out)

    def state():
        return [sorted(map(str, read_published(spark, out, t).collect())) for t in ("clean_trips", "rejected_trips")]

    after_stop = state()
    assert after_stop[0] == before and len(after_stop[1]) == 6
    batch.clean_trip_table(spark, folder, out)
    assert state() == after_stop


def test_more_trips_get_more_tasks(spark, scratch, monkeypatch):
    # made up for the test: a distance of 0 that one of two copies has as -0
    rows = [(i, 1, "2024-02-05 10:00:00", "2024-02-05 11:00:00", 1, zero, 1, 2, 1, float(i), 0.0, 5.0) for i in range(40) for zero in (0.0, -0.0)]
    trips = batch.read_trips(spark, write_folder(f"{scratch}/in", rows, []))
    monkeypatch.setattr(common, "ROWS_PER_TASK", 4)
    clean = clean_trips(trips)
    assert clean.rdd.getNumPartitions() == 21
    assert [r.copies for r in clean.collect()] == [2] * 40


def test_one_pass_counts_the_records_of_both_tables(spark, folder, scratch, monkeypatch):
    trips = batch.read_trips(spark, folder)
    assert count_records(trips) == (7, 7)
    assert count_records(trips.limit(0)) == (0, 0)
    expected = [sorted(map(str, table(trips).collect())) for table in (clean_trips, rejected_trips)]

    def counted_again(rows):
        raise AssertionError("the trips were read once more to count them")

    monkeypatch.setattr(type(trips), "count", counted_again)
    out = f"{scratch}/out"
    batch.clean_trip_table(spark, folder, out)
    assert [sorted(map(str, read_published(spark, out, t).collect())) for t in ("clean_trips", "rejected_trips")] == expected


def test_files_of_other_months_are_skipped(spark, folder):
    text = formatted(clean_trips(batch.read_trips(spark, folder), records=7))
    for prefix in ("tpep", "lpep"):
        assert f"GreaterThanOrEqual({prefix}_pickup_datetime,2024-02-01T00:00" in text
        assert f"LessThan({prefix}_pickup_datetime,2024-03-01T00:00" in text
