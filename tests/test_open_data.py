"""Counts for open data: the levels by hand, and a single shuffle of all trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from taxilens.operators import common
from taxilens.operators.open_data import open_data_counts
from taxilens.plans import batch
from tests.fixtures import write_folder
from tests.test_plans import formatted

# Made up for the test: how many different trips start in a pickup zone, dropoff zone and hour.
STARTS = {
    (1, 2, "2024-02-05 10"): 3,  # enough for its hour
    (1, 2, "2024-02-05 11"): 2,  # enough for the date with the next one
    (1, 2, "2024-02-05 12"): 1,
    (1, 2, "2024-02-06 00"): 2,  # enough for the month with the next one
    (1, 2, "2024-02-29 23"): 1,
    (1, 3, "2024-02-07 09"): 2,  # enough for the pickup zone with the next one
    (1, None, "2024-02-08 09"): 1,
    (None, 3, "2024-02-07 09"): 3,
    (4, 3, "2024-02-29 23"): 2,  # withheld, as the next one is of another month
    (4, 3, "2024-03-01 00"): 1,
}


@pytest.fixture()
def trips(spark, scratch):
    rows = [
        (i, 1, f"{hour}:{i:02}:00", "2024-03-02 00:00:00", 1, 1.0, pickup, dropoff, 1, 5.0, 0.0, 5.0)
        for (pickup, dropoff, hour), n in STARTS.items()
        for i in range(n)
    ]
    # every record comes twice, and two of them once more from the other service
    return batch.read_trips(spark, write_folder(f"{scratch}/in", rows + rows, rows[:2]))


@pytest.mark.parametrize("rows_per_task", [4, 500_000])
def test_levels(trips, monkeypatch, rows_per_task):
    monkeypatch.setattr(common, "ROWS_PER_TASK", rows_per_task)
    found = Counter(tuple(r) for r in open_data_counts(trips, 3).collect())
    assert found == Counter([
        ("yellow", 1, 1, 2, dt.datetime(2024, 2, 5, 10), 3),
        ("yellow", 2, 1, 2, dt.datetime(2024, 2, 5), 3),
        ("yellow", 3, 1, 2, dt.datetime(2024, 2, 1), 3),
        ("yellow", 4, 1, None, dt.datetime(2024, 2, 1), 3),
        ("yellow", 1, 0, 3, dt.datetime(2024, 2, 7, 9), 3),
    ])


def test_only_sums_are_shuffled_after_the_trips(trips, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 4)
    lines = formatted(open_data_counts(trips, 3)).splitlines()
    plan = lines[: lines.index("")]
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange" in line]
    assert len(below) == 3
    assert ["HashAggregate" in line for line in below] == [True, True, False]
