"""Rides that could be shared, against an exact search for the largest matching."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from functools import lru_cache

from taxilens.operators import common
from taxilens.operators.common import distinct_records
from taxilens.operators.fleet import shared_ride_potential
from taxilens.sources import trips_from_folder
from tests.fixtures import write_folder

LIMIT = dt.timedelta(minutes=5)


def largest_matching(times: list[dt.datetime]) -> int:
    """Tries every partner for the first trip that is left."""

    @lru_cache(maxsize=None)
    def best(left: tuple[int, ...]) -> int:
        if len(left) < 2:
            return 0
        first, rest = left[0], left[1:]
        paired = [
            1 + best(rest[:i] + rest[i + 1 :]) for i, j in enumerate(rest) if abs(times[j] - times[first]) <= LIMIT
        ]
        return max([best(rest), *paired])

    return best(tuple(range(len(times))))


def test_equals_the_largest_matching(spark, scratch):
    draw, rows, start = random.Random(4), [], dt.datetime(2024, 2, 3, 22, 40)
    for route in range(24):
        zones = (route % 5 + 1, route // 5 + 10)
        for _ in range(draw.randrange(9)):
            pickup = start + dt.timedelta(seconds=draw.choice([60, 150, 300]) * draw.randrange(25))
            rows.append((0, 1, str(pickup), str(pickup), 1, 1.0, *zones, 1, float(len(rows)), 0.0, 1.0))
    unknown = [(0, 1, str(start), str(start), 1, 1.0, pu, do, 1, fare, 0.0, 1.0) for pu, do in [(264, 1), (1, 265), (None, 1), (1, None)] for fare in (1.0, 2.0)]
    trips = trips_from_folder(spark, write_folder(f"{scratch}/in", rows + rows[:9] + unknown, rows[:4]))

    routes = defaultdict(list)
    for service, part in (("yellow", rows), ("green", rows[:4])):
        for row in part:
            routes[service, row[6], row[7]].append(dt.datetime.fromisoformat(row[2]))
    expected = defaultdict(lambda: [0, 0])
    for (service, pickup, _), times in routes.items():
        expected[service, pickup][0] += len(times)
        expected[service, pickup][1] += largest_matching(times)
    got = {(r.service, r.zone_id): [r.trips, r.shared_pairs] for r in shared_ride_potential(trips).collect()}
    assert got == dict(expected)
    assert sum(pairs for _, pairs in got.values()) > 10


def test_more_trips_get_more_tasks(spark, scratch, monkeypatch):
    start = dt.datetime(2024, 2, 3, 22, 40)
    rows = [(0, 1, str(start + dt.timedelta(minutes=4 * i)), str(start), 1, 1.0, 1, 2, 1, 5.0, 0.0, 1.0) for i in range(60)]
    trips = trips_from_folder(spark, write_folder(f"{scratch}/in", rows + rows[:20], []))
    monkeypatch.setattr(common, "ROWS_PER_TASK", 4)
    distinct = distinct_records(trips, "pickup_ts")
    assert distinct.rdd.getNumPartitions() == 21 and distinct.count() == 60
    shared = shared_ride_potential(trips)
    assert "REPARTITION_BY_NUM" in (plan := shared._jdf.queryExecution().executedPlan().toString()) and ", 21)" in plan
    assert [(r.trips, r.shared_pairs) for r in shared.collect()] == [(60, 30)]
