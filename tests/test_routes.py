"""Travel times over other zones, against a plain search over all zones."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from statistics import median

from taxilens.operators.routes import zone_travel_times
from taxilens.sources import trips_from_folder
from tests.fixtures import write_folder


def test_equals_a_search_over_all_zones(spark, scratch):
    draw, start = random.Random(8), dt.datetime(2024, 2, 3, 22, 40)
    rows, seen = [], defaultdict(list)
    for pu, do in [*itertools.product(range(1, 15), range(1, 15)), (264, 1), (1, 265), (None, 2), (3, None)]:
        near = pu and do and abs(pu - do) < 3
        for _ in range(draw.choice([4, 5, 6, 9]) if near else draw.choice([0, 0, 3, 5])):
            seconds = draw.choice([-5, 0, 10_800, 10_801]) if draw.random() < 0.1 else draw.randrange(1, 8) * 60 + draw.randrange(2)
            rows.append((0, 1, str(start), str(start + dt.timedelta(seconds=seconds)), 1, 1.0, pu, do, 1, 1.0, 0.0, 1.0))
            if pu != do and pu and do and max(pu, do) < 264 and 0 < seconds <= 10_800:
                seen[pu, do].append(seconds)
    direct = {pair: float(median(times)) for pair, times in seen.items() if len(times) >= 5}
    best = {pair: (seconds, 1) for pair, seconds in direct.items()}
    for via, a, b in itertools.product(range(1, 15), repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            over = tuple(map(sum, zip(best[a, via], best[via, b])))
            best[a, b] = min(best.get((a, b), over), over)

    half = len(rows) // 2  # both services count together
    got = zone_travel_times(trips_from_folder(spark, write_folder(f"{scratch}/in", rows[:half], rows[half:]))).collect()
    assert {(r.from_zone, r.to_zone): (r.seconds, r.legs) for r in got} == best
    assert len(got) == len(best) and all(r.direct_seconds == direct.get((r.from_zone, r.to_zone)) for r in got)
    assert max(r.legs for r in got) > 2


def test_without_trips(spark, scratch):
    assert zone_travel_times(trips_from_folder(spark, write_folder(f"{scratch}/in", [], []))).collect() == []
