"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from taxilens.plans import batch
from tests.compare import duckdb_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_zone_pairs_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duckdb_rows(
        folder,
        """
        WITH t AS (
          SELECT 'yellow' AS service, CAST(tpep_pickup_datetime AS DATE) AS d, PULocationID AS pu, DOLocationID AS do_
          FROM yellow_trips
          UNION ALL
          SELECT 'green', CAST(lpep_pickup_datetime AS DATE), PULocationID, DOLocationID FROM green_trips)
        SELECT service, d, count(DISTINCT CASE WHEN pu IS NOT NULL AND do_ IS NOT NULL THEN (pu, do_) END)
        FROM t GROUP BY service, d
        """,
    )
    got = {(r.service, r.date): r.approx_pairs for r in batch.approx_zone_pairs_per_day(spark, folder).collect()}
    assert len(got) == len(exact)
    for service, d, n in exact:
        assert abs(got[(service, d)] - n) <= math.ceil(0.05 * n)


def _values_by_service(folder, column_sql):
    _, rows = duckdb_rows(
        folder,
        f"""
        SELECT 'yellow', {column_sql.format(p='tpep')} FROM yellow_trips
        UNION ALL SELECT 'green', {column_sql.format(p='lpep')} FROM green_trips
        """,
    )
    return rows


def _within_rank(values, q, v):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = 0.01 * n
    return any(x == v and abs((i + 1) - target) <= slack for i, x in enumerate(values))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fare_quantiles_within_one_percent_of_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = _values_by_service(folder, "fare_amount")
    for r in batch.approx_fare_quantiles(spark, folder).collect():
        values = [v for s, v in rows if s == r.service and v is not None]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(values, q, got), (r.service, q, got)


def test_duration_medians_within_one_percent_of_rank(spark, small_dir):
    rows = _values_by_service(
        small_dir,
        "hour({p}_dropoff_datetime), (epoch_us(date_trunc('second', {p}_dropoff_datetime))"
        " - epoch_us(date_trunc('second', {p}_pickup_datetime))) // 1000000",
    )
    for r in batch.approx_duration_quantiles_by_hour(spark, small_dir).collect():
        values = [row[2] for row in rows if row[0] == r.service and row[1] == r.hour]
        assert _within_rank(values, 0.5, r.median_duration)


def test_heavy_pickup_zones_bounds(spark, odd_dir):
    trips = batch.read_trips(spark, odd_dir)
    n = {r.service: r["count"] for r in trips.groupBy("service").count().collect()}
    counts = {
        (r.service, r.PULocationID): r["count"]
        for r in trips.where("PULocationID IS NOT NULL").groupBy("service", "PULocationID").count().collect()
    }
    got = {(r.service, r.zone_id): r.approx_rides for r in batch.approx_heavy_pickup_zones(spark, odd_dir).collect()}
    for key, c in counts.items():
        if c >= 0.02 * n[key[0]]:
            assert key in got
        if c < 0.015 * n[key[0]]:
            assert key not in got
    for key, a in got.items():
        assert abs(a - counts[key]) <= 0.005 * n[key[0]]
