"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from taxilens.sources.tables import GREEN_TRIPS, METER_RECEIPTS, TAXI_ZONES, WEATHER_DAILY, YELLOW_TRIPS, table_path

TABLES = (YELLOW_TRIPS, GREEN_TRIPS, TAXI_ZONES, WEATHER_DAILY, METER_RECEIPTS)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (t for t in TABLES if os.path.exists(table_path(folder, t))):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, repr(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
    e = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{context}: row widths differ"
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{context}: row {i} differs:\n  got      {ra}\n  expected {re_}")
