"""Exports with changing columns load as one table."""

from __future__ import annotations

import datetime as dt

import pytest

from taxilens.sources.history import UnknownColumnError, read_history


def test_columns_are_matched_by_name_and_type(spark, scratch):
    noon = dt.datetime(2024, 3, 10, 2, 30)  # a time that clocks in New York skip
    exports = {
        "a": ([(1.0, noon), (None, None)], "Riders double, at timestamp_ntz"),
        "b": ([(noon, 2, float("nan")), (noon, 2, None)], "at timestamp_ntz, riders long, fee double"),
        "c": ([(3.0, noon)], "Riders double, at timestamp_ntz"),
    }
    for name, (rows, schema) in exports.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
    paths = [f"{scratch}/{name}" for name in exports]
    schema = spark.read.parquet(paths[1]).schema
    for order in (paths, paths[::-1]):
        got = read_history(spark, order, schema)
        assert got.schema == schema
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(
            map(str, [(noon, 1, None), (None, None, None), (noon, 2, float("nan")), (noon, 2, None), (noon, 3, None)])
        )
    with pytest.raises(UnknownColumnError, match="fee"):
        read_history(spark, paths, spark.read.parquet(paths[0]).schema)
    assert read_history(spark, [], schema).count() == 0
