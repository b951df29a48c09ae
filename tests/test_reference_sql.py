"""Every report with reference SQL matches it, on the small and the odd tables."""

from __future__ import annotations

import pytest

from taxilens.operators.sql import available, reference_sql
from taxilens.plans import batch, streams
from tests.compare import assert_same_rows, duckdb_rows

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which, tmp_path):
    folder = request.getfixturevalue(which)
    if name.startswith("stream_"):
        job = getattr(streams, name)
        kwargs = {"out_path": str(tmp_path / "out"), "checkpoint": str(tmp_path / "ckpt")}
    else:
        job = getattr(batch, name)
        kwargs = {"out_path": str(tmp_path / "out")} if name == "write_report" else {}
    df = job(spark, folder, **kwargs)
    cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, f"{name} on {which}")
