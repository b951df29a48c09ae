"""The command line lists reports and runs one against a table folder."""

from __future__ import annotations

import os

from taxilens.__main__ import jobs, main


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "hourly_averages" in names and "stream_rides_by_hour" in names
    assert set(names) == set(jobs())


def test_run_writes_a_report(spark, small_dir, tmp_path):
    out = str(tmp_path / "peak")
    assert main(["run", "peak_hours", "--tables", small_dir, "--out", out]) == 0
    assert os.path.isdir(out)
    assert spark.read.parquet(out).count() == 48


def test_unknown_report_is_rejected(spark, small_dir, capsys):
    assert main(["run", "no_such_report", "--tables", small_dir]) == 2
