"""The report job writes 29 datasets, each service under its own name, idempotently."""

from __future__ import annotations

import os

from taxilens.operators import metrics
from taxilens.operators.trips import unusual_passenger_trips
from taxilens.plans import batch, report
from tests.compare import assert_same_rows
from tests.fixtures import GOLDEN_TRIPS, write_folder
from tests.test_plans import formatted


def test_full_report_manifest_and_rerun(spark, small_dir, tmp_path):
    root = str(tmp_path / "reports")
    first = {r.dataset: (r.service, r.row_count) for r in report.full_report(spark, small_dir, root).collect()}
    assert len(first) == 29
    assert first["ticket_avgs"] == (None, 1)
    assert sorted(os.listdir(root)) == sorted(first)
    for service in ("yellow", "green"):
        assert first[f"unusual_trips_{service}"] == (
            service,
            batch.unusual_passenger_trips(spark, small_dir).where(f"service = '{service}'").count(),
        )
        assert first[f"rides_with_zone_names_{service}"][1] == (
            batch.trips_with_zone_names(spark, small_dir).where(f"service = '{service}'").count()
        )
        assert first[f"top_10_loc_{service}"][1] == 10
        # Outliers land under their own service: every written row exceeds that service's threshold.
        threshold = batch.passenger_stats(spark, small_dir).where(f"service = '{service}'").first().threshold
        written = spark.read.parquet(os.path.join(root, f"unusual_trips_{service}"))
        assert written.where(f"passenger_count <= {threshold}").count() == 0
    again = {r.dataset: (r.service, r.row_count) for r in report.full_report(spark, small_dir, root).collect()}
    assert again == first


def test_shared_breakdowns_equal_standalone_reports(spark, odd_dir, tmp_path):
    from taxilens.sources import trips_from_folder, weather_from_folder, zones_from_folder

    inputs = report.Inputs(
        trips_from_folder(spark, odd_dir), zones_from_folder(spark, odd_dir), weather_from_folder(spark, odd_dir)
    )
    shared = {name: df for name, _, df in report.planned_datasets(inputs, shared=True)}
    alone = {name: df for name, _, df in report.planned_datasets(inputs, shared=False)}
    assert list(shared) == list(alone)
    for name in shared:
        a, b = shared[name], alone[name]
        assert a.columns == b.columns, name
        assert [f.dataType for f in a.schema] == [f.dataType for f in b.schema], name
        assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], name)


def test_one_scan_gives_thresholds_and_summary(spark, scratch):
    # made up for the test: one trip stands out among the yellow ones, and there is no green one
    usual = [(i, 1, "2024-02-05 10:00:00", "2024-02-05 11:00:00", 1, 1.0, 1, 2, 1, 5.0, 0.0, 5.0) for i in range(20)]
    trips = batch.read_trips(spark, write_folder(f"{scratch}/in", GOLDEN_TRIPS + usual, []))
    totals = metrics.service_totals(trips).localCheckpoint()
    unread = trips.where("raise_error('the trips were read again') IS NULL")
    for report_of in (metrics.passenger_stats, metrics.service_summary):
        alone, shared = report_of(trips), report_of(unread, totals=totals)
        assert shared.schema == alone.schema
        assert_same_rows([tuple(r) for r in shared.collect()], [tuple(r) for r in alone.collect()], report_of.__name__)
    assert [r.passenger_count for r in unusual_passenger_trips(trips, totals=totals).collect()] == [9]
    text = formatted(unusual_passenger_trips(trips, ordered=False, totals=totals))
    assert text.count("Scan parquet") == formatted(trips).count("Scan parquet")


def test_full_report_takes_the_totals_once(spark, small_dir, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(metrics, "per_service", lambda *a, of=metrics.per_service: calls.append(a) or of(*a))
    report.full_report(spark, small_dir, str(tmp_path / "reports"))
    assert len(calls) == 1
