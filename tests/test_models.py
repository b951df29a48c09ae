"""Learned reports meet their bars on held-out days; clusters and scores are sane."""

from __future__ import annotations

import os

import pytest
from taxilens.plans import batch
from tests.conftest import data_root


@pytest.fixture(scope="module")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


def test_tip_model_beats_mean_baseline(spark, medium_dir):
    rows = batch.tip_model(spark, medium_dir).collect()
    assert {r.service for r in rows} == {"yellow", "green"}
    for r in rows:
        assert r.n_test > 0
        assert r.model_rmse <= 0.8 * r.baseline_rmse


def test_duration_model_beats_median_baseline(spark, medium_dir):
    for r in batch.duration_model(spark, medium_dir).collect():
        assert r.n_test > 0
        assert r.model_mae <= 0.8 * r.baseline_mae


def test_forecast_grid_and_actuals(spark, small_dir):
    fc = batch.zone_demand_forecast(spark, small_dir)
    trips = batch.read_trips(spark, small_dir)
    zones = trips.where("PULocationID IS NOT NULL AND pickup_ts < TIMESTAMP_NTZ'2024-02-23 00:00:00'") \
        .select("service", "PULocationID").distinct().count()
    assert fc.count() == zones * 168
    assert fc.where("predicted_rides < 0").count() == 0
    actual = trips.where(
        "PULocationID IS NOT NULL AND pickup_ts >= TIMESTAMP_NTZ'2024-02-23 00:00:00' "
        "AND pickup_ts < TIMESTAMP_NTZ'2024-03-01 00:00:00'"
    ).join(fc.select("service", fc.zone_id.alias("PULocationID")).distinct(), ["service", "PULocationID"]).count()
    assert fc.agg({"actual_rides": "sum"}).first()[0] == actual


def test_zone_clusters_assign_every_pickup_zone(spark, small_dir):
    clusters = batch.zone_clusters(spark, small_dir)
    zones = batch.read_trips(spark, small_dir).where("PULocationID IS NOT NULL").select("PULocationID").distinct()
    assert clusters.count() == zones.count()
    assert clusters.select("cluster").distinct().count() > 1
    assert clusters.where("peak_hour < 0 OR peak_hour > 23").count() == 0


def test_fare_outlier_scores_flag_an_absurd_fare(spark, tmp_path, small_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from taxilens.sources.tables import table_path
    from tests.fixtures import write_folder

    # Copy the small tables and make one made-up trip's fare absurdly high.
    folder = str(tmp_path)
    write_folder(folder, [], [])
    for t in ("yellow_trips", "green_trips", "taxi_zones", "weather_daily"):
        table = pq.read_table(table_path(small_dir, t))
        if t == "yellow_trips":
            fares = table.column("fare_amount").to_pylist()
            fares[0] = 5000.0
            table = table.set_column(
                table.schema.get_field_index("fare_amount"), "fare_amount", pa.array(fares, pa.float64())
            )
        pq.write_table(table, table_path(folder, t))
    scores = batch.fare_outlier_scores(spark, folder)
    assert scores.count() == batch.read_trips(spark, folder).count()
    top = scores.orderBy(scores.fare_score.desc_nulls_last()).first()
    assert top.fare_amount == 5000.0 and top.fare_score > 10


def test_fare_scores_find_the_usual_fares_once(spark, small_dir):
    plan = batch.fare_outlier_scores(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile_approx(abs(" in plan and "percentile_approx(fare_amount" not in plan
