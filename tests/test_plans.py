"""Physical plans: pushdown, pruning, broadcast dimensions, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from taxilens.plans import batch


def formatted(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "hourly_averages",
        "trips_with_zone_names",
        "tips_by_zone",
        "rides_with_weather",
        "unusual_passenger_trips",
        "top_locations",
        "service_summary",
        "approx_fare_quantiles",
    ],
)
def test_no_python_evaluation(spark, small_dir, name):
    text = formatted(getattr(batch, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_month_filter_reaches_the_scan(spark, small_dir):
    text = formatted(batch.fares_by_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(tpep_dropoff_datetime), GreaterThanOrEqual(tpep_dropoff_datetime" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = formatted(batch.rides_by_hour(spark, small_dir))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in text
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz>" in text


def test_zone_names_join_broadcasts_and_never_shuffles_trips(spark, small_dir):
    df = batch.trips_with_zone_names(spark, small_dir)
    text = formatted(df)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    assert "hashpartitioning" not in text


def test_service_filter_prunes_other_scan(spark, small_dir):
    trips = batch.read_trips(spark, small_dir)
    text = formatted(trips.where("service = 'green'").groupBy().count())
    assert "yellow_trips" not in text


def test_small_reports_sort_without_range_sampling(spark, small_dir):
    for name in ("hourly_averages", "peak_hours", "tips_by_zone", "top_locations"):
        text = formatted(getattr(batch, name)(spark, small_dir))
        assert "rangepartitioning" not in text, name
        assert "SinglePartition" in text, name


def test_outliers_sort_by_range_over_materialized_rows(spark, small_dir):
    text = formatted(batch.unusual_passenger_trips(spark, small_dir))
    assert "rangepartitioning" in text
    assert "Scan parquet" not in text  # the sort reads the checkpointed outliers


def test_report_breakdowns_share_one_scan(spark, small_dir):
    from taxilens.operators.summary_sets import summary_sets
    from taxilens.sources import trips_from_folder

    tree = formatted(summary_sets(trips_from_folder(spark, small_dir))).split("\n\n")[0]
    assert tree.count("Expand") == 1
    assert tree.count("Scan parquet") == 2  # one scan per service's trip file
    assert tree.count("Exchange") == 1  # a single shuffle finishes every grouping set
