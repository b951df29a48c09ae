"""Streams over arriving files: exactly-once across a stop and restart, equal to batch."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from taxilens.operators.sql import reference_sql
from taxilens.plans import batch, streams
from taxilens.sources.tables import GREEN_TRIPS, METER_RECEIPTS, TAXI_ZONES, WEATHER_DAILY, YELLOW_TRIPS, table_path
from tests.compare import assert_same_rows


def split_into_files(src_folder: str, dst_folder: str, parts: int, first: int) -> tuple[str, callable]:
    """Copy the table folder, delivering the trips of each service as ``parts`` files.

    Only the first ``first`` files per service are delivered now; the
    returned function delivers the rest, as more meter exports arriving.
    """
    os.makedirs(dst_folder, exist_ok=True)
    for t in (TAXI_ZONES, WEATHER_DAILY):
        pq.write_table(pq.read_table(table_path(src_folder, t)), table_path(dst_folder, t))
    pending = []
    for t in (YELLOW_TRIPS, GREEN_TRIPS):
        table = pq.read_table(table_path(src_folder, t))
        os.makedirs(table_path(dst_folder, t), exist_ok=True)
        step = -(-table.num_rows // parts)
        for i in range(parts):
            piece = table.slice(i * step, step)
            path = os.path.join(table_path(dst_folder, t), f"part-{i:03d}.parquet")
            if i < first:
                pq.write_table(piece, path)
            else:
                pending.append((piece, path))

    def deliver_rest():
        for piece, path in pending:
            pq.write_table(piece, path)

    return dst_folder, deliver_rest


@pytest.mark.parametrize(
    "stream_name, batch_name",
    [
        ("stream_rides_by_hour", "rides_by_hour"),
        ("stream_fares_by_day", "fares_by_day"),
        ("stream_tips_by_zone", None),
        ("stream_top_locations", "top_locations"),
        ("stream_service_summary", None),
    ],
)
def test_restart_counts_every_row_once(spark, small_dir, tmp_path, stream_name, batch_name):
    folder, deliver_rest = split_into_files(small_dir, str(tmp_path / "in"), parts=4, first=2)
    job = getattr(streams, stream_name)
    kwargs = dict(out_path=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), max_files_per_trigger=1)
    job(spark, folder, **kwargs).collect()  # first run sees half of the files
    deliver_rest()
    final = job(spark, folder, **kwargs)  # restart from the checkpoint
    if stream_name == "stream_tips_by_zone":
        expected = batch.read_trips(spark, folder).selectExpr(
            "service", "coalesce(PULocationID, 0) AS zone_id", "coalesce(tip_amount, 0.0) AS tip"
        ).groupBy("service", "zone_id").agg({"tip": "sum"}).withColumnRenamed("sum(tip)", "total_tips")
    elif batch_name is None:
        expected = (
            batch.read_trips(spark, folder)
            .groupBy("service")
            .agg({"*": "count", "passenger_count": "sum", "fare_amount": "sum"})
            .selectExpr("service", "`count(1)` AS rides", "coalesce(`sum(passenger_count)`, 0L) AS passengers",
                        "`sum(fare_amount)` AS total_fares")
        )
    else:
        expected = getattr(batch, batch_name)(spark, folder)
    assert final.columns == expected.columns
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()], stream_name)


def test_zone_names_append_exactly_once(spark, small_dir, tmp_path):
    folder, deliver_rest = split_into_files(small_dir, str(tmp_path / "in"), parts=3, first=1)
    kwargs = dict(out_path=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), max_files_per_trigger=1)
    streams.stream_zone_names(spark, folder, **kwargs).count()
    deliver_rest()
    out = streams.stream_zone_names(spark, folder, **kwargs)
    again = streams.stream_zone_names(spark, folder, **kwargs)  # nothing new: nothing written twice
    expected = batch.trips_with_zone_names(spark, folder).select(*out.columns)
    assert out.count() == again.count() == expected.count()
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in expected.collect()], "zone names")


def test_hourly_windows_survive_a_clock_that_runs_ahead(spark, tmp_path):
    from tests.fixtures import trip_table, write_folder

    def trip(i, pickup):
        return (i, 1, pickup, pickup, 1, 1.0, 1, 2, 1, 5.0, 0.0, 5.0)

    # Made-up arrivals: the second file holds a pickup dated two months ahead. A ride that
    # is 25 days late comes after its window was closed; one that is 10 days late counts.
    files = [
        [trip(1, "2024-02-01 10:05:00"), trip(2, "2024-02-16 09:00:00")],
        [trip(3, "2024-04-02 18:00:00"), trip(4, "2024-02-02 08:00:00")],
        [trip(5, "2024-02-27 18:10:00")],
        [trip(6, "2024-02-28 18:10:00")],
        [trip(7, "2024-02-01 10:50:00"), trip(8, "2024-02-16 09:30:00")],
    ]
    for per_batch, late_rides in ((1, 1), (10, 2)):
        root = str(tmp_path / f"in-{per_batch}")
        write_folder(root, [], [])
        folder = table_path(root, YELLOW_TRIPS)
        os.rename(folder, folder + "-empty")
        os.makedirs(folder)
        for i, rows in enumerate(files):
            path = os.path.join(folder, f"part-{i}.parquet")
            pq.write_table(trip_table(rows, "tpep"), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        where = dict(
            out_path=str(tmp_path / f"out-{per_batch}"), checkpoint=str(tmp_path / f"ckpt-{per_batch}"),
            max_files_per_trigger=per_batch,
        )
        got = {(r.window_start.day, r.window_start.hour): r.rides for r in streams.stream_hourly_windows(spark, root, **where).collect()}
        assert got == {(1, 10): late_rides, (2, 8): 1, (16, 9): 2, (27, 18): 1, (28, 18): 1}


def test_progress_survives_a_new_process(small_dir, tmp_path):
    import subprocess
    import sys

    # Each process has a session of its own with the same shared folder.
    folder, deliver_rest = split_into_files(small_dir, str(tmp_path / "in"), parts=4, first=2)
    code = (
        "import sys; from taxilens.session import build_session; from taxilens.plans import streams\n"
        "spark = build_session('local[2]', conf={'spark.checkpoint.dir': sys.argv[2]})\n"
        "rides = sum(r.rides for r in streams.stream_service_summary(spark, sys.argv[1]).collect())\n"
        "batches = spark.read.parquet(streams._locations(spark, 'stream_service_summary', sys.argv[1])[0])\n"
        "print('RESULT', rides, batches.select('batch_id').distinct().count())"
    )

    def run():
        done = subprocess.run(
            [sys.executable, "-c", code, folder, str(tmp_path / "shared")], capture_output=True, text=True, timeout=300
        )
        return [int(x) for x in done.stdout.split("RESULT")[1].split()]

    first, batches = run()
    deliver_rest()
    second, more = run()
    rows = sum(pq.read_table(table_path(small_dir, t)).num_rows for t in (YELLOW_TRIPS, GREEN_TRIPS))
    assert first < second == rows
    assert (batches, more) == (1, 2)  # the second process read the new files only


def test_folders_of_a_changelog_cover_every_batch_once():
    from taxilens.streaming.sinks import _merged_into, current_folders

    for latest in (0, 8, 9, 10, 99, 998, 999, 1233):
        covered = [n for f in current_folders(latest) for n in range(f, f - _merged_into(f), -1)]
        assert covered == list(range(latest, -1, -1))
    assert len(current_folders(9)) == len(current_folders(99)) == len(current_folders(999)) == 1


def deliver(root: str, receipts, files: range, of: int):
    """Write some of the ``of`` files that hold the receipts."""
    os.makedirs(table_path(root, METER_RECEIPTS), exist_ok=True)
    step = -(-receipts.num_rows // of)
    for i in files:
        pq.write_table(receipts.slice(i * step, step), os.path.join(table_path(root, METER_RECEIPTS), f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("name", ["stream_record_register", "stream_late_arrivals"])
def test_receipts_count_once_over_restarts_and_merges(spark, odd_dir, tmp_path, name):
    receipts = pq.read_table(table_path(odd_dir, METER_RECEIPTS)).slice(0, 5000)
    root = str(tmp_path / "in")
    where = dict(out_path=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), max_files_per_trigger=1)
    job = getattr(streams, name)
    deliver(root, receipts, range(7), of=13)
    assert job(spark, root, **where).count() > 0
    # As after a crash between the table's write and the checkpoint's commit: batch 6 runs again.
    for file in (".6.crc", "6"):
        os.rename(tmp_path / "ckpt" / "commits" / file, tmp_path / f"uncommitted{file}")
    deliver(root, receipts, range(7, 13), of=13)
    got = job(spark, root, **where)
    with duckdb.connect() as db:
        db.register("meter_receipts", receipts)
        want = db.sql(reference_sql(name)).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], want, name)
    assert {f.split("batch_id=")[1].split("/")[0] for f in got.inputFiles()} == {"9", "10", "11", "12"}
