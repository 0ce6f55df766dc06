"""Diary jobs, repairs, tracker suggestions, run tracks and table repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.operators import intervals, models
from furrow.operators.runs import run_tracks, summarize_runs
from furrow.operators.tracker_matches import suggest_tracker_mapping
from furrow.plans import refresh, repairs, telemetry
from furrow.plans.store import TableStore
from telemetry_cases import data_dir

SF = "sf0.001"
START = dt.datetime(2026, 4, 1, 23, 50)
UNIFIED = "vehicleId string, vendor string, dateTime timestamp, totalFuelUsedL double"


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_diary_jobs_add_counters_and_rates(spark):
    diary = spark.createDataFrame(
        [(1, "a", at(0), at(30), 2.0), (2, "b", at(0), at(60), 0.0), (3, "a", None, at(9), 1.0), (4, "c", at(0), at(9), 1.0)],
        "entry_id long, vehicleId string, startTime timestamp, endTime timestamp, areaHa double",
    )
    # Machine a counts litres over midnight; machine b burns 12 l/h, with a pause that adds nothing.
    fuel = [("a", "fendt", at(0), 100.0), ("a", "fendt", at(30), 106.0), ("a", "fendt", at(31), 200.0)]
    fuel += [("b", "claas", at(0), 12.0), ("b", "claas", at(0), 6.0), ("b", "claas", at(10), 12.0), ("b", "claas", at(40), 12.0)]
    unioned = spark.createDataFrame(fuel, UNIFIED)
    segments = unioned.withColumn("eventDistance", F.when(F.col("dateTime") > at(0), 500.0))
    found = {r.entry_id: tuple(r)[1:] for r in intervals.diary_job_report(diary, segments, unioned).collect()}
    assert found == {1: (2, 0.5, 6.0, 3.0), 2: (4, 1.0, 2.0, None), 3: (0, None, None, None), 4: (0, None, None, None)}


def test_work_modes_of_machines_outside_training(spark):
    jobs, rows = [], []
    for i in range(40):
        road = i % 2 == 1
        jobs.append((i, f"m{i}", at(0), at(20), " Road transport" if road else "field work"))
        for k in range(5):
            rows.append((f"m{i}", at(4 * k), 10 + k * (0.02 if road else 0.0005 * (k % 2)), 50.0, 35.0 + i % 5 if road else 8.0 + i % 3))
    schema = "entry_id long, vehicleId string, startTime timestamp, endTime timestamp, activity string"
    unioned = spark.createDataFrame(rows, "vehicleId string, dateTime timestamp, gpsLongitude double, gpsLatitude double, wheelBasedVehicleSpeedKph double")
    found = intervals.work_mode_check(spark.createDataFrame(jobs, schema), unioned)
    assert found.count() == 40 and found.where("predicted != activity").isEmpty()
    # A job's own label has no part in its prediction; without other machines a rule decides.
    alone = intervals.work_mode_check(spark.createDataFrame(jobs[1:2], schema), unioned).first()
    assert alone.predicted == "road transport"


def test_overheating_before_a_repair_is_counted(spark):
    temperatures = [(("a", at(i), 89.0 + i % 3) if i < 190 else ("a", at(i), 104.0)) for i in range(200)] + [("a", at(-i), 20.0) for i in range(1, 20)]
    verdicts = models.overheated_readings(spark.createDataFrame(temperatures, "vehicleId string, dateTime timestamp, coolantTemperatureC double"))
    repairs_ = spark.createDataFrame(
        [(1, "a", at(199), " Cooling "), (2, "a", at(100), "brakes"), (3, None, at(5), None)],
        "repair_id long, vehicleId string, reportedAt timestamp, component string",
    )
    found = sorted(tuple(r) for r in intervals.cooling_fault_warnings(repairs_, verdicts).collect())
    assert found == [(1, True, 218, 9), (2, False, 119, 0), (3, False, 0, 0)]


def test_forecasts_use_earlier_days_only(spark):
    days = [("a", dt.date(2026, 4, d), float(f)) for d, f in ((1, 10), (2, 20), (5, 90), (6, 30))]
    found = models.forecast_backtest(spark.createDataFrame(days, "vehicleId string, date date, fuel_l double"))
    assert [tuple(r)[2:] for r in found.orderBy("date").collect()] == [(20.0, 10.0, 10.0), (90.0, 20.0, 15.0), (30.0, 90.0, 20.0)]
    assert tuple(models.forecast_errors(found).first()) == (95.0, 140.0)


def test_trackers_are_suggested_by_position(spark):
    rows = [(v, at(i), 10.0 + i / 100, 50.0) for v in ("a", "b") for i in range(12)] + [("far", at(i), 12.0, 50.0) for i in range(12)]
    trackers = [(1, at(i), 10.0004 + i / 100, 50.0) for i in range(12)] + [(2, at(i), 10.002 + i / 100, 50.0) for i in range(12)]
    columns = "dateTime timestamp, gpsLongitude double, gpsLatitude double"
    found = suggest_tracker_mapping(
        spark.createDataFrame(rows, f"vehicleId string, {columns}"),
        spark.createDataFrame(trackers * 2, f"vehicleId long, {columns}"),
        spark.createDataFrame([("a", 1), ("a", 2), ("b", 2)], "telemetryId string, wialonVehicleId long"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, 12, 12, "confirmed"), ("b", 1, 12, 12, "contradicted")]


def test_tracks_begin_and_end_where_runs_do(spark):
    events = telemetry.union_vendors(spark, data_dir(SF))
    tracks, runs = run_tracks(events), summarize_runs(events)
    assert tracks.count() == runs.count() > 0
    both = tracks.join(runs.drop("vendor"), ["vehicleId", "runStartDatetime"])
    assert both.where("runStartPoint != track[0] or runEndPoint != track[points - 1]").isEmpty()
    assert tracks.where("exists(sequence(1, points - 1), i -> points > 1 and track[cast(i as int)] = track[cast(i as int) - 1])").isEmpty()


def test_repairs_reach_the_tables_of_a_full_refresh(spark, tmp_path):
    raw = telemetry.layer(spark, data_dir(SF))
    full, store = TableStore(spark, str(tmp_path / "full")), TableStore(spark, str(tmp_path / "store"))
    refresh.full_refresh(raw, full)

    even = raw.mapping.where("wialonVehicleId % 2 = 0")
    refresh.full_refresh(raw, store, mapping=even)
    assert not repairs.remap_history(raw, store, even, raw.mapping).isEmpty()
    assert all(same_rows(full.read(t), store.read(t)) for t in refresh.ALL_TABLES if t != "combined_aggregated")

    daily = TableStore(spark, str(tmp_path / "daily"))
    refresh.full_refresh(raw, daily, last_dump="2026-04-10")
    refresh.stage_batches(raw, daily, "2026-04-20")
    assert repairs.backfill_late_rows(raw, daily)
    assert all(same_rows(full.read(t), daily.read(t)) for t in refresh.ALL_TABLES if t != "combined_aggregated")
    assert daily.read("combined_aggregated").count() == full.read("combined_aggregated").count()
    assert not repairs.backfill_late_rows(raw, daily)


def test_a_replay_that_builds_outputs_once_leaves_the_same_tables(spark, tmp_path):
    raw = telemetry.layer(spark, data_dir("sf0.001"))
    daily, once = (TableStore(spark, str(tmp_path / name)) for name in ("daily", "once"))
    refresh.replay(raw, daily, "2026-04-09", "2026-04-11")
    refresh.replay(raw, once, "2026-04-09", "2026-04-11", outputs_daily=False)
    assert all(same_rows(daily.read(t), once.read(t)) for t in refresh.ALL_TABLES if t != "combined_aggregated")
    assert daily.read("combined_aggregated").count() == once.read("combined_aggregated").count() > 0
    assert [len(s.segments("combined")) for s in (daily, once)] == [3, 1]
