"""The planning reports agree with the daily reports they extend."""

from __future__ import annotations

from pyspark.sql import functions as F

from telemetry_cases import data_dir
from furrow.plans import reports

SF = "sf0.01"


def test_gap_sensitivity_at_900_s_equals_the_daily_distance(spark):
    root = data_dir(SF)
    got = reports.run_gap_sensitivity(spark, root).where(F.col("gap_s") == 900).drop("gap_s")
    want = reports.daily_vehicle_distance(spark, root).select("vehicleId", "vendor", "date", "runs", "km")
    r = lambda df: df.withColumn("km", F.round("km", 9))
    assert r(got).exceptAll(r(want)).count() == 0 and r(want).exceptAll(r(got)).count() == 0


def test_fewer_runs_with_a_longer_gap(spark):
    totals = {
        r.gap_s: r.runs
        for r in reports.run_gap_sensitivity(spark, data_dir(SF)).groupBy("gap_s").agg(F.sum("runs").alias("runs")).collect()
    }
    assert totals[300] >= totals[900] >= totals[1800]


def test_weekly_totals_match_daily_totals(spark):
    root = data_dir(SF)
    weekly = reports.fleet_weekly_utilization(spark, root).agg(F.sum("runs"), F.sum("engine_on_hours")).first()
    daily = reports.daily_vehicle_distance(spark, root).where("date IS NOT NULL").agg(F.sum("runs")).first()
    idle = reports.idle_time_daily(spark, root).where("date IS NOT NULL").agg(F.sum("engine_on_seconds")).first()
    assert weekly[0] == daily[0]
    assert abs(weekly[1] - idle[0] / 3600.0) < 1e-6
