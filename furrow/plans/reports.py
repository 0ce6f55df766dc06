"""Report jobs over the unified table and the run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import intervals
from furrow.operators import reports as rp
from furrow.operators import staging as st
from furrow.operators import runs as run_ops
from furrow.operators.runs import summarize_runs
from furrow.plans.telemetry import build_staged, layer, run_summary, union_vendors
from furrow.sources.raw import read_table


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return run_summary(spark, root)


def daily_vehicle_distance(spark: SparkSession, root: str) -> DataFrame:
    """Runs, kilometres and time in runs per vehicle and day."""
    return rp.daily_vehicle_distance(_runs(spark, root))


def fleet_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Active vehicles, runs and kilometres per day and maker."""
    return rp.fleet_daily_summary(_runs(spark, root))


def top_vehicles_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """The ten farthest-travelled vehicles of each day."""
    return rp.top_vehicles_by_distance(rp.daily_vehicle_distance(_runs(spark, root)))


def tracker_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each tracker's own rows, with distance from tracker positions."""
    return rp.tracker_run_summary(build_staged(layer(spark, root)).wialon)


def driver_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres per driver and day from the tracker rows recorded under them."""
    return rp.driver_daily_distance(build_staged(layer(spark, root)).wialon)


def hourly_signal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max and mean of each catalog signal per vehicle and hour."""
    staged = build_staged(layer(spark, root))
    return rp.hourly_signal_stats(staged.combined(), staged.catalog)


def engine_hours_daily(spark: SparkSession, root: str) -> DataFrame:
    """Hour-meter at start and end of each vehicle day."""
    return rp.engine_hours_daily(build_staged(layer(spark, root)).combined())


def fendt_daily_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Fuel used per Fendt machine and day from the cumulative counter."""
    return rp.fendt_daily_fuel(st.unnest_signals(layer(spark, root).fendt_signals))


def fuel_efficiency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Litres per kilometre per Fendt machine and day."""
    raw = layer(spark, root)
    fuel = rp.fendt_daily_fuel(st.unnest_signals(raw.fendt_signals))
    daily = rp.daily_vehicle_distance(summarize_runs(build_staged(raw).combined()))
    return rp.fuel_efficiency_daily(fuel, daily)


def idle_time_daily(spark: SparkSession, root: str) -> DataFrame:
    """Engine-on and standing-still seconds per vehicle and day."""
    return rp.idle_time_daily(build_staged(layer(spark, root)).combined())


def coolant_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of coolant above 95 degrees C per vehicle."""
    return rp.coolant_alert_episodes(build_staged(layer(spark, root)).combined())


def vehicle_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Run distance, engine-on and idle time and hour-meter progress per vehicle day."""
    combined = build_staged(layer(spark, root)).combined()
    daily = rp.daily_vehicle_distance(summarize_runs(combined))
    return rp.vehicle_daily_report(daily, rp.idle_time_daily(combined), rp.engine_hours_daily(combined))


def tracker_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of maker rows that found a tracker row at the exact instant."""
    staged = build_staged(layer(spark, root))
    return rp.tracker_match_rate(staged.unioned(), staged.wialon)


def asof_tracker_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Maker rows with the latest tracker row at most 60 seconds earlier."""
    staged = build_staged(layer(spark, root))
    return rp.asof_tracker_enrichment(staged.unioned(), staged.wialon)


def latest_vehicle_state(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's last known time, position and key signals."""
    return rp.latest_vehicle_state(build_staged(layer(spark, root)).combined())


def run_gap_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Runs and kilometres per vehicle and day under gaps of 300, 900 and 1800 s."""
    return rp.run_gap_sensitivity(build_staged(layer(spark, root)).combined())


def fleet_weekly_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Runs, kilometres, run hours and engine-on hours per vehicle and ISO week."""
    combined = build_staged(layer(spark, root)).combined()
    return rp.weekly_utilization(summarize_runs(combined), rp.idle_time_daily(combined))


def run_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The path of every run as an ordered list of positions."""
    return run_ops.run_tracks(union_vendors(spark, root))


def diary_job_report(spark: SparkSession, root: str) -> DataFrame:
    """Distance, fuel and litres per hectare of every job in the work diary."""
    staged = build_staged(layer(spark, root))
    return intervals.diary_job_report(read_table(spark, root, "work_diary"), run_ops.segment_distances(staged.combined()), staged.unioned())
