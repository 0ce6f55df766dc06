"""Approximate, graph, spatial and model jobs over the raw-layer root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import approx, graph, intervals, models, stays, tracker_matches
from furrow.operators import reports as rp
from furrow.operators import staging as st
from furrow.operators.audit import all_readings
from furrow.operators.runs import summarize_runs
from furrow.plans.telemetry import build_staged, layer, run_summary, union_vendors
from furrow.sources.raw import read_table


def approx_active_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting vehicles per day and feed."""
    raw = layer(spark, root)
    return approx.active_vehicles(raw.claas, raw.wialon, all_readings(raw.fendt_signals))


def approx_signal_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th percentile of engine speed and coolant per vehicle."""
    return approx.signal_percentiles(build_staged(layer(spark, root)).combined())


def approx_area_cells(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct 0.001-degree cells visited per vehicle and day."""
    return approx.area_cells(build_staged(layer(spark, root)).combined())


def yard_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of run start and end points within 100 m of each other."""
    return graph.yard_clusters(run_summary(spark, root))


def driver_vehicle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of drivers and trackers."""
    return graph.driver_vehicle_groups(layer(spark, root).wialon)


def stay_points(spark: SparkSession, root: str) -> DataFrame:
    """Places where a vehicle stayed ten minutes or more within 50 m."""
    return stays.stay_points(build_staged(layer(spark, root)).combined())


def field_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Working positions of each vehicle clustered into fields."""
    return models.kmeans_fields(build_staged(layer(spark, root)).combined())


def fuel_rate_regression(spark: SparkSession, root: str) -> DataFrame:
    """Linear model of Claas fuel rate on engine speed, load and ground speed."""
    return models.fuel_rate_regression(build_staged(layer(spark, root)).claas)


def coolant_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Coolant readings scored against each machine's learned normal behaviour."""
    staged = build_staged(layer(spark, root))
    return models.coolant_anomalies(models.coolant_readings(staged.claas, staged.fendt))


def work_mode_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Each run labelled field work, road transport or idling."""
    return models.work_modes(build_staged(layer(spark, root)).combined())


def fuel_use_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day fuel forecast per Fendt machine."""
    raw = layer(spark, root)
    fuel = rp.fendt_daily_fuel(st.unnest_signals(raw.fendt_signals))
    daily = rp.daily_vehicle_distance(summarize_runs(build_staged(raw).combined()))
    return models.fuel_forecast(fuel, daily)


def fuel_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Fendt machines' daily fuel, forecast from earlier days only, beside actual use."""
    return models.forecast_backtest(rp.fendt_daily_fuel(st.unnest_signals(layer(spark, root).fendt_signals)))


def work_mode_check(spark: SparkSession, root: str) -> DataFrame:
    """Diary jobs with the activity that a model of other machines predicts."""
    return intervals.work_mode_check(read_table(spark, root, "work_diary"), union_vendors(spark, root))


def cooling_fault_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Unusual coolant readings in the three days before every workshop repair."""
    readings = build_staged(layer(spark, root)).combined()
    return intervals.cooling_fault_warnings(read_table(spark, root, "workshop_log"), models.overheated_readings(readings))


def suggest_tracker_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Trackers that ride on vehicles by their positions, against the kept mapping."""
    raw = layer(spark, root)
    staged = build_staged(raw)
    return tracker_matches.suggest_tracker_mapping(staged.unioned(), staged.wialon, raw.mapping)
