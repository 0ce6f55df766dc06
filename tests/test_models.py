"""Properties of the model jobs at sf0.01."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow as pa

from telemetry_cases import data_dir
from furrow.operators import models
from furrow.plans import analytics, reports

SF = "sf0.01"


def test_kmeans_assigns_each_point_to_its_nearest_centre(spark):
    got = analytics.field_kmeans(spark, data_dir(SF)).toPandas()
    assert len(got) > 0
    centres = got.groupby(["vehicleId", "field_id"])[["centre_lon", "centre_lat"]].first().reset_index()
    for vid, pts in got.groupby("vehicleId"):
        cs = centres[centres.vehicleId == vid]
        for p in pts.itertuples():
            d = [
                math.hypot((c.centre_lon - p.gpsLongitude) * math.cos(math.radians(p.gpsLatitude)), c.centre_lat - p.gpsLatitude)
                for c in cs.itertuples()
            ]
            mine = cs[cs.field_id == p.field_id].iloc[0]
            own = math.hypot((mine.centre_lon - p.gpsLongitude) * math.cos(math.radians(p.gpsLatitude)), mine.centre_lat - p.gpsLatitude)
            assert own <= min(d) + 1e-9


def test_nearest_centres_of_vehicles_with_few_and_many():
    centres = [[{"id": 1, "lon": 10.0, "lat": 50.0}], [{"id": i, "lon": 10.0 + i, "lat": 50.0} for i in (1, 2, 3)]]
    points = pa.RecordBatch.from_pylist([
        {"vehicleId": "a", "lon": 30.0, "lat": 50.0, "w": 1.0, "c": centres[0]},
        {"vehicleId": "b", "lon": 12.9, "lat": 50.0, "w": 2.0, "c": centres[1]},
        {"vehicleId": "b", "lon": 11.2, "lat": 51.0, "w": 3.0, "c": centres[1]},
    ])
    (found,) = models._nearest_centres(iter([points, points.slice(0, 0)]))
    assert [(r["vehicleId"], r["w"], r["id"], r["clon"]) for r in found.to_pylist()] == [("a", 1.0, 1, 10.0), ("b", 2.0, 3, 13.0), ("b", 3.0, 1, 11.0)]


def test_coolant_model_residuals_balance_per_machine(spark):
    got = analytics.coolant_anomaly_model(spark, data_dir(SF)).toPandas()
    assert len(got) > 0
    for _, g in got.groupby(["vehicleId", "vendor"]):
        # least squares with an intercept leaves residuals that sum to zero
        assert abs(g.residual.sum()) <= 1e-6 * max(1.0, g.coolantTemperatureC.abs().sum())
    assert got.is_anomaly.mean() < 0.05


def test_work_modes_label_every_run(spark):
    got = analytics.work_mode_classifier(spark, data_dir(SF)).toPandas()
    runs = reports.daily_vehicle_distance(spark, data_dir(SF)).toPandas()
    assert len(got) == int(runs.runs.sum())
    assert set(got["mode"]) <= {"field_work", "road_transport", "idling"}


def test_fuel_forecast_lies_within_each_machines_daily_range(spark):
    got = analytics.fuel_use_forecast(spark, data_dir(SF)).toPandas()
    fuel = reports.fendt_daily_fuel(spark, data_dir(SF)).toPandas()
    fuel["vehicleId"] = fuel.vehicleId.astype(str)
    assert len(got) > 0
    for r in got.itertuples():
        f = fuel[fuel.vehicleId == r.vehicleId]
        assert f.fuel_l.min() - 1e-9 <= r.forecast_fuel_l <= f.fuel_l.max() + 1e-9
        assert r.forecast_date == r.last_date + dt.timedelta(days=1)
