"""Estimates, graphs, stays, models and the as-of join against brute force at sf0.01."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemetry_cases import data_dir
from furrow.functions import EARTH_RADIUS_M
from furrow.operators import graph
from furrow.plans import analytics, reports, telemetry

SF = os.environ.get("FURROW_TEST_SCALE", "sf0.01")


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


class UnionFind:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)


@pytest.fixture(scope="module")
def combined(spark):
    return telemetry.unified_telemetry(spark, data_dir(SF)).toPandas()


def test_yard_clusters_match_pairwise_linking(spark):
    root = data_dir(SF)
    runs = telemetry.run_summary(spark, root).toPandas()
    pts = []
    for r in runs.itertuples():
        for p in (r.runStartPoint, r.runEndPoint):
            if p is not None:
                pts.append((p["lon"], p["lat"], r.vehicleId))
    uf = UnionFind()
    for i in range(len(pts)):
        uf.find(i)
        for j in range(i + 1, len(pts)):
            if abs(pts[i][1] - pts[j][1]) < 0.002 and hav(pts[i][0], pts[i][1], pts[j][0], pts[j][1]) <= 100.0:
                uf.union(i, j)
    groups = defaultdict(list)
    for i in range(len(pts)):
        groups[uf.find(i)].append(pts[i])
    want = sorted(
        (min((p[0], p[1]) for p in g), len(g), len({p[2] for p in g if p[2] is not None}))
        for g in groups.values()
        if len(g) >= 3
    )
    got = sorted(
        ((r.anchor_lon, r.anchor_lat), r.points, r.vehicles) for r in analytics.yard_clusters(spark, root).collect()
    )
    assert got == want


def test_proximity_clusters_chain_and_cut(spark):
    # a chain of points 80 m apart links transitively; a point 120 m further is alone
    step = 80.0 / (EARTH_RADIUS_M * math.pi / 180)
    rows = [(10.0, 50.0 + i * step, "a") for i in range(6)] + [(10.0, 50.0 + 5 * step + 120.0 / 111195.08, "b")]
    df = spark.createDataFrame(rows, "lon double, lat double, vehicleId string")
    comps = {r.lat: r.component for r in graph.proximity_clusters(df).collect()}
    labels = [comps[r[1]] for r in rows]
    assert len(set(labels[:6])) == 1 and labels[6] != labels[0]


def test_driver_groups_match_union_find(spark):
    root = data_dir(SF)
    w = spark.read.parquet(f"{root}/wialon_dump.parquet").where("driverId IS NOT NULL AND unit_id IS NOT NULL")
    pairs = {(r.driverId, r.unit_id) for r in w.select("driverId", "unit_id").distinct().collect()}
    uf = UnionFind()
    for d, t in pairs:
        uf.union(("d", d), ("t", t))
    members = defaultdict(list)
    for node in list(uf.p):
        members[uf.find(node)].append(node)
    want = {}
    for nodes in members.values():
        drivers = [n[1] for n in nodes if n[0] == "d"]
        trackers = [n for n in nodes if n[0] == "t"]
        for kind, nid in nodes:
            want[("driver" if kind == "d" else "tracker", nid)] = (min(drivers), len(drivers), len(trackers))
    got = {
        (r.node_kind, r.node_id): (r.group_id, r.group_drivers, r.group_trackers)
        for r in analytics.driver_vehicle_groups(spark, root).collect()
    }
    assert got == want


def _greedy_stays(ev: pd.DataFrame) -> list[tuple]:
    out = []
    for vid, g in ev.groupby("vehicleId", dropna=False, sort=False):
        g = g.sort_values(["timestamp", "dateTime", "gpsLongitude", "gpsLatitude", "vendor"], kind="stable")
        lon, lat, ts = g.gpsLongitude.to_numpy(), g.gpsLatitude.to_numpy(), g.timestamp.to_numpy()
        i, n = 0, len(g)
        while i < n:
            j = i
            while j + 1 < n and hav(lon[i], lat[i], lon[j + 1], lat[j + 1]) <= 50.0:
                j += 1
            if ts[j] - ts[i] >= 600:
                out.append((vid, j - i + 1, round(lon[i : j + 1].mean(), 9), round(lat[i : j + 1].mean(), 9)))
                i = j + 1
            else:
                i += 1
    return sorted(out, key=str)


def test_stay_points_match_a_direct_scan(spark, combined):
    ev = combined[combined.timestamp.notna() & combined.gpsLongitude.notna() & combined.gpsLatitude.notna()]
    want = _greedy_stays(ev)
    got = sorted(
        ((r.vehicleId, r.points, round(r.lon, 9), round(r.lat, 9)) for r in analytics.stay_points(spark, data_dir(SF)).collect()),
        key=str,
    )
    assert got == want


def test_active_vehicle_estimates_within_five_percent(spark):
    root = data_dir(SF)
    got = {(r.date, r.feed): r.vehicles_estimate for r in analytics.approx_active_vehicles(spark, root).collect()}
    claas = spark.read.parquet(f"{root}/claas_dump.parquet").select(
        F.to_date("DateTime").alias("date"), F.lit("claas").alias("feed"), F.col("SerialNumber").alias("v")
    )
    wialon = spark.read.parquet(f"{root}/wialon_dump.parquet").select(
        F.to_date("dateTime").alias("date"), F.lit("wialon").alias("feed"), F.col("unit_id").cast("string").alias("v")
    )
    fendt = (
        spark.read.parquet(f"{root}/fendt_signals.parquet")
        .select("machineId", F.explode("datas").alias("d"))
        .select("machineId", F.explode("d.values").alias("r"))
        .select(F.to_date(F.timestamp_seconds("r.timestamp")).alias("date"), F.lit("fendt").alias("feed"), F.col("machineId").cast("string").alias("v"))
    )
    exact = (
        claas.unionByName(wialon).unionByName(fendt).where("date IS NOT NULL AND v IS NOT NULL")
        .groupBy("date", "feed").agg(F.countDistinct("v").alias("n")).collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.date, r.feed)] - r.n) <= 0.05 * r.n


def test_percentiles_within_one_percent_rank(spark, combined):
    got = analytics.approx_signal_percentiles(spark, data_dir(SF)).toPandas()
    for r in got.itertuples():
        sel = combined[(combined.vehicleId == r.vehicleId) & (combined.vendor == r.vendor)] if r.vehicleId is not None else combined[combined.vehicleId.isna() & (combined.vendor == r.vendor)]
        values = np.sort(sel[r.signal].dropna().to_numpy())
        assert len(values) == r.n
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            exact_rank = math.ceil(q * r.n)
            lo = np.searchsorted(values, est, side="left") + 1
            hi = np.searchsorted(values, est, side="right")
            tol = max(1.0, 0.01 * r.n)
            assert lo - tol <= exact_rank <= hi + tol


def test_area_cells_within_five_percent(spark, combined):
    got = analytics.approx_area_cells(spark, data_dir(SF)).toPandas()
    ev = combined[combined.dateTime.notna() & combined.gpsLongitude.notna() & combined.gpsLatitude.notna()].copy()
    ev["date"] = pd.to_datetime(ev.dateTime).dt.date
    ev["cx"] = np.floor(ev.gpsLongitude * 1000).astype(np.int64)
    ev["cy"] = np.floor(ev.gpsLatitude * 1000).astype(np.int64)
    exact = ev.groupby(["vehicleId", "vendor", "date"], dropna=False).apply(lambda g: len(set(zip(g.cx, g.cy))))
    assert len(exact) == len(got)
    lookup = {(r.vehicleId, r.vendor, r.date): r.cells_estimate for r in got.itertuples()}
    for key, n in exact.items():
        key = tuple(None if isinstance(k, float) and math.isnan(k) else k for k in key)
        assert abs(lookup[key] - n) <= 0.05 * n


def test_fuel_regression_matches_least_squares(spark):
    root = data_dir(SF)
    got = analytics.fuel_rate_regression(spark, root).first()
    stg = telemetry.stage_claas(spark, root).where(
        "fuelConsumptionLph IS NOT NULL AND engineRpm IS NOT NULL AND engineLoad IS NOT NULL "
        "AND speedGearboxKph IS NOT NULL AND engineRpm > 0"
    ).toPandas()
    x = np.column_stack([np.ones(len(stg)), stg.engineRpm, stg.engineLoad, stg.speedGearboxKph])
    y = stg.fuelConsumptionLph.to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert got.rows == len(stg)
    assert np.allclose([got.intercept, got.coef_rpm, got.coef_load, got.coef_speed], beta, rtol=1e-6, atol=1e-8)
    assert got.r2 == pytest.approx(r2, abs=1e-9)


def test_asof_enrichment_matches_a_scan(spark):
    root = data_dir(SF)
    staged = telemetry.build_staged(telemetry.layer(spark, root))
    u = staged.unioned().select("vehicleId", "vendor", "wialonVehicleId", "dateTime").toPandas()
    w = staged.wialon.toPandas()
    by_tracker = {k: g.sort_values("dateTime") for k, g in w.groupby("vehicleId")}
    want = []
    for r in u.itertuples():
        best = None
        if pd.notna(r.wialonVehicleId) and pd.notna(r.dateTime) and r.wialonVehicleId in by_tracker:
            g = by_tracker[r.wialonVehicleId]
            c = g[(g.dateTime <= r.dateTime) & (g.dateTime >= r.dateTime - pd.Timedelta(seconds=60))]
            if len(c):
                c = c[c.dateTime == c.dateTime.max()].sort_values(["driverId", "gpsLongitude", "gpsLatitude"], na_position="last")
                best = c.iloc[0]
        want.append(
            (r.vehicleId, r.vendor, None if best is None else best.driverId, None if best is None else round((r.dateTime - best.dateTime).total_seconds(), 6))
        )
    got = [
        (r.vehicleId, r.vendor, r.driverId, None if r.lag_seconds is None else round(r.lag_seconds, 6))
        for r in reports.asof_tracker_enrichment(spark, root).collect()
    ]
    norm = lambda rows: sorted(((a, b, None if c is None or (isinstance(c, float) and math.isnan(c)) else int(c), d) for a, b, c, d in rows), key=str)
    assert norm(got) == norm(want)


def test_proximity_links_exactly_at_the_radius(spark):
    # a small cloud, one point 99.5 m east of its eastmost point (linked) and
    # one point 100.5 m further east of that one (not linked)
    lat = 50.0
    deg_per_m = 1.0 / (EARTH_RADIUS_M * math.pi / 180 * math.cos(math.radians(lat)))
    cloud = [(10.0 + i * 2e-6, lat + (i % 3) * 1e-6) for i in range(7)]
    east = max(p[0] for p in cloud)
    near = (east + 99.5 * deg_per_m, lat)
    far = (near[0] + 100.5 * deg_per_m, lat)
    assert hav(east, lat, near[0], near[1]) <= 100.0 < hav(near[0], near[1], far[0], far[1])
    rows = [(x, y, "v") for x, y in cloud + [near, far]]
    comps = {(r.lon, r.lat): r.component for r in graph.proximity_clusters(
        spark.createDataFrame(rows, "lon double, lat double, vehicleId string")
    ).collect()}
    assert comps[near] == comps[cloud[0]]
    assert comps[far] != comps[near]
