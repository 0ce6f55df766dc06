"""Models over the staged and unified tables.

Fitting is done with distributed aggregates: least squares needs only the
sums of products of the features (a k x k matrix), k-means only per-cluster
sums, so no step gathers rows in one place. Small systems (4 x 4) are solved
on the driver or per group in pandas.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import haversine_m
from furrow.operators.joins import lookup_side
from furrow.operators.runs import event_buckets, event_order
from furrow.operators.sequence import KEY, gap_starts, sequence
from furrow.session import fresh_folder, shared_root


def _moments(features: list[str], target: str) -> list[Column]:
    cols = ["_one", *features]
    aggs = [F.count(F.lit(1)).alias("n")]
    for a_i, a in enumerate(cols):
        for b in cols[a_i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(F.col(a) * F.col(target)).alias(f"xy_{a}"))
    aggs.append(F.sum(F.col(target) * F.col(target)).alias("yy"))
    return aggs


def _solve(row: dict, features: list[str]) -> np.ndarray:
    cols = ["_one", *features]
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i, a in enumerate(cols):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{a}_{cols[j]}"]
        xty[i] = row[f"xy_{a}"]
    beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return beta


def ols_fit(rows: DataFrame, features: list[str], target: str) -> tuple[int, np.ndarray]:
    """Ordinary least squares of ``target`` on ``features`` with an intercept.

    One aggregation pass produces X'X and X'y; the solve is k x k.
    """
    m = rows.withColumn("_one", F.lit(1.0)).agg(*_moments(features, target)).first().asDict()
    return int(m["n"]), _solve(m, features)


def fuel_rate_regression(stg_claas: DataFrame) -> DataFrame:
    """Claas fuel rate on engine speed, load and ground speed, fitted by OLS
    over the whole history, with the coefficient of determination."""
    features = ["engineRpm", "engineLoad", "speedGearboxKph"]
    rows = stg_claas.where(
        F.col("fuelConsumptionLph").isNotNull()
        & F.col("engineRpm").isNotNull()
        & F.col("engineLoad").isNotNull()
        & F.col("speedGearboxKph").isNotNull()
        & (F.col("engineRpm") > 0)
    ).select("fuelConsumptionLph", *features)
    n, beta = ols_fit(rows, features, "fuelConsumptionLph")
    pred = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], features):
        pred = pred + F.lit(float(b)) * F.col(f)
    y = F.col("fuelConsumptionLph")
    return rows.agg(
        F.sum((y - pred) * (y - pred)).alias("ssr"),
        (F.sum(y * y) - F.sum(y) * F.sum(y) / F.count(F.lit(1))).alias("sst"),
    ).select(
        F.lit(n).cast("long").alias("rows"),
        F.lit(float(beta[0])).alias("intercept"),
        F.lit(float(beta[1])).alias("coef_rpm"),
        F.lit(float(beta[2])).alias("coef_load"),
        F.lit(float(beta[3])).alias("coef_speed"),
        (F.lit(1.0) - F.col("ssr") / F.col("sst")).alias("r2"),
    )


COOLANT_FEATURES = ["engineSpeedRpm", "wheelBasedVehicleSpeedKph", "outdoorTempC", "engineLoadPct"]


def coolant_readings(stg_claas: DataFrame, stg_fendt: DataFrame) -> DataFrame:
    """Every coolant reading of both makers with what may explain it: engine
    speed, ground speed, outdoor temperature and engine load."""
    names = ["coolantTemperatureC", *COOLANT_FEATURES]
    sources = [
        (stg_claas, "claas", ["tempCoolantC", "engineRpm", "speedGearboxKph", "tempAmbientC", "engineLoad"]),
        (stg_fendt, "fendt", ["coolantTemperatureC", *COOLANT_FEATURES[:3], "loadAtCurrSpeedPct"]),
    ]
    claas, fendt = (
        rows.select(
            F.col("vehicleId").cast("string").alias("vehicleId"), F.lit(vendor).alias("vendor"), "dateTime",
            *[F.col(c).cast("double").alias(name) for c, name in zip(columns, names)],
        )
        for rows, vendor, columns in sources
    )
    return claas.unionByName(fendt).where(F.col("coolantTemperatureC").isNotNull())


def coolant_anomalies(readings: DataFrame, z_limit: float = 3.0, min_rows: int = 20) -> DataFrame:
    """Per machine, a linear model of coolant temperature on the columns of
    ``COOLANT_FEATURES``; readings whose residual lies more than ``z_limit``
    standard deviations from it are flagged.

    Every row comes back. A missing feature counts as 0 beside a marker of its
    own, which the model weighs too. Machines with fewer than ``min_rows``
    readings, and rows without a machine, get null verdicts.

    Per-machine moments are aggregated map-side; each machine's small system
    is solved from them in a pandas group of one row, which also gives the
    spread of its residuals.
    """
    target = "coolantTemperatureC"
    missing = [f"no_{f}" for f in COOLANT_FEATURES]
    features = [*COOLANT_FEATURES, *missing]
    known = [F.coalesce(F.col(f), F.lit(0.0)) for f in COOLANT_FEATURES] + [F.col(f).isNull().cast("double") for f in COOLANT_FEATURES]
    rows = readings.where(F.col(target).isNotNull()).select("vehicleId", "vendor", "dateTime", target, *[x.alias(f) for x, f in zip(known, features)])
    moments = rows.where(F.col("vehicleId").isNotNull()).withColumn("_one", F.lit(1.0)).groupBy("vehicleId", "vendor").agg(*_moments(features, target))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.to_dict("records"):
            beta = _solve(rec, features)
            left = rec["yy"] - beta @ [rec[f"xy_{c}"] for c in ["_one", *features]]
            # What rounding leaves of an exact fit is no spread.
            spread = (left / rec["n"]) ** 0.5 if left > 1e-9 * rec["yy"] else 0.0
            out.append([rec["vehicleId"], rec["vendor"], beta.tolist(), spread])
        return pd.DataFrame(out, columns=["vehicleId", "vendor", "beta", "spread"])

    models = moments.where(F.col("n") >= min_rows).groupBy("vehicleId", "vendor").applyInPandas(
        solve, "vehicleId string, vendor string, beta array<double>, spread double"
    )
    expected = F.col("beta")[0]
    for i, f in enumerate(features):
        expected = expected + F.col("beta")[i + 1] * F.col(f)
    scored = (
        rows.join(models, ["vehicleId", "vendor"], "left")
        .withColumn("expected", expected)
        .withColumn("residual", F.col(target) - F.col("expected"))
        .withColumn("z", F.when(F.col("spread") > 0, F.col("residual") / F.col("spread")).when(F.col("spread") == 0, F.lit(0.0)))
    )
    return scored.select(
        "vehicleId", "vendor", "dateTime", target, "expected", "residual", "z",
        (F.abs(F.col("z")) > F.lit(z_limit)).alias("is_anomaly"),
    )


def overheated_readings(readings: DataFrame, limit: float = 5.0) -> DataFrame:
    """Coolant readings far above what their machine shows when warm.

    A machine's usual warm range is learned from its median and upper quartile,
    which neither cold starts nor rare faults move. A reading is unusual when it
    lies over ``limit`` times their distance (at least 1 degree) above the median."""
    t = F.col("coolantTemperatureC")
    rows = readings.where(F.col("vehicleId").isNotNull() & F.col("dateTime").isNotNull() & t.isNotNull()).select("vehicleId", "dateTime", t)
    usual = rows.groupBy("vehicleId").agg(F.percentile_approx(t, [0.5, 0.75], 10_000).alias("_usual"))
    median, upper = F.get("_usual", F.lit(0)), F.get("_usual", F.lit(1))
    unusual = t > median + limit * F.greatest(upper - median, F.lit(1.0))
    return rows.join(usual, "vehicleId").select("vehicleId", "dateTime", unusual.alias("is_anomaly"))


# Work-mode thresholds: ground speed (km/h) that counts as moving, and mean
# moving speed from which a run is road transport.
MOVING_KPH = 1.0
ROAD_KPH = 20.0


def work_modes(combined: DataFrame, gap_s: int = 900) -> DataFrame:
    """Label each run as field work, road transport or idling.

    Per run: share of events moving, mean moving speed, share of events with
    the implement working (work switch on, or a rear hitch lowered below
    50 %) and share with the engine running. Idling: mostly standing with the
    engine on; road transport: fast moving without implement work; field
    work: the rest.
    """
    ev = combined.select(
        "vehicleId", "vendor", "timestamp", "dateTime", "gpsLongitude", "gpsLatitude",
        "wheelBasedVehicleSpeedKph", "engineSpeedRpm", "workOn", "hitchPositionRearPct",
    )
    s = sequence(ev, key="vehicleId", order=event_order(), buckets=event_buckets(), carry=["timestamp"],
                 starts=gap_starts("timestamp", gap_s))
    speed = F.col("wheelBasedVehicleSpeedKph")
    moving = speed > F.lit(MOVING_KPH)
    working = (F.col("workOn") > 0) | (F.col("hitchPositionRearPct") < 50)
    g = s.groupBy(KEY, "vehicleId", "session").agg(
        F.min_by("vendor", "seq").alias("vendor"),
        F.min_by("dateTime", "seq").alias("runStartDatetime"),
        F.max_by("dateTime", "seq").alias("runEndDatetime"),
        F.count(F.lit(1)).alias("events"),
        F.avg(moving.cast("double")).alias("moving_share"),
        F.avg(F.when(moving, speed)).alias("moving_speed_kph"),
        F.avg(working.cast("double")).alias("working_share"),
        F.avg((F.col("engineSpeedRpm") > 0).cast("double")).alias("engine_on_share"),
    )
    mode = (
        F.when(F.coalesce(F.col("moving_share"), F.lit(0.0)) < 0.2, F.lit("idling"))
        .when((F.col("moving_speed_kph") >= ROAD_KPH) & (F.coalesce(F.col("working_share"), F.lit(0.0)) < 0.3), F.lit("road_transport"))
        .otherwise(F.lit("field_work"))
    )
    return g.select(
        "vehicleId", "vendor", "runStartDatetime", "runEndDatetime", F.col("events").cast("long"),
        "moving_share", "moving_speed_kph", "working_share", "engine_on_share", mode.alias("mode"),
    )


FORECAST_ALPHA = 0.3


def fuel_forecast(daily_fuel: DataFrame, daily_distance: DataFrame, alpha: float = FORECAST_ALPHA) -> DataFrame:
    """Next-day fuel per Fendt machine: an exponentially weighted mean of its
    daily fuel (weight (1 - alpha)^age in days before its last day), plus the
    litres per kilometre over its history to relate fuel to work done."""
    km = daily_distance.where(F.col("vendor") == "fendt").groupBy("vehicleId", "date").agg(F.sum("km").alias("km"))
    f = daily_fuel.select(F.col("vehicleId").cast("string").alias("vehicleId"), "date", "fuel_l").join(
        km, ["vehicleId", "date"], "left"
    )
    last = f.groupBy("vehicleId").agg(F.max("date").alias("last_date"))
    w = f.join(last, "vehicleId").withColumn(
        "_w", F.pow(F.lit(1.0 - alpha), F.datediff("last_date", "date").cast("double"))
    )
    g = w.groupBy("vehicleId", "last_date").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        (F.sum(F.col("_w") * F.col("fuel_l")) / F.sum("_w")).alias("forecast_fuel_l"),
        F.avg("fuel_l").alias("mean_fuel_l"),
        (F.sum("fuel_l") / F.sum("km")).alias("l_per_km"),
    )
    return g.select(
        "vehicleId", "last_date", F.date_add("last_date", 1).alias("forecast_date"),
        "days", "forecast_fuel_l", "mean_fuel_l", "l_per_km",
    )


def forecast_backtest(daily_fuel: DataFrame) -> DataFrame:
    """Each day's fuel beside its forecast and the last known day's fuel.

    The forecast is the median of the machine's earlier days; days later than
    the forecast day have no part in it. A machine's first day has no row."""
    by_day = Window.partitionBy("vehicleId").orderBy("date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_fuel.where(F.col("date").isNotNull())
        .select(
            "vehicleId", "date", F.col("fuel_l").alias("actual_l"), F.lag("fuel_l").over(by_day).alias("last_l"),
            F.percentile("fuel_l", F.lit(0.5)).over(earlier).alias("forecast_l"), F.row_number().over(by_day).alias("_day"),
        )
        .where(F.col("_day") > 1)
        .drop("_day")
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Total absolute error of the forecast and of repeating the last known day."""
    return backtest.agg(*[F.sum(F.abs(F.col(c) - F.col("actual_l"))).alias(f"{c[:-2]}_error_l") for c in ("forecast_l", "last_l")])


# Largest number of vehicles whose centres are broadcast to the points.
CENTRE_ROWS = 250_000


def _nearest_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each point with the centre of its vehicle that is nearest along the
    ground; of equally near ones, the first. Whole batches are compared at once."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lon, lat = (np.radians(batch.column(c).to_numpy()) for c in ("lon", "lat"))
        centres = batch.column("c")
        sizes, flat = pc.list_value_length(centres).to_numpy(), centres.flatten()
        first = np.cumsum(sizes) - sizes
        ids, clon, clat = (flat.field(c).to_numpy() for c in ("id", "lon", "lat"))
        rlon, rlat = np.radians(clon), np.radians(clat)
        best, least = first.copy(), np.full(len(lon), np.inf)
        for i in range(sizes.max()):
            at = first + np.minimum(i, sizes - 1)
            # The haversine grows with the distance.
            h = np.sin((rlat[at] - lat) / 2) ** 2 + np.cos(lat) * np.cos(rlat[at]) * np.sin((rlon[at] - lon) / 2) ** 2
            nearer = h < least
            best[nearer], least[nearer] = at[nearer], h[nearer]
        kept = [batch.column(c) for c in ("vehicleId", "lon", "lat", "w")]
        yield pa.RecordBatch.from_arrays([*kept, *[pa.array(x[best]) for x in (ids, clon, clat)]], ["vehicleId", "lon", "lat", "w", "id", "clon", "clat"])


def kmeans_fields(combined: DataFrame, k: int = 4, iterations: int = 12) -> DataFrame:
    """Per-vehicle k-means of working positions (engine running, moving at
    field speed), by Lloyd iterations on DataFrames.

    Positions are reduced to distinct points with weights. Each vehicle's
    centres travel as one array column broadcast to the points (after a
    size check), so assignment needs no join on the vehicle key and a busy
    vehicle is spread over all tasks; centres are recomputed from weighted
    per-cluster sums, aggregated map-side. Initial centres: the k points of
    each vehicle with the smallest hash, a deterministic spread-out sample.
    """
    shared_root(combined.sparkSession)
    speed = F.col("wheelBasedVehicleSpeedKph")
    pts = (
        combined.where(
            F.col("gpsLongitude").isNotNull() & F.col("gpsLatitude").isNotNull()
            & (F.col("engineSpeedRpm") > 0) & speed.between(0.5, 20.0)
        )
        .groupBy("vehicleId", F.col("gpsLongitude").alias("lon"), F.col("gpsLatitude").alias("lat"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    # Every iteration reads the points again, which is fastest from columns.
    folder = fresh_folder(combined.sparkSession, "working-positions")
    pts.write.parquet(folder)
    pts = combined.sparkSession.read.schema(pts.schema).parquet(folder)
    rank = Window.partitionBy("vehicleId").orderBy(F.xxhash64("lon", "lat"), "lon", "lat")
    init = pts.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= k)
    centres = init.groupBy("vehicleId").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_r").alias("id"), "lon", "lat"))).alias("c")
    )

    def assign(points: DataFrame, cs: DataFrame) -> DataFrame:
        # one row of k centres per vehicle; broadcast for fleets up to CENTRE_ROWS vehicles
        j = points.join(lookup_side(cs, CENTRE_ROWS), "vehicleId")
        return j.mapInArrow(_nearest_centres, "vehicleId string, lon double, lat double, w double, id int, clon double, clat double")

    for _ in range(iterations):
        a = assign(pts, centres)
        centres = (
            a.groupBy("vehicleId", "id")
            .agg((F.sum(F.col("w") * F.col("lon")) / F.sum("w")).alias("lon"),
                 (F.sum(F.col("w") * F.col("lat")) / F.sum("w")).alias("lat"))
            .groupBy("vehicleId")
            .agg(F.array_sort(F.collect_list(F.struct("id", "lon", "lat"))).alias("c"))
            .checkpoint()
        )
    final = assign(pts, centres)
    return final.select(
        "vehicleId",
        F.col("lon").alias("gpsLongitude"),
        F.col("lat").alias("gpsLatitude"),
        F.col("w").cast("long").alias("points"),
        F.col("id").alias("field_id"),
        F.col("clon").alias("centre_lon"),
        F.col("clat").alias("centre_lat"),
        haversine_m(F.col("lon"), F.col("lat"), F.col("clon"), F.col("clat")).alias("distance_m"),
    )

