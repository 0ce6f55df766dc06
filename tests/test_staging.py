"""Staging, pivot, id mapping and unification on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telemetry_cases import T0
from furrow.operators import staging as st
from furrow.operators import unify as un
from furrow.schemas import FENDT_GPS_SCHEMA, FENDT_SIGNALS_SCHEMA, Signal, SignalCatalog

CATALOG = SignalCatalog(
    (
        Signal("TOTAL_VEHICLE_HOURS", "totalVehicleHours", "workingHours", 0),
        Signal("EngineSpeed", "engineSpeedRpm", "engineRpm", 1),
        Signal("FuelLevel", "fuelLevelPct", None, 2),
        Signal("TotalFuelUsed", "totalFuelUsedL", "fuelConsumptionLph", 3),
    )
)
MAPPING = "telemetryId string, wialonVehicleId bigint"


def doc(machine, readings):
    """readings: list of (type, value) at T0."""
    return (machine, len(readings), [(t, "g", "u", [(T0, v)]) for t, v in readings])


def pivot(spark, docs, fixes):
    d = spark.createDataFrame(docs, FENDT_SIGNALS_SCHEMA)
    g = spark.createDataFrame([(m, [(T0, lon, lat)]) for m, lon, lat in fixes], FENDT_GPS_SCHEMA)
    return st.pivot_signals(st.attach_gps(st.unnest_signals(d), st.unnest_route(g)), CATALOG).collect()


def test_normal_instant_sets_known_signals(spark):
    rows = pivot(spark, [doc(1, [("EngineSpeed", 1500.0), ("FuelLevel", 80.0)])], [(1, 15.0, 45.0)])
    assert len(rows) == 1
    r = rows[0]
    assert (r.engineSpeedRpm, r.fuelLevelPct, r.totalVehicleHours) == (1500.0, 80.0, None)
    assert r.dateTime == dt.datetime(2024, 1, 1)


def test_incomplete_fix_masks_every_signal(spark):
    no_fix = pivot(spark, [doc(1, [("EngineSpeed", 1500.0)])], [])
    assert no_fix[0].gpsLongitude is None and no_fix[0].engineSpeedRpm is None
    lon_only = pivot(spark, [doc(1, [("EngineSpeed", 1500.0)])], [(1, 15.0, None)])
    assert lon_only[0].gpsLongitude == 15.0 and lon_only[0].engineSpeedRpm is None
    lat_only = pivot(spark, [doc(1, [("EngineSpeed", 1500.0)])], [(1, None, 45.0)])
    assert lat_only[0].gpsLatitude is None and lat_only[0].engineSpeedRpm is None


def test_fix_only_and_null_reading_give_no_row(spark):
    assert pivot(spark, [(1, 0, [])], [(1, 15.0, 45.0)]) == []
    assert pivot(spark, [(1, 0, None)], [(1, 15.0, 45.0)]) == []
    assert pivot(spark, [doc(1, [("EngineSpeed", None)])], [(1, 15.0, 45.0)]) == []


def test_unknown_type_still_gives_a_row(spark):
    rows = pivot(spark, [doc(1, [("enginespeed", 1500.0)])], [(1, 15.0, 45.0)])
    assert len(rows) == 1 and rows[0].engineSpeedRpm is None and rows[0].gpsLatitude == 45.0


def test_repeated_readings_collapse_to_the_largest(spark):
    rows = pivot(
        spark,
        [doc(1, [("EngineSpeed", 1500.0), ("EngineSpeed", 1600.0), ("FuelLevel", 80.0), ("FuelLevel", 81.0)])],
        [(1, 15.0, 45.0), (1, 15.0, 45.0)],
    )
    assert len(rows) == 1 and rows[0].engineSpeedRpm == 1600.0 and rows[0].fuelLevelPct == 81.0


def claas_raw(spark, rows):
    """rows: (serial, parking status, fuel rate, dump date)."""
    data = []
    for serial, status, fuel, day in rows:
        data.append(
            (dt.datetime(2024, 1, 1, 0, 0, 10), serial, 15.0, 45.0, 100.0, 1500.0, 50.0, fuel, 10.0, 9.0,
             80.0, 0.0, 0.0, 3.0, 5.0, status, 0.0, "ON ", "off", day)
        )
    schema = (
        "DateTime timestamp, SerialNumber string, GpsLongitude double, GpsLatitude double, "
        "TotalWorkingHours double, Engine_rpm double, EngineLoad double, FuelConsumption_l_h double, "
        "SpeedGearbox_km_h double, SpeedRadar_km_h double, TempCoolant_C double, PtoFront_rpm double, "
        "PtoRear_rpm double, GearShift double, TempAmbient_C double, ParkingBreakStatus double, "
        "DifferentialLockStatus double, AllWheelDriveStatus string, CreeperStatus string, dump_date date"
    )
    return spark.createDataFrame(data, schema)


def test_status_codes_round_half_away_from_zero(spark):
    day = dt.date(2024, 1, 1)
    raw = claas_raw(spark, [("A", v, 1.0, day) for v in (0.4, 1.5, 2.5, -0.5, None)])
    got = [r.parkingBreakStatus for r in st.normalize_claas(raw).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [-1, 0, 2, 3, None]
    assert st.normalize_claas(raw).first().vehicleAllWheelDriveStatus == "ON "


def test_claas_fuel_rate_lands_in_total_fuel_used(spark):
    day = dt.date(2024, 1, 1)
    staged = st.stage_claas(claas_raw(spark, [("A", 1.0, 12.5, day)]), spark.createDataFrame([], MAPPING))
    u = un.harmonize_claas(staged, CATALOG).first()
    assert u.totalFuelUsedL == 12.5 and u.fuelLevelPct is None and u.vendor == "claas"
    assert u.timestamp == T0 + 10


def test_mapping_keeps_unmapped_and_duplicates_listed_ids(spark):
    day = dt.date(2024, 1, 1)
    raw = claas_raw(spark, [("A", 1.0, 1.0, day), ("B", 1.0, 1.0, day), (None, 1.0, 1.0, day), ("a", 1.0, 1.0, day)])
    mapping = spark.createDataFrame([("A", 10), ("A", 11), ("B", 20), (None, 30)], MAPPING)
    got = st.stage_claas(raw, mapping).groupBy("vehicleId").agg(F.collect_list("wialonVehicleId").alias("t")).collect()
    by = {r.vehicleId: sorted(r.t) for r in got}
    assert by == {"A": [10, 11], "B": [20], None: [], "a": []}


def test_tracker_enrichment_is_exact_instant_and_keeps_repeats(spark):
    u = spark.createDataFrame(
        [("A", 1, dt.datetime(2024, 1, 1, 0, 0, 10)), ("B", 1, dt.datetime(2024, 1, 1, 0, 0, 10)),
         ("C", 2, dt.datetime(2024, 1, 1, 0, 0, 10)), ("D", None, dt.datetime(2024, 1, 1, 0, 0, 10))],
        "vehicleId string, wialonVehicleId bigint, dateTime timestamp",
    )
    for c in ["timestamp", "gpsLongitude", "gpsLatitude", "vendor", *CATALOG.columns]:
        u = u.withColumn(c, F.lit(None).cast("string" if c == "vendor" else ("bigint" if c == "timestamp" else "double")))
    w = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 0, 0, 10), 7, 1.0, 2.0, 3.0, 4.0, 5.0),
         (1, dt.datetime(2024, 1, 1, 0, 0, 10), 7, 1.0, 2.0, 3.0, 4.0, 5.0),
         (2, dt.datetime(2024, 1, 1, 0, 0, 11), 8, 1.0, 2.0, 3.0, 4.0, 5.0)],
        "vehicleId bigint, dateTime timestamp, driverId bigint, gpsLongitude double, gpsLatitude double, "
        "vehicleSpeed double, vehicleAltitude double, vehicleCourse double",
    )
    got = un.enrich_with_tracker(u, w, CATALOG).groupBy("vehicleId").agg(
        F.count(F.lit(1)).alias("n"), F.max("driverId").alias("d")
    ).collect()
    by = {r.vehicleId: (r.n, r.d) for r in got}
    assert by == {"A": (2, 7), "B": (2, 7), "C": (1, None), "D": (1, None)}
