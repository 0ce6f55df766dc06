"""Tables that the publishing jobs write, and marks of tables without times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.operators.models import COOLANT_FEATURES, coolant_anomalies
from furrow.plans import refresh
from furrow.plans.store import TableStore

SF = "sf0.001"


def test_a_table_with_only_null_times_is_not_a_first_build(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert refresh.mark_micros(store, "stg_claas") is None
    store.replace(spark.createDataFrame([("a", None)], "vehicleId string, dateTime timestamp"), "stg_claas")
    store.replace(spark.createDataFrame([("a", None)], "vehicleId string, timestamp long"), "stg_fendt")
    late = spark.createDataFrame([(dt.datetime(2026, 4, 1), 1775000000)], "dateTime timestamp, timestamp long")
    assert refresh._after(late, "dateTime", refresh.mark_micros(store, "stg_claas")).isEmpty()
    assert refresh._after(late, "timestamp", refresh.mark_micros(store, "stg_fendt"), True).isEmpty()


def test_coolant_model_returns_every_reading_and_finds_a_fault(spark):
    # Made-up machine: coolant follows engine speed and load, but for one reading.
    rows = [("a", "claas", i, 60 + 0.01 * (1000 + 37 * i % 900) + 0.1 * (i * 13 % 50) + 0.2 * (i % 3) + (25 if i == 77 else 0),
             float(1000 + 37 * i % 900), 5.0, None if i % 4 else 20.0, float(i * 13 % 50)) for i in range(200)]
    rows += [("b", "claas", i, 80.0, 1500.0, None, None, None) for i in range(5)] + [(None, "fendt", 0, 90.0, 1.0, 1.0, 1.0, 1.0)]
    columns = ", ".join(f"{c} double" for c in ("coolantTemperatureC", *COOLANT_FEATURES))
    found = coolant_anomalies(spark.createDataFrame(rows, f"vehicleId string, vendor string, dateTime long, {columns}"))
    assert found.count() == 206
    assert [r.dateTime for r in found.where("is_anomaly").collect()] == [77]
    assert found.where(F.col("is_anomaly").isNull()).count() == 6
