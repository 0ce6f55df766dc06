"""Repairs of stored tables: late rows, and a corrected vehicle-to-tracker mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import id_to_string
from furrow.operators import staging as st
from furrow.plans.refresh import STAGING_TABLES, rebuild_outputs
from furrow.plans.store import TableStore
from furrow.plans.telemetry import build_staged
from furrow.session import shared_root
from furrow.sources.raw import RawLayer


def _differences(stored: DataFrame, complete: DataFrame) -> DataFrame:
    """Rows that the tables hold unequally often, with ``_times``: how many copies
    ``stored`` lacks, or has too many if negative. Each table is shuffled once."""
    counted = complete.withColumn("_times", F.lit(1)).unionByName(stored.withColumn("_times", F.lit(-1)))
    return counted.groupBy(*stored.columns).agg(F.sum("_times").alias("_times")).where(F.col("_times") != 0)


def _copies(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as often as ``times`` says, and not at all below 1."""
    repeated = F.explode(F.array_repeat(F.lit(0), times.cast("int")))
    return rows.withColumn("_copy", repeated).drop("_copy", "_times")


def backfill_late_rows(raw: RawLayer, store: TableStore) -> bool:
    """Bring all tables to what every dump together gives; True if any row was missing.

    Missing rows are appended. Rows that are no longer right, such as Fendt
    instants staged before all their readings came, are replaced. Complete rows
    stay, and a second repair finds nothing to do."""
    shared_root(store.spark)
    staged = build_staged(raw)
    repaired = False
    for name, complete in zip(STAGING_TABLES, (staged.claas, staged.wialon, staged.fendt)):
        stored = store.read(name)
        if stored is None:
            store.replace(complete, name)
            repaired = True
            continue
        complete = complete.select(*stored.columns)
        unequal = _differences(stored, complete).checkpoint()
        missing, outdated = _copies(unequal, F.col("_times")), _copies(unequal, -F.col("_times"))
        if not outdated.isEmpty():
            store.replace(stored.exceptAll(outdated).unionByName(missing), name)
        elif not missing.isEmpty():
            store.append(missing, name)
        else:
            continue
        repaired = True
    if repaired:
        rebuild_outputs(raw, store)
    return repaired


def _trackers(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("_id").agg(F.array_sort(F.collect_set("wialonVehicleId")).alias(name))


def remap_history(raw: RawLayer, store: TableStore, before: DataFrame, after: DataFrame) -> DataFrame:
    """Replace mapping ``before`` by ``after`` in all stored tables, without reading dumps.

    Only vehicles whose trackers changed get new staged rows: their rows are
    reduced to one per original reading and matched again. Returns those
    vehicles with their trackers and their rows in ``combined``."""
    shared_root(store.spark)
    old, new = (m.where(F.col("telemetryId").isNotNull()).withColumnRenamed("telemetryId", "_id") for m in (before, after))
    none = F.array().cast("array<bigint>")
    changed = (
        _trackers(old, "trackers_before").join(_trackers(new, "trackers_after"), "_id", "full")
        .select("_id", F.coalesce("trackers_before", none).alias("trackers_before"), F.coalesce("trackers_after", none).alias("trackers_after"))
        .where(F.col("trackers_before") != F.col("trackers_after"))
    )
    # A pair listed twice doubled its rows.
    listed = old.groupBy("_id", F.col("wialonVehicleId").alias("_kept")).agg(F.count(F.lit(1)).alias("_copies"))
    changed = changed.withColumn("_kept", F.get("trackers_before", F.lit(0))).join(listed, ["_id", "_kept"], "left").checkpoint()

    moved = []
    for name, vendor in (("stg_claas", "claas"), ("stg_fendt", "fendt")):
        stored = store.read(name)
        own_id = id_to_string(F.col("vehicleId"))
        rows = stored.withColumn("_id", own_id)
        affected = rows.join(changed.select("_id", "_kept", "_copies"), "_id").where(F.col("wialonVehicleId").eqNullSafe(F.col("_kept")))
        readings = [c for c in stored.columns if c != "wialonVehicleId"]
        single = affected.groupBy(*readings, "_copies").agg(F.count(F.lit(1)).alias("_n"))
        times = (F.col("_n") / F.coalesce("_copies", F.lit(1))).cast("int")
        single = single.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*readings)
        matched = st.map_ids(single, after, own_id).select(*stored.columns)
        moved.append(rows.select("_id").distinct().join(changed, "_id", "left_semi").withColumn("vendor", F.lit(vendor)))
        store.replace(rows.join(changed, "_id", "left_anti").select(*stored.columns).unionByName(matched), name)

    earlier = store.read("combined")
    rebuild_outputs(raw, store)
    out = moved[0].unionByName(moved[1]).join(changed, "_id")
    for combined, count in ((earlier, "rows_before"), (store.read("combined"), "rows_after")):
        counts = combined.groupBy("vendor", F.col("vehicleId").alias("_id")).agg(F.count(F.lit(1)).alias(count))
        out = out.join(counts, ["vendor", "_id"], "left")
    return out.select(
        "vendor", F.col("_id").alias("vehicleId"), "trackers_before", "trackers_after",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_after")],
    )
