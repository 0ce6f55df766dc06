"""Audits of the raw dumps: records, marks, lateness, repeats and bad rows.

A *record* is the unit each feed delivers: a Claas row, a tracker row, one
Fendt reading (an element of ``datas.values``) or one Fendt fix (an element of
``route``). Every record carries its feed, dump day, vehicle and event time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.joins import lookup_side
from furrow.schemas import CLAAS_RAW_COLUMNS, WIALON_RAW_COLUMNS
from furrow.sources.raw import RawLayer, lookback_window

FEEDS = ("claas", "wialon", "fendt_signals", "fendt_gps")

# Feed -> staging table whose high-water mark gates it.
GATE_TABLES = {
    "claas": "stg_claas",
    "wialon": "stg_wialon",
    "fendt_signals": "stg_fendt",
    "fendt_gps": "stg_fendt",
}

# Characters trimmed from free text: white space and Unicode separators
# (U+00A0 no-break space included).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def all_readings(docs: DataFrame) -> DataFrame:
    """Every element of ``datas.values`` with its document's machine and dump day,
    NULL values included."""
    series = docs.select("machineId", "dump_date", F.explode("datas").alias("d"))
    return series.select(
        "machineId",
        "dump_date",
        F.col("d.type").alias("type"),
        F.explode("d.values").alias("r"),
    ).select(
        "machineId",
        "dump_date",
        "type",
        F.col("r.timestamp").alias("timestamp"),
        F.col("r.value").alias("value"),
    )


def all_fixes(docs: DataFrame) -> DataFrame:
    return docs.select("machineId", "dump_date", F.explode("route").alias("f")).select(
        "machineId",
        "dump_date",
        F.col("f.t").alias("t"),
        F.col("f.lng").alias("lng"),
        F.col("f.lat").alias("lat"),
    )


def records(raw: RawLayer, readings_with_null_values: bool = False) -> DataFrame:
    """All records of all feeds: feed, dump_date, vehicle (text), time (instant)."""
    claas = raw.claas.select(
        F.lit("claas").alias("feed"),
        "dump_date",
        F.col("SerialNumber").alias("vehicle"),
        F.col("DateTime").alias("time"),
    )
    wialon = raw.wialon.select(
        F.lit("wialon").alias("feed"),
        "dump_date",
        F.col("unit_id").cast("string").alias("vehicle"),
        F.col("dateTime").alias("time"),
    )
    readings = all_readings(raw.fendt_signals)
    if not readings_with_null_values:
        readings = readings.where(F.col("value").isNotNull())
    sig = readings.select(
        F.lit("fendt_signals").alias("feed"),
        "dump_date",
        F.col("machineId").cast("string").alias("vehicle"),
        F.timestamp_seconds("timestamp").alias("time"),
    )
    gps = all_fixes(raw.fendt_gps).select(
        F.lit("fendt_gps").alias("feed"),
        "dump_date",
        F.col("machineId").cast("string").alias("vehicle"),
        F.timestamp_seconds("t").alias("time"),
    )
    return claas.unionByName(wialon).unionByName(sig).unionByName(gps)


def _gates(spark) -> DataFrame:
    return spark.createDataFrame(list(GATE_TABLES.items()), "feed string, table_name string")


def after_high_water(
    recs: DataFrame, marks: DataFrame, as_of: str | dt.date, n: int = 3
) -> DataFrame:
    """Per feed and dump day of the lookback window: records a normal run
    admits (time strictly after the gating mark) and records it drops.

    ``marks`` is (table_name, mark) as from the high-water-mark job; a NULL or
    missing mark means a first build, which admits everything.
    """
    start, end = lookback_window(as_of, n)
    gate = lookup_side(_gates(recs.sparkSession).join(marks, "table_name", "left"))
    r = recs.where(F.col("dump_date").between(F.lit(start), F.lit(end))).join(gate, "feed", "left")
    passing = F.col("mark").isNull() | (F.col("time").isNotNull() & (F.col("time") > F.col("mark")))
    return r.groupBy("feed", "dump_date").agg(
        F.sum(passing.cast("long")).alias("passing"),
        F.sum((~passing).cast("long")).alias("dropped"),
    )


def late_row_loss(recs_nonnull: DataFrame) -> DataFrame:
    """Records a day-by-day replay of the normal run never stages.

    The replay's mark before day d is the largest event time staged so far.
    Each run stages the window's records past the mark, so the mark before d
    equals the largest time among gating records of all earlier dump days,
    and a record dumped on day d is admitted exactly when its time is past
    that mark (later runs only see larger marks). While no mark exists, runs
    are first builds and admit everything. Fendt readings and fixes are gated
    by the readings' times, the only ones that create staging rows.

    This needs one small per-day table and a running max, not 30 replays.
    """
    gate_of = F.when(F.col("feed").startswith("fendt"), F.lit("stg_fendt")).otherwise(
        F.concat(F.lit("stg_"), F.col("feed"))
    )
    r = recs_nonnull.withColumn("gate", gate_of)
    contributes = F.col("feed") != F.lit("fendt_gps")
    per_day = r.groupBy("gate", "dump_date").agg(
        F.max(F.when(contributes, F.col("time"))).alias("day_max")
    )
    w = Window.partitionBy("gate").orderBy("dump_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = lookup_side(per_day.withColumn("mark", F.max("day_max").over(w)).drop("day_max"))
    j = r.join(marks, ["gate", "dump_date"], "left")
    admitted = F.col("mark").isNull() | (F.col("time").isNotNull() & (F.col("time") > F.col("mark")))
    return (
        j.where(~admitted)
        .groupBy("feed", "dump_date")
        .agg(F.count(F.lit(1)).alias("lost_records"))
    )


def recent_dump_counts(raw: RawLayer, as_of: str | dt.date | None, n: int = 3) -> DataFrame:
    """Records per feed and dump day of the lookback window (rows for flat
    feeds, documents for the Fendt feeds). ``as_of=None`` takes every day."""
    parts = []
    for feed in FEEDS:
        df = raw.feed(feed)
        if as_of is not None:
            start, end = lookback_window(as_of, n)
            df = df.where(F.col("dump_date").between(F.lit(start), F.lit(end)))
        parts.append(
            df.groupBy("dump_date").agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(feed).alias("feed"), "dump_date", "records"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality(df: DataFrame, feed: str, fields: list[str], vehicle: Column, time: Column) -> DataFrame:
    """records, duplicate_records, null_key_records, late_records per dump day.

    Duplicates are counted in two aggregation steps: identical records
    collapse into one row with a count (map-side first), then days sum up.
    """
    keyed = df.select(
        "dump_date",
        *fields,
        (vehicle.isNull() | time.isNull()).cast("long").alias("_nullkey"),
        (time.isNotNull() & (F.to_date(time) < F.col("dump_date"))).cast("long").alias("_late"),
    )
    groups = keyed.groupBy("dump_date", *fields).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_nullkey").alias("_nullkey"),
        F.sum("_late").alias("_late"),
    )
    return groups.groupBy("dump_date").agg(
        F.sum("_n").alias("records"),
        (F.sum("_n") - F.count(F.lit(1))).alias("duplicate_records"),
        F.sum("_nullkey").alias("null_key_records"),
        F.sum("_late").alias("late_records"),
    ).select(
        F.lit(feed).alias("feed"),
        "dump_date",
        F.col("records").cast("long"),
        F.col("duplicate_records").cast("long"),
        F.col("null_key_records").cast("long"),
        F.col("late_records").cast("long"),
    )


def dump_quality_report(raw: RawLayer) -> DataFrame:
    claas = _quality(
        raw.claas,
        "claas",
        [n for n, _ in CLAAS_RAW_COLUMNS],
        F.col("SerialNumber"),
        F.col("DateTime"),
    )
    wialon = _quality(
        raw.wialon, "wialon", [n for n, _ in WIALON_RAW_COLUMNS], F.col("unit_id"), F.col("dateTime")
    )
    readings = all_readings(raw.fendt_signals).withColumn(
        "_time", F.timestamp_seconds("timestamp")
    )
    sig = _quality(
        readings,
        "fendt_signals",
        ["machineId", "type", "timestamp", "value"],
        F.col("machineId"),
        F.col("_time"),
    )
    fixes = all_fixes(raw.fendt_gps).withColumn("_time", F.timestamp_seconds("t"))
    gps = _quality(fixes, "fendt_gps", ["machineId", "t", "lng", "lat"], F.col("machineId"), F.col("_time"))
    return claas.unionByName(wialon).unionByName(sig).unionByName(gps)


def duplicate_claas_rows(claas_raw: DataFrame) -> DataFrame:
    """Groups of Claas rows equal in all 19 raw columns, with two or more copies."""
    fields = [n for n, _ in CLAAS_RAW_COLUMNS]
    g = claas_raw.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("dump_date").alias("dump_days"),
        F.min("dump_date").alias("first_dump"),
        F.max("dump_date").alias("last_dump"),
    )
    return g.where(F.col("copies") >= 2).select(
        "SerialNumber",
        "DateTime",
        F.col("copies").cast("long"),
        F.col("dump_days").cast("long"),
        "first_dump",
        "last_dump",
    )


def late_arrivals(recs_all: DataFrame) -> DataFrame:
    """Records per feed by days between event date (UTC) and dump date."""
    return (
        recs_all.where(F.col("time").isNotNull())
        .select("feed", F.datediff("dump_date", F.to_date("time")).alias("lateness_days"))
        .groupBy("feed", "lateness_days")
        .agg(F.count(F.lit(1)).alias("records"))
    )


# Quarantine reasons, in the order the checks run.
QUARANTINE_REASONS = ("null_serial", "null_time", "time_out_of_range", "bad_coordinates", "null_island")
EARLIEST_VALID_TIME = "2020-01-01 00:00:00"


def claas_reject_reason(earliest: str = EARLIEST_VALID_TIME) -> Column:
    """The first failing check of a raw Claas row, NULL when it passes all."""
    serial = F.col("SerialNumber")
    t = F.col("DateTime")
    lon, lat = F.col("GpsLongitude"), F.col("GpsLatitude")
    day_end = F.to_timestamp(F.date_add(F.col("dump_date"), 1))
    return (
        F.when(serial.isNull() | (trim_space(serial) == F.lit("")), F.lit("null_serial"))
        .when(t.isNull(), F.lit("null_time"))
        .when((t < F.to_timestamp(F.lit(earliest))) | (t >= day_end), F.lit("time_out_of_range"))
        .when(
            (lat.isNotNull() & ((lat < -90.0) | (lat > 90.0)))
            | (lon.isNotNull() & ((lon < -180.0) | (lon > 180.0))),
            F.lit("bad_coordinates"),
        )
        .when((lon == 0.0) & (lat == 0.0), F.lit("null_island"))
    )


def validate_claas(claas_raw: DataFrame) -> DataFrame:
    """Raw Claas rows with a ``reason`` column (NULL for valid rows)."""
    return claas_raw.withColumn("reason", claas_reject_reason())


def gps_quality(unioned: DataFrame) -> DataFrame:
    lon, lat = F.col("gpsLongitude"), F.col("gpsLatitude")
    none = lon.isNull() & lat.isNull()
    partial = lon.isNull() != lat.isNull()
    island = (lon == 0.0) & (lat == 0.0)
    complete = lon.isNotNull() & lat.isNotNull() & ~island
    g = unioned.groupBy("vendor", "vehicleId").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(none.cast("long")).alias("no_fix"),
        F.sum(partial.cast("long")).alias("partial_fix"),
        F.sum(F.coalesce(island, F.lit(False)).cast("long")).alias("null_island"),
        F.sum(F.coalesce(complete, F.lit(False)).cast("long")).alias("complete"),
    )
    return g.withColumn("complete_share", F.col("complete") / F.col("records")).select(
        "vendor",
        "vehicleId",
        F.col("records").cast("long"),
        F.col("no_fix").cast("long"),
        F.col("partial_fix").cast("long"),
        F.col("null_island").cast("long"),
        F.col("complete").cast("long"),
        "complete_share",
    )


def fendt_document_checks(docs: DataFrame) -> DataFrame:
    """Documents per dump day and problem; one document may have several."""
    elements = F.aggregate(
        F.coalesce(F.col("datas"), F.array()),
        F.lit(0).cast("long"),
        lambda acc, d: acc + F.coalesce(F.size(d["values"]), F.lit(0)).cast("long"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("machineId").isNull(), F.lit("null_machine")),
            F.when(F.col("datas").isNull(), F.lit("null_datas")),
            F.when(F.size("datas") == 0, F.lit("empty_datas")),
            F.when(F.col("count").isNull(), F.lit("null_count")),
            F.when(F.col("count").isNotNull() & (F.col("count") != elements), F.lit("count_mismatch")),
        )
    )
    per_doc = (
        docs.select("dump_date", F.explode(problems).alias("problem"))
        .groupBy("dump_date", "problem")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    repeats = (
        docs.groupBy("dump_date", "machineId", "count", "datas")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("dump_date")
        .agg(F.sum(F.col("_n") - 1).alias("documents"))
        .select("dump_date", F.lit("repeated_document").alias("problem"), "documents")
    )
    return per_doc.unionByName(repeats).select(
        "dump_date", "problem", F.col("documents").cast("long")
    )


def serial_number_variants(claas_raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Serial numbers written several ways (case or surrounding space)."""
    variants = (
        claas_raw.where(F.col("SerialNumber").isNotNull())
        .groupBy(F.col("SerialNumber").alias("variant"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", F.upper(trim_space(F.col("variant"))))
    )
    w = Window.partitionBy("canonical")
    multi = variants.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= 2)
    ids = lookup_side(
        mapping.where(F.col("telemetryId").isNotNull())
        .select(F.col("telemetryId").alias("_tid"))
        .distinct()
    )
    return multi.join(ids, multi["variant"] == ids["_tid"], "left").select(
        "variant",
        "canonical",
        F.col("rows").cast("long"),
        F.col("_tid").isNotNull().alias("mapped"),
    )


def status_text_profile(claas_raw: DataFrame) -> DataFrame:
    pairs = F.explode(
        F.array(
            F.struct(F.lit("AllWheelDriveStatus").alias("column_name"), F.col("AllWheelDriveStatus").alias("value")),
            F.struct(F.lit("CreeperStatus").alias("column_name"), F.col("CreeperStatus").alias("value")),
        )
    )
    long = claas_raw.select(pairs.alias("p")).select("p.column_name", "p.value")
    g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    norm = F.upper(trim_space(F.col("value")))
    return g.select(
        "column_name",
        "value",
        F.col("rows").cast("long"),
        F.when(norm != F.lit(""), norm).alias("normalized"),
        F.length("value").cast("int").alias("length"),
    )


def signal_coverage(docs: DataFrame, catalog_types: DataFrame) -> DataFrame:
    r = all_readings(docs)
    g = r.groupBy("machineId", "type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("value").isNull().cast("long")).alias("null_values"),
        F.min("timestamp").alias("_lo"),
        F.max("timestamp").alias("_hi"),
    )
    known = lookup_side(catalog_types.select(F.col("type").alias("_ct")).distinct())
    return g.join(known, g["type"] == known["_ct"], "left").select(
        "machineId",
        "type",
        F.col("readings").cast("long"),
        F.col("null_values").cast("long"),
        F.timestamp_seconds("_lo").alias("first_seen"),
        F.timestamp_seconds("_hi").alias("last_seen"),
        F.col("_ct").isNotNull().alias("in_catalog"),
    )


def unknown_signal_types(docs: DataFrame, catalog_types: DataFrame) -> DataFrame:
    series = docs.select("machineId", F.explode("datas").alias("d")).select(
        "machineId",
        F.col("d.type").alias("type"),
        F.coalesce(F.size("d.values"), F.lit(0)).cast("long").alias("n"),
    )
    known = lookup_side(catalog_types.select("type").distinct())
    unknown = series.join(known, "type", "left_anti")
    g = unknown.groupBy("type").agg(
        F.countDistinct("machineId").alias("machines"), F.sum("n").alias("readings")
    )
    cat = lookup_side(
        catalog_types.select(
            F.col("type").alias("catalog_match"),
            F.lower(trim_space(F.col("type"))).alias("_folded"),
        )
    )
    return g.join(cat, F.lower(trim_space(g["type"])) == cat["_folded"], "left").select(
        "type",
        F.col("machines").cast("long"),
        F.col("readings").cast("long"),
        "catalog_match",
    )


def unmapped_vehicles(claas_raw: DataFrame, docs: DataFrame, mapping: DataFrame) -> DataFrame:
    ids = lookup_side(
        mapping.where(F.col("telemetryId").isNotNull()).select(F.col("telemetryId").alias("_tid")).distinct()
    )
    claas = claas_raw.where(F.col("SerialNumber").isNotNull()).groupBy(
        F.col("SerialNumber").alias("vehicleId")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("DateTime").alias("first_seen"),
        F.max("DateTime").alias("last_seen"),
    ).withColumn("vendor", F.lit("claas"))
    machines = docs.where(F.col("machineId").isNotNull()).select(
        F.col("machineId").cast("string").alias("vehicleId")
    ).distinct()
    readings = (
        all_readings(docs.where(F.col("machineId").isNotNull()))
        .where(F.col("value").isNotNull())
        .groupBy(F.col("machineId").cast("string").alias("vehicleId"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.timestamp_seconds(F.min("timestamp")).alias("first_seen"),
            F.timestamp_seconds(F.max("timestamp")).alias("last_seen"),
        )
    )
    fendt = machines.join(readings, "vehicleId", "left").select(
        "vehicleId",
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
        "first_seen",
        "last_seen",
        F.lit("fendt").alias("vendor"),
    )
    both = claas.unionByName(fendt)
    return both.join(ids, both["vehicleId"] == ids["_tid"], "left_anti").select(
        "vendor", "vehicleId", F.col("records").cast("long"), "first_seen", "last_seen"
    )


def shared_trackers(mapping: DataFrame) -> DataFrame:
    m = mapping.where(F.col("telemetryId").isNotNull()).select("telemetryId", "wialonVehicleId").distinct()
    trackers = (
        m.groupBy("wialonVehicleId")
        .agg(F.array_sort(F.collect_set("telemetryId")).alias("linked"))
        .where(F.size("linked") >= 2)
        .select(
            F.lit("tracker_shared").alias("kind"),
            F.col("wialonVehicleId").cast("string").alias("id"),
            "linked",
        )
    )
    vehicles = (
        m.groupBy("telemetryId")
        .agg(F.array_sort(F.collect_set(F.col("wialonVehicleId").cast("string"))).alias("linked"))
        .where(F.size("linked") >= 2)
        .select(F.lit("vehicle_multi").alias("kind"), F.col("telemetryId").alias("id"), "linked")
    )
    return trackers.unionByName(vehicles).select(
        "kind", "id", F.size("linked").cast("long").alias("linked_count"), "linked"
    )
