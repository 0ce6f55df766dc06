"""Staging transforms: from raw dumps to one typed table per source.

Claas and tracker rows are flat and only renamed and cast. Fendt documents are
unnested twice (documents -> signal series -> readings), joined to the GPS fix
of the same machine and second, and pivoted from long to wide with one
conditional aggregate per catalog signal, which plans as a single exchange
instead of one self-join per signal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import epoch_to_timestamp, id_to_string, status_to_int
from furrow.operators.joins import lookup_side
from furrow.schemas import (
    CLAAS_STAGING,
    CLAAS_STATUS_COLUMNS,
    WIALON_STAGING,
    SignalCatalog,
    stg_claas_columns,
    stg_fendt_columns,
)


def normalize_claas(raw: DataFrame) -> DataFrame:
    """Rename raw Claas columns to staging names; round the status codes."""
    cols = []
    for staged, raw_name in CLAAS_STAGING:
        c = F.col(raw_name)
        if staged in CLAAS_STATUS_COLUMNS:
            c = status_to_int(c)
        cols.append(c.alias(staged))
    return raw.select(*cols)


def normalize_wialon(raw: DataFrame) -> DataFrame:
    """Keep the eight tracker columns the project uses, under staging names."""
    return raw.select(*[F.col(r).alias(s) for s, r in WIALON_STAGING])


def project_signal_documents(docs: DataFrame) -> DataFrame:
    """The fields of a signal document the pipeline reads."""
    return docs.select("machineId", "count", "datas")


def project_route_documents(docs: DataFrame) -> DataFrame:
    return docs.select("machineId", "route")


def drop_null_readings(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("value").isNotNull())


def distinct_instants(readings: DataFrame) -> DataFrame:
    """The rows a pivot produces: distinct machine, second and position."""
    return readings.select("vehicleId", "timestamp", "gpsLongitude", "gpsLatitude").distinct()


def unnest_signals(docs: DataFrame) -> DataFrame:
    """One row per non-null reading: machine, type, group, unit, time, value.

    ``explode`` (not ``explode_outer``): an empty or NULL ``datas`` gives no row.
    """
    series = docs.select(
        F.col("machineId").alias("vehicleId"), F.explode("datas").alias("d")
    )
    readings = series.select(
        "vehicleId",
        F.col("d.type").alias("type"),
        F.col("d.signalGroup").alias("signalGroup"),
        F.col("d.unit").alias("unit"),
        F.explode("d.values").alias("r"),
    )
    return drop_null_readings(
        readings.select(
            "vehicleId",
            "type",
            "signalGroup",
            "unit",
            F.col("r.timestamp").alias("timestamp"),
            epoch_to_timestamp(F.col("r.timestamp")).alias("dateTime"),
            F.col("r.value").alias("value"),
        )
    )


def unnest_route(docs: DataFrame) -> DataFrame:
    """One row per GPS fix of a route document."""
    return docs.select(
        F.col("machineId").alias("vehicleId"), F.explode("route").alias("f")
    ).select(
        "vehicleId",
        F.col("f.t").alias("timestamp"),
        F.col("f.lng").alias("gpsLongitude"),
        F.col("f.lat").alias("gpsLatitude"),
    )


def usable_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes that can attach to a reading: a longitude is present; no repeats.

    Partitioned by (machine, second) before the dedup, so the dedup and the
    join with the readings share one exchange of the fixes.
    """
    return (
        fixes.where(F.col("gpsLongitude").isNotNull())
        .select("vehicleId", "timestamp", "gpsLongitude", "gpsLatitude")
        .repartition("vehicleId", "timestamp")
        .distinct()
    )


def attach_gps(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Left-join each reading to the fixes of the same machine and second.

    The key is (machine, second), so even a machine that sends a third of all
    readings spreads over many join partitions.
    """
    return readings.select("vehicleId", "type", "timestamp", "value").join(
        usable_fixes(fixes), ["vehicleId", "timestamp"], "left"
    )


def _complete_fix() -> Column:
    return F.col("gpsLongitude").isNotNull() & F.col("gpsLatitude").isNotNull()


def pivot_signals(
    readings: DataFrame, catalog: SignalCatalog, mask_incomplete: bool = True
) -> DataFrame:
    """Long readings with positions to one wide row per machine, second and position.

    Each catalog column holds the largest reading of exactly that type (case
    matters). Instants whose readings are all of unknown types still get a row.
    With ``mask_incomplete`` every signal is NULL unless both coordinates are
    present, which is what the published staging table carries.
    """
    aggs = [
        F.max(F.when(F.col("type") == F.lit(s.type), F.col("value"))).alias(s.column)
        for s in catalog.signals
    ]
    wide = readings.groupBy("vehicleId", "timestamp", "gpsLongitude", "gpsLatitude").agg(*aggs)
    signals = [
        (F.when(_complete_fix(), F.col(c)) if mask_incomplete else F.col(c)).alias(c)
        for c in catalog.columns
    ]
    return wide.select(
        "vehicleId",
        "timestamp",
        epoch_to_timestamp(F.col("timestamp")).alias("dateTime"),
        "gpsLongitude",
        "gpsLatitude",
        *signals,
    )


_LOOKUP_COLUMNS = ["telemetryId", "wialonVehicleId"]


def mapping_lookup(mapping: DataFrame) -> DataFrame:
    """The id mapping as a lookup table, broadcast after a row-count check.

    A frame that already is such a lookup is returned as it is, so a job that
    stages several feeds checks the mapping once.
    """
    if getattr(mapping, "_furrow_lookup", False):
        return mapping
    lookup = lookup_side(mapping.select(*_LOOKUP_COLUMNS))
    lookup._furrow_lookup = True
    return lookup


def map_ids(df: DataFrame, mapping: DataFrame, id_text: Column) -> DataFrame:
    """Left lookup of ``wialonVehicleId`` by exact text of the maker id.

    An id listed twice gives two rows; an unmatched or NULL id gives one row
    with a NULL tracker.
    """
    m = mapping_lookup(mapping)
    return df.join(m, id_text == m["telemetryId"], "left").drop("telemetryId")


def stage_claas(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Normalized Claas rows with their tracker id, in staging column order."""
    normalized = normalize_claas(raw)
    return map_ids(normalized, mapping, normalized["vehicleId"]).select(*stg_claas_columns())


def stage_wialon(raw: DataFrame) -> DataFrame:
    return normalize_wialon(raw)


def stage_fendt(
    signals: DataFrame,
    fixes: DataFrame,
    mapping: DataFrame,
    catalog: SignalCatalog,
) -> DataFrame:
    """Pivoted Fendt readings with positions and tracker id.

    ``signals`` are readings (rows of :func:`unnest_signals`) and ``fixes`` are
    rows of :func:`unnest_route`, so callers can filter both by time first.
    """
    wide = pivot_signals(attach_gps(signals, fixes), catalog)
    mapped = map_ids(wide, mapping, id_to_string(wide["vehicleId"]))
    return mapped.select(*stg_fendt_columns(catalog))


def vehicle_ids(claas_raw: DataFrame, fendt_docs: DataFrame) -> DataFrame:
    """Every maker vehicle id that sends data, as text, with its vendor."""
    claas = claas_raw.select(
        F.lit("claas").alias("vendor"), F.col("SerialNumber").alias("vehicleId")
    ).distinct()
    fendt = fendt_docs.select(
        F.lit("fendt").alias("vendor"), id_to_string(F.col("machineId")).alias("vehicleId")
    ).distinct()
    return claas.unionByName(fendt)


def map_vehicle_ids(claas_raw: DataFrame, fendt_docs: DataFrame, mapping: DataFrame) -> DataFrame:
    ids = vehicle_ids(claas_raw, fendt_docs)
    return map_ids(ids, mapping, ids["vehicleId"]).select("vendor", "vehicleId", "wialonVehicleId")
