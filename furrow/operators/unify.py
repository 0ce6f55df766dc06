"""Unified telemetry: both makers in one schema, enriched with tracker rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import id_to_string, timestamp_to_epoch
from furrow.schemas import (
    TRACKER_ENRICHMENT,
    SignalCatalog,
    combined_columns,
    union_columns,
)


def harmonize_fendt(stg_fendt: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Fendt staging rows in the shared schema: text id, vendor 'fendt'."""
    return stg_fendt.select(
        id_to_string(F.col("vehicleId")).alias("vehicleId"),
        "wialonVehicleId",
        "timestamp",
        "dateTime",
        "gpsLongitude",
        "gpsLatitude",
        *catalog.columns,
        F.lit("fendt").alias("vendor"),
    )


def harmonize_claas(stg_claas: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Claas staging rows in the shared schema.

    Signals come from the catalog's Claas column (the fuel *rate* lands in
    ``totalFuelUsedL``, as catalogued); the rest are NULL doubles. The epoch
    seconds are derived from ``dateTime``, rounded down.
    """
    signals = [
        (
            F.col(s.claas_column).cast("double")
            if s.claas_column
            else F.lit(None).cast("double")
        ).alias(s.column)
        for s in catalog.signals
    ]
    return stg_claas.select(
        "vehicleId",
        "wialonVehicleId",
        timestamp_to_epoch(F.col("dateTime")).alias("timestamp"),
        "dateTime",
        "gpsLongitude",
        "gpsLatitude",
        *signals,
        F.lit("claas").alias("vendor"),
    )


def union_vendors(
    stg_fendt: DataFrame, stg_claas: DataFrame, catalog: SignalCatalog
) -> DataFrame:
    """All rows of both makers (UNION ALL, repeats kept)."""
    cols = union_columns(catalog)
    return (
        harmonize_fendt(stg_fendt, catalog)
        .select(*cols)
        .unionByName(harmonize_claas(stg_claas, catalog).select(*cols))
    )


def tracker_side(stg_wialon: DataFrame) -> DataFrame:
    """Tracker rows keyed for the enrichment join, with published names."""
    return stg_wialon.select(
        F.col("vehicleId").alias("wialonVehicleId"),
        "dateTime",
        *[F.col(src).alias(dst) for dst, src in TRACKER_ENRICHMENT],
    )


def enrich_with_tracker(
    unioned: DataFrame, stg_wialon: DataFrame, catalog: SignalCatalog
) -> DataFrame:
    """Left-join maker rows to tracker rows of the same tracker and instant.

    Exact-instant matching only: tracker positions never replace maker ones.
    The join key is (tracker, instant), so rows without a tracker spread over
    partitions by their time instead of piling into one.
    """
    joined = unioned.join(tracker_side(stg_wialon), ["wialonVehicleId", "dateTime"], "left")
    return joined.select(*combined_columns(catalog))
