"""Which tracker rides on which vehicle, judged by positions at equal instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import EARTH_RADIUS_M, haversine_m

CLOSE_M = 50.0
CELL_M = 500.0
# Covers rounding in the cell coordinates; distances decide exactly.
MARGIN_M = 1.0


def _axes() -> list[Column]:
    """The position in metres on three axes through the Earth's centre."""
    lon, lat = F.radians("lon"), F.radians("lat")
    return [F.lit(EARTH_RADIUS_M) * x for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _cell(x: Column) -> Column:
    return F.floor(x / CELL_M)


def _fixes(rows: DataFrame, name: str) -> DataFrame:
    """Distinct complete positions with their time."""
    fixes = rows.select(F.col("vehicleId").alias(name), "dateTime", F.col("gpsLongitude").alias("lon"), F.col("gpsLatitude").alias("lat"))
    return fixes.dropna().distinct()


def suggest_tracker_mapping(
    unioned: DataFrame, stg_wialon: DataFrame, mapping: DataFrame, min_close: int = 10, min_share: float = 0.8
) -> DataFrame:
    """Vehicles and trackers that were close at most of the instants they share.

    Close pairs are found within cells of 500 m, so a vehicle never meets the
    whole fleet; shared instants are then counted for those pairs alone."""
    vehicles, trackers = _fixes(unioned, "vehicleId"), _fixes(stg_wialon, "unit_id")
    placed = vehicles.select("*", *[_cell(x).alias(f"c{i}") for i, x in enumerate(_axes())])
    near = trackers.select("unit_id", "dateTime", F.col("lon").alias("lon2"), F.col("lat").alias("lat2"), *[x.alias(f"x{i}") for i, x in enumerate(_axes())])
    reach = CLOSE_M + MARGIN_M
    for i in range(3):
        x = F.col(f"x{i}")
        near = near.withColumn(f"c{i}", F.explode(F.sequence(_cell(x - reach), _cell(x + reach)))).drop(f"x{i}")
    close = (
        placed.join(near, ["dateTime", "c0", "c1", "c2"])
        .where(haversine_m(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2")) <= CLOSE_M)
        .select("vehicleId", "unit_id", "dateTime").distinct()
        .groupBy("vehicleId", "unit_id").agg(F.count(F.lit(1)).alias("close_instants"))
        .where(F.col("close_instants") >= min_close)
    )
    shared = (
        vehicles.select("vehicleId", "dateTime").distinct()
        .join(close, "vehicleId")
        .join(trackers.select("unit_id", "dateTime").distinct(), ["unit_id", "dateTime"])
        .groupBy("vehicleId", "unit_id")
        .agg(F.count(F.lit(1)).alias("shared_instants"), F.first("close_instants").alias("close_instants"))
        .where(F.col("close_instants") >= min_share * F.col("shared_instants"))
    )
    listed = mapping.where(F.col("telemetryId").isNotNull()).select(F.col("telemetryId").alias("vehicleId"), F.col("wialonVehicleId").alias("unit_id")).distinct()
    pairs = listed.withColumn("this", F.lit(True))
    known = listed.select("vehicleId").distinct().withColumn("any", F.lit(True))
    listing = F.when(F.col("this"), "confirmed").when(F.col("any"), "contradicted").otherwise("missing")
    return shared.join(pairs, ["vehicleId", "unit_id"], "left").join(known, "vehicleId", "left").select(
        "vehicleId", "unit_id", "shared_instants", "close_instants", listing.alias("listing")
    )
