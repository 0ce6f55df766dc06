"""Approximate distinct counts and percentiles with stated error bounds.

Distinct counts use a bottom-k sketch: the k smallest distinct 64-bit hashes
of each group. A group with fewer than k distinct values is counted exactly
(HyperLogLog can be off by one on a group of ten, a 10% error); a larger one
is estimated as (k - 1) / h_k with h_k the k-th smallest hash scaled to
[0, 1), a relative standard error of about 1 / sqrt(k), 1.1% for k = 8192.
The ``dense_rank() <= k`` filter lets Spark keep at most k hashes per group
and partition before the shuffle (window group limit), so the shuffle is
bounded by k per group, not by the group's rows.

``percentile_approx`` at accuracy 10,000 returns a data value whose rank is
within n/10,000 of the exact one; it aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import utc_date

SKETCH_K = 8192
PERCENTILE_ACCURACY = 10_000
_TWO_64 = float(2**64)


def distinct_estimate(df: DataFrame, keys: list[str], value: Column, k: int = SKETCH_K) -> DataFrame:
    """(keys..., estimate) with the bottom-k estimate of distinct ``value`` per group."""
    # Spark trims ranked rows before the shuffle only for limits up to this threshold.
    conf = df.sparkSession.conf
    threshold = int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if threshold < k:
        conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(k))
    # Repeats go first, so that a group ranks its distinct values only.
    hashed = df.where(value.isNotNull()).select(*keys, F.xxhash64(value).alias("_h")).distinct()
    w = Window.partitionBy(*keys).orderBy("_h")
    kept = hashed.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= k)
    g = kept.groupBy(*keys).agg(F.countDistinct("_h").alias("_n"), F.max("_h").alias("_hk"))
    fraction = (F.col("_hk").cast("double") + F.lit(2.0**63)) / F.lit(_TWO_64)
    estimate = F.when(F.col("_n") < k, F.col("_n").cast("double")).otherwise(F.lit(float(k - 1)) / fraction)
    return g.select(*keys, estimate.alias("estimate"))


# Grid cells per degree for area coverage (0.001 degree, about 70 x 110 m).
CELLS_PER_DEGREE = 1000


def active_vehicles(raw_claas: DataFrame, raw_wialon: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimated distinct reporting vehicles per UTC event date and feed.

    ``readings`` are all Fendt readings with machineId and epoch timestamp
    (NULL values included).
    """
    claas = raw_claas.select(
        F.lit("claas").alias("feed"), utc_date(F.col("DateTime")).alias("date"), F.col("SerialNumber").alias("v")
    )
    wialon = raw_wialon.select(
        F.lit("wialon").alias("feed"), utc_date(F.col("dateTime")).alias("date"), F.col("unit_id").cast("string").alias("v")
    )
    fendt = readings.select(
        F.lit("fendt").alias("feed"),
        utc_date(F.timestamp_seconds("timestamp")).alias("date"),
        F.col("machineId").cast("string").alias("v"),
    )
    recs = claas.unionByName(wialon).unionByName(fendt).where(F.col("date").isNotNull())
    return distinct_estimate(recs, ["date", "feed"], F.col("v")).withColumnRenamed("estimate", "vehicles_estimate")


def signal_percentiles(combined: DataFrame, signals: tuple[str, ...] = ("engineSpeedRpm", "coolantTemperatureC")) -> DataFrame:
    long = combined.select("vehicleId", "vendor", *signals).unpivot(
        ["vehicleId", "vendor"], list(signals), "signal", "value"
    ).where(F.col("value").isNotNull())
    g = long.groupBy("vehicleId", "vendor", "signal").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("value", [0.5, 0.95], PERCENTILE_ACCURACY).alias("q"),
    )
    return g.select("vehicleId", "vendor", "signal", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def area_cells(combined: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    rows = combined.where(
        F.col("dateTime").isNotNull() & F.col("gpsLongitude").isNotNull() & F.col("gpsLatitude").isNotNull()
    )
    cell = F.struct(
        F.floor(F.col("gpsLongitude") * F.lit(cells_per_degree)).alias("x"),
        F.floor(F.col("gpsLatitude") * F.lit(cells_per_degree)).alias("y"),
    )
    dated = rows.select("vehicleId", "vendor", utc_date(F.col("dateTime")).alias("date"), cell.alias("cell"))
    return distinct_estimate(dated, ["vehicleId", "vendor", "date"], F.col("cell")).withColumnRenamed(
        "estimate", "cells_estimate"
    )
