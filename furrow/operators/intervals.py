"""Telemetry during recorded stretches of time: diary jobs and the days before repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import haversine_m

# A fuel rate holds until the machine's next reading, but no longer than this.
RATE_GAP_S = 900

ACTIVITIES = ("field work", "road transport")
FOLDS = 5
# Extent of a job per hour (km/h) that tells road transport when no model can.
ROAD_EXTENT_KPH = 5.0


def during(spans: DataFrame, events: DataFrame, span_id: str, start: Column, end: Column, end_included: bool = True) -> DataFrame:
    """The events of each span: same ``vehicleId``, ``dateTime`` from start to end.

    Both sides meet on vehicle and UTC day, so a vehicle's history is spread
    over its days. An event in several spans comes back for each; spans without
    a vehicle, start or end have none."""
    days = (
        spans.select(F.col(span_id), F.col("vehicleId").alias("_vehicle"), start.alias("_start"), end.alias("_end"))
        .where(F.col("_start") <= F.col("_end"))
        .withColumn("_day", F.explode(F.sequence(F.to_date("_start"), F.to_date("_end"))))
    )
    time = F.col("dateTime")
    inside = (time >= F.col("_start")) & ((time <= F.col("_end")) if end_included else (time < F.col("_end")))
    same = (F.col("vehicleId") == F.col("_vehicle")) & (F.to_date(time) == F.col("_day"))
    return events.join(days, same & inside).drop("_vehicle", "_day")


def _jobs(diary: DataFrame, events: DataFrame) -> DataFrame:
    return during(diary, events, "entry_id", F.col("startTime"), F.col("endTime"))


def diary_job_report(diary: DataFrame, segments: DataFrame, unioned: DataFrame) -> DataFrame:
    """Distance, fuel and litres per hectare of every diary entry.

    ``segments`` has an eventDistance for every unified event. Fendt machines
    report a fuel counter, Claas machines a rate in litres per hour."""
    driven = _jobs(diary, segments.select("vehicleId", "dateTime", "eventDistance")).groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("events"), (F.coalesce(F.sum("eventDistance"), F.lit(0.0)) / 1000).alias("km")
    )
    instants = _jobs(diary, unioned.select("vehicleId", "vendor", "dateTime", "totalFuelUsedL")).groupBy("entry_id", "vendor", "dateTime").agg(
        F.min("totalFuelUsedL").alias("low"), F.max("totalFuelUsedL").alias("high")
    )
    following = F.lead("dateTime").over(Window.partitionBy("entry_id", "vendor").orderBy("dateTime"))
    step = (F.unix_micros(following) - F.unix_micros("dateTime")) / F.lit(1e6)
    counted, rated = F.col("vendor") == "fendt", (F.col("vendor") == "claas") & (F.col("step") <= RATE_GAP_S)
    burnt = instants.withColumn("step", step).groupBy("entry_id").agg(
        F.count("high").alias("values"),
        (F.max(F.when(counted, F.col("high"))) - F.min(F.when(counted, F.col("low")))).alias("counter_l"),
        F.sum(F.when(rated, F.col("high") * F.col("step") / 3600)).alias("rate_l"),
    )
    fuel = F.when(F.col("values") > 0, F.coalesce("counter_l", F.lit(0.0)) + F.coalesce("rate_l", F.lit(0.0)))
    return (
        diary.select("entry_id", "areaHa").join(driven, "entry_id", "left").join(burnt, "entry_id", "left").withColumn("fuel_l", fuel)
        .select(
            "entry_id", F.coalesce("events", F.lit(0)).cast("long").alias("events"), "km", "fuel_l",
            F.when(F.col("areaHa") > 0, F.col("fuel_l") / F.col("areaHa")).alias("l_per_ha"),
        )
    )


def _job_features(diary: DataFrame, unioned: DataFrame) -> DataFrame:
    """One row per field or road job with telemetry: what its machine did.

    Road transport covers ground quickly; field work stays within a field."""
    activity = F.regexp_replace(F.lower("activity"), r"^\s+|\s+$", "")
    jobs = diary.withColumn("activity", activity).where(F.col("activity").isin(*ACTIVITIES))
    names = ["vehicleId", "dateTime", "gpsLongitude", "gpsLatitude", "wheelBasedVehicleSpeedKph"]
    speed = F.col("wheelBasedVehicleSpeedKph")
    seen = _jobs(jobs, unioned.select(*names)).groupBy("entry_id").agg(
        F.avg(F.when(speed > 1, speed)).alias("speed"),
        haversine_m(F.min("gpsLongitude"), F.min("gpsLatitude"), F.max("gpsLongitude"), F.max("gpsLatitude")).alias("extent_m"),
        ((F.unix_micros(F.max("dateTime")) - F.unix_micros(F.min("dateTime"))) / 3.6e9).alias("hours"),
    )
    extent = F.col("extent_m") / 1000 / F.greatest("hours", F.lit(1 / 60))
    return jobs.select("entry_id", "vehicleId", "activity").join(seen, "entry_id").select(
        "entry_id", "vehicleId", "activity", F.log1p("speed").alias("speed"), F.log1p(extent).alias("extent")
    )


def work_mode_check(diary: DataFrame, unioned: DataFrame) -> DataFrame:
    """Recorded and predicted activity of every field or road job with telemetry.

    Machines are dealt into folds. Each fold is judged by a Gaussian naive Bayes
    model of the other folds' jobs, so no machine is judged by its own diary. A
    feature that a job lacks has no say."""
    features = ["speed", "extent"]
    jobs = _job_features(diary, unioned).withColumn("fold", F.pmod(F.xxhash64("vehicleId"), F.lit(FOLDS)).cast("int"))
    others = F.array_except(F.sequence(F.lit(0), F.lit(FOLDS - 1)), F.array("fold"))
    moments = []
    for i, name in enumerate(ACTIVITIES):
        for f in features:
            own = F.when(F.col("activity") == name, F.col(f))
            moments += [F.avg(own).alias(f"{f}_mean_{i}"), (F.stddev_pop(own) + 0.05).alias(f"{f}_spread_{i}")]
    # One row per fold.
    models = F.broadcast(jobs.withColumn("judged", F.explode(others)).groupBy("judged").agg(*moments))

    def evidence(f: str, i: int) -> Column:
        spread = F.col(f"{f}_spread_{i}")
        return -F.pow((F.col(f) - F.col(f"{f}_mean_{i}")) / spread, 2) / 2 - F.log(spread)

    differences = [evidence(f, 1) - evidence(f, 0) for f in features]
    known = F.coalesce(*differences).isNotNull()
    road = F.when(known, sum((F.coalesce(d, F.lit(0.0)) for d in differences), F.lit(0.0)) > 0).otherwise(
        F.coalesce(F.col("extent") > F.log1p(F.lit(ROAD_EXTENT_KPH)), F.lit(False))
    )
    return jobs.join(models, F.col("fold") == F.col("judged"), "left").select(
        "entry_id", "activity", F.when(road, ACTIVITIES[1]).otherwise(ACTIVITIES[0]).alias("predicted")
    )


def cooling_fault_warnings(repairs: DataFrame, verdicts: DataFrame, hours: int = 72) -> DataFrame:
    """Coolant readings in the ``hours`` before every repair, and how many of them are flagged.

    ``verdicts`` has vehicleId, dateTime and is_anomaly of every coolant reading."""
    reported = F.col("reportedAt")
    before = during(repairs, verdicts, "repair_id", reported - F.make_dt_interval(hours=F.lit(hours)), reported, end_included=False)
    counts = before.groupBy("repair_id").agg(F.count(F.lit(1)).alias("readings"), F.count_if("is_anomaly").alias("flagged"))
    cooling = F.regexp_replace(F.lower("component"), r"^\s+|\s+$", "") == "cooling"
    return repairs.select("repair_id", F.coalesce(cooling, F.lit(False)).alias("cooling")).join(counts, "repair_id", "left").select(
        "repair_id", "cooling", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("readings", "flagged")]
    )
