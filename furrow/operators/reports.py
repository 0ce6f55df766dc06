"""Daily reports over runs, unified events and tracker rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import EARTH_RADIUS_M, haversine_m, utc_date
from furrow.operators.runs import event_buckets, event_order
from furrow.operators.sequence import day_bucket, gap_starts, sequence
from furrow.schemas import SignalCatalog

# Fendt signal type of the cumulative fuel counter (litres).
FUEL_COUNTER_TYPE = "TotalFuelUsed"
# Coolant temperature above which a reading is an alert (degrees C).
COOLANT_ALERT_C = 95.0
LINK_GAP_S = 900


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def daily_vehicle_distance(runs: DataFrame) -> DataFrame:
    """Runs rolled up per (date, vehicle, vendor); a run counts under its start date."""
    return runs.groupBy("date", "vehicleId", "vendor").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum("distanceTraveledKm").alias("km"),
        F.sum(_seconds_between(F.col("runEndDatetime"), F.col("runStartDatetime"))).alias("run_seconds"),
    )


def fleet_daily_summary(runs: DataFrame) -> DataFrame:
    g = runs.where(F.col("date").isNotNull()).groupBy("date", "vendor").agg(
        F.countDistinct("vehicleId").alias("vehicles"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("distanceTraveledKm").alias("km"),
    )
    return g.select(
        "date",
        "vendor",
        F.col("vehicles").cast("long"),
        F.col("runs").cast("long"),
        "km",
        F.when(F.col("vehicles") > 0, F.col("km") / F.col("vehicles")).alias("avg_km_per_vehicle"),
    )


def top_vehicles_by_distance(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` farthest-travelled vehicles of each day (ties by id, vendor).

    ``row_number() <= k`` lets Spark keep only the top rows of each day before
    the shuffle (window group limit), so a day's full list never moves.
    """
    w = Window.partitionBy("date").orderBy(
        F.col("km").desc_nulls_last(), F.col("vehicleId").asc(), F.col("vendor").asc()
    )
    ranked = daily.where(F.col("date").isNotNull() & F.col("vehicleId").isNotNull()).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        "date", F.col("rank").cast("int"), "vehicleId", "vendor", "km"
    )


def tracker_events(stg_wialon: DataFrame) -> DataFrame:
    return stg_wialon.withColumn("_us", F.unix_micros("dateTime"))


def tracker_run_summary(stg_wialon: DataFrame, gap_s: int = LINK_GAP_S) -> DataFrame:
    """Runs of each tracker's own rows, measured from tracker positions."""
    ev = tracker_events(stg_wialon).select("vehicleId", "dateTime", "_us", "gpsLongitude", "gpsLatitude")
    s = sequence(
        ev,
        key="vehicleId",
        order=[F.col("dateTime").asc_nulls_first(), F.col("gpsLongitude").asc_nulls_first(), F.col("gpsLatitude").asc_nulls_first()],
        buckets=[day_bucket(F.col("_us") / F.lit(1_000_000))],
        carry=["_us", "gpsLongitude", "gpsLatitude"],
        starts=gap_starts("_us", gap_s * 1_000_000),
    )
    seg = F.when(F.col("is_start"), F.lit(0.0)).otherwise(
        haversine_m(F.col("prev_gpsLongitude"), F.col("prev_gpsLatitude"), F.col("gpsLongitude"), F.col("gpsLatitude"))
    )
    g = s.withColumn("_m", seg).groupBy("_seq_key", "vehicleId", "session").agg(
        F.min_by("dateTime", "seq").alias("runStart"),
        F.max_by("dateTime", "seq").alias("runEnd"),
        F.count(F.lit(1)).alias("points"),
        F.sum("_m").alias("_m"),
    )
    return g.select(
        F.col("vehicleId").alias("unit_id"),
        utc_date(F.col("runStart")).alias("date"),
        "runStart",
        "runEnd",
        F.col("points").cast("long"),
        (F.coalesce(F.col("_m"), F.lit(0.0)) / 1000.0).alias("km"),
    )


def driver_daily_distance(stg_wialon: DataFrame, gap_s: int = LINK_GAP_S) -> DataFrame:
    """Kilometres per driver and day from consecutive tracker rows under that driver."""
    rows = stg_wialon.where(F.col("dateTime").isNotNull()).distinct()
    ev = tracker_events(rows)
    s = sequence(
        ev,
        key="vehicleId",
        order=[
            F.col("dateTime").asc_nulls_first(),
            F.col("gpsLongitude").asc_nulls_first(),
            F.col("gpsLatitude").asc_nulls_first(),
            F.col("driverId").asc_nulls_first(),
            F.col("vehicleSpeed").asc_nulls_first(),
            F.col("vehicleAltitude").asc_nulls_first(),
            F.col("vehicleCourse").asc_nulls_first(),
        ],
        buckets=[day_bucket(F.col("_us") / F.lit(1_000_000))],
        carry=["_us", "driverId", "gpsLongitude", "gpsLatitude"],
    )
    dt_s = (F.col("_us") - F.col("prev__us")) / F.lit(1_000_000)
    link = (
        F.col("prev__us").isNotNull()
        & (dt_s <= F.lit(gap_s))
        & F.col("driverId").isNotNull()
        & (F.col("driverId") == F.col("prev_driverId"))
        & F.col("gpsLongitude").isNotNull()
        & F.col("gpsLatitude").isNotNull()
        & F.col("prev_gpsLongitude").isNotNull()
        & F.col("prev_gpsLatitude").isNotNull()
    )
    km = haversine_m(
        F.col("prev_gpsLongitude"), F.col("prev_gpsLatitude"), F.col("gpsLongitude"), F.col("gpsLatitude"),
        radius=EARTH_RADIUS_M,
    ) / F.lit(1000.0)
    segs = s.where(link).select(
        "driverId", utc_date(F.col("dateTime")).alias("date"), "vehicleId", km.alias("km"), dt_s.alias("sec")
    )
    return segs.groupBy("driverId", "date").agg(
        F.sum("km").alias("km"),
        F.countDistinct("vehicleId").cast("long").alias("units"),
        F.sum("sec").cast("long").alias("seconds"),
    )


def hourly_signal_stats(combined: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """count/min/max/mean of every catalog signal per vehicle and UTC hour."""
    base = combined.where(F.col("dateTime").isNotNull()).select(
        "vehicleId", "vendor", F.date_trunc("hour", "dateTime").alias("hour"), *catalog.columns
    )
    long = base.unpivot(
        ["vehicleId", "vendor", "hour"], catalog.columns, "signal", "value"
    ).where(F.col("value").isNotNull())
    return long.groupBy("vehicleId", "vendor", "hour", "signal").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def engine_hours_daily(combined: DataFrame) -> DataFrame:
    rows = combined.where(
        F.col("dateTime").isNotNull() & F.col("vehicleId").isNotNull() & F.col("totalVehicleHours").isNotNull()
    )
    g = rows.groupBy("vehicleId", "vendor", utc_date(F.col("dateTime")).alias("date")).agg(
        F.min("totalVehicleHours").alias("hours_start"), F.max("totalVehicleHours").alias("hours_end")
    )
    return g.withColumn("hours_delta", F.col("hours_end") - F.col("hours_start"))


def fendt_daily_fuel(readings: DataFrame) -> DataFrame:
    """Fuel used per Fendt machine and day from the cumulative fuel counter."""
    r = readings.where((F.col("type") == F.lit(FUEL_COUNTER_TYPE)) & F.col("vehicleId").isNotNull())
    g = r.groupBy("vehicleId", utc_date(F.col("dateTime")).alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.min("value").alias("counter_start"),
        F.max("value").alias("counter_end"),
    )
    return g.withColumn("fuel_l", F.col("counter_end") - F.col("counter_start"))


def fuel_efficiency_daily(fuel: DataFrame, daily: DataFrame) -> DataFrame:
    d = daily.where(F.col("vendor") == F.lit("fendt")).select(
        F.col("vehicleId").alias("_vid"), F.col("date").alias("_date"), "km"
    )
    j = fuel.join(
        d, (F.col("vehicleId").cast("string") == F.col("_vid")) & (F.col("date") == F.col("_date")), "inner"
    )
    return j.select(
        "vehicleId",
        "date",
        "fuel_l",
        "km",
        F.when(F.col("km") != 0, F.col("fuel_l") / F.col("km")).alias("l_per_km"),
    )


def _timed_events(combined: DataFrame, extra: list[str]) -> DataFrame:
    return combined.where(F.col("timestamp").isNotNull()).select(
        "vehicleId", "vendor", "timestamp", "dateTime", "gpsLongitude", "gpsLatitude", *extra
    )


def idle_time_daily(combined: DataFrame, gap_s: int = LINK_GAP_S) -> DataFrame:
    """Engine-on and idle seconds per vehicle, vendor and UTC day.

    An event owns the interval to the vehicle's next event when that is at
    most ``gap_s`` later. Looking from the next event backwards, every event
    with a predecessor at most ``gap_s`` earlier closes its predecessor's
    interval, so only previous-row values are needed.
    """
    ev = _timed_events(combined, ["engineSpeedRpm", "wheelBasedVehicleSpeedKph"])
    # Events tied on the whole order (repeated keys) are ordered by their
    # readings, so which of them owns the interval is decided, not arbitrary.
    s = sequence(
        ev,
        key="vehicleId",
        order=[
            *event_order(),
            F.col("engineSpeedRpm").asc_nulls_first(),
            F.col("wheelBasedVehicleSpeedKph").asc_nulls_first(),
        ],
        buckets=event_buckets(),
        carry=["timestamp", "vendor", "dateTime", "engineSpeedRpm", "wheelBasedVehicleSpeedKph"],
    )
    length = F.col("timestamp") - F.col("prev_timestamp")
    owned = s.where(F.col("prev_timestamp").isNotNull() & (length <= F.lit(gap_s)))
    on = F.col("prev_engineSpeedRpm") > 0
    idle = on & (F.col("prev_wheelBasedVehicleSpeedKph") == 0)
    return owned.groupBy(
        "vehicleId",
        F.col("prev_vendor").alias("vendor"),
        utc_date(F.col("prev_dateTime")).alias("date"),
    ).agg(
        F.sum(F.when(on, length).otherwise(F.lit(0))).cast("long").alias("engine_on_seconds"),
        F.sum(F.when(F.coalesce(idle, F.lit(False)), length).otherwise(F.lit(0))).cast("long").alias("idle_seconds"),
    )


def coolant_alert_episodes(
    combined: DataFrame, threshold_c: float = COOLANT_ALERT_C, gap_s: int = LINK_GAP_S
) -> DataFrame:
    """Maximal stretches of consecutive readings above the coolant threshold."""
    ev = _timed_events(combined, ["coolantTemperatureC"]).where(F.col("coolantTemperatureC").isNotNull())
    ev = ev.withColumn("_alert", F.col("coolantTemperatureC") > F.lit(threshold_c))

    def starts(cur: dict[str, Column], prev: dict[str, Column]) -> Column:
        joined = prev["_alert"] & ((cur["timestamp"] - prev["timestamp"]) <= F.lit(gap_s))
        return cur["_alert"] & ~F.coalesce(joined, F.lit(False))

    s = sequence(
        ev,
        key="vehicleId",
        order=[*event_order(), F.col("coolantTemperatureC").asc_nulls_first()],
        buckets=event_buckets(),
        carry=["timestamp", "_alert"],
        starts=starts,
    )
    alerts = s.where(F.col("_alert"))
    g = alerts.groupBy("_seq_key", "vehicleId", "session").agg(
        F.min_by("vendor", "seq").alias("vendor"),
        F.min_by("dateTime", "seq").alias("episodeStart"),
        F.max_by("dateTime", "seq").alias("episodeEnd"),
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.max("coolantTemperatureC").alias("peakC"),
    )
    return g.select("vehicleId", "vendor", "episodeStart", "episodeEnd", "readings", "peakC")


def vehicle_daily_report(daily: DataFrame, idle: DataFrame, hours: DataFrame) -> DataFrame:
    keys = ["vehicleId", "vendor", "date"]

    def keyed(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.where(F.col("date").isNotNull() & F.col("vehicleId").isNotNull()).select(*keys, *cols)

    j = (
        keyed(daily, ["runs", "km"])
        .join(keyed(idle, ["engine_on_seconds", "idle_seconds"]), keys, "full")
        .join(keyed(hours, ["hours_delta"]), keys, "full")
    )
    return j.select(
        *keys,
        "runs",
        "km",
        "engine_on_seconds",
        "idle_seconds",
        "hours_delta",
        F.when(F.col("engine_on_seconds") > 0, F.col("idle_seconds") / F.col("engine_on_seconds")).alias("idle_share"),
    )


def tracker_match_rate(unioned: DataFrame, stg_wialon: DataFrame) -> DataFrame:
    keys = stg_wialon.select(F.col("vehicleId").alias("wialonVehicleId"), "dateTime").distinct().withColumn(
        "_hit", F.lit(True)
    )
    j = unioned.select("vendor", "vehicleId", "wialonVehicleId", "dateTime").join(
        keys, ["wialonVehicleId", "dateTime"], "left"
    )
    g = j.groupBy("vendor", "vehicleId").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.col("_hit").isNotNull().cast("long")).cast("long").alias("matched_rows"),
    )
    return g.withColumn("match_share", F.col("matched_rows") / F.col("rows"))


def asof_tracker_enrichment(unioned: DataFrame, stg_wialon: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Each maker row with the latest tracker row of its tracker at most
    ``tolerance_s`` earlier (at the latest instant, the smallest driver,
    longitude, latitude, speed; NULLs last).

    A sort-based as-of join that emits no candidate pairs: distinct maker
    instants and tracker rows share one ordered stream per (tracker, UTC day),
    and ``last(tracker row, ignorenulls)`` over that order carries the latest
    tracker row forward to each maker instant. Tracker rows of a day's last
    ``tolerance_s`` are also placed in the next day, so instants just after
    midnight still see them. Each bucket holds one tracker's day, which its
    sampling rate bounds. The choice depends only on (tracker, instant), so it
    is made once per distinct instant and joined back.
    """
    width = tolerance_s * 1_000_000
    day_us = 86_400 * 1_000_000
    instants = (
        unioned.where(F.col("wialonVehicleId").isNotNull() & F.col("dateTime").isNotNull())
        .select(F.col("wialonVehicleId").alias("_tid"), F.col("dateTime").alias("_at"))
        .distinct()
        .withColumn("_us", F.unix_micros("_at"))
        .withColumn("_day", F.floor(F.col("_us") / F.lit(day_us)))
        .withColumn("_kind", F.lit(1))
        .withColumn("_w", F.lit(None).cast(
            "struct<us:bigint,driverId:bigint,lon:double,lat:double,speed:double>"
        ))
    )
    w = (
        stg_wialon.where(F.col("vehicleId").isNotNull() & F.col("dateTime").isNotNull())
        .select(
            F.col("vehicleId").alias("_tid"),
            F.unix_micros("dateTime").alias("_us"),
            "driverId",
            "gpsLongitude",
            "gpsLatitude",
            "vehicleSpeed",
        )
        .distinct()
    )
    own_day = F.floor(F.col("_us") / F.lit(day_us))
    next_day = F.floor((F.col("_us") + F.lit(width)) / F.lit(day_us))
    w = w.withColumn(
        "_day", F.explode(F.array_distinct(F.array(own_day, next_day)))
    ).select(
        "_tid",
        F.lit(None).cast("timestamp").alias("_at"),
        "_us",
        "_day",
        F.lit(0).alias("_kind"),
        F.struct(
            F.col("_us").alias("us"),
            F.col("driverId").alias("driverId"),
            F.col("gpsLongitude").alias("lon"),
            F.col("gpsLatitude").alias("lat"),
            F.col("vehicleSpeed").alias("speed"),
        ).alias("_w"),
    )
    stream = instants.select("_tid", "_at", "_us", "_day", "_kind", "_w").unionByName(w)
    # Tracker rows before maker instants at the same time; among tracker rows
    # of one instant the preferred one (smallest values, NULLs last) comes last.
    order = Window.partitionBy("_tid", "_day").orderBy(
        F.col("_us"),
        F.col("_kind"),
        F.col("_w.driverId").desc_nulls_first(),
        F.col("_w.lon").desc_nulls_first(),
        F.col("_w.lat").desc_nulls_first(),
        F.col("_w.speed").desc_nulls_first(),
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = stream.withColumn("_last", F.last("_w", ignorenulls=True).over(order))
    chosen = carried.where(
        (F.col("_kind") == 1) & (F.col("_last.us") >= F.col("_us") - F.lit(width))
    ).select(
        F.col("_tid").alias("wialonVehicleId"),
        F.col("_at").alias("dateTime"),
        F.col("_last.lon").alias("wialonGpsLongitude"),
        F.col("_last.lat").alias("wialonGpsLatitude"),
        F.col("_last.driverId").alias("driverId"),
        F.col("_last.speed").alias("vehicleSpeed"),
        ((F.col("_us") - F.col("_last.us")) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )
    return unioned.select("vehicleId", "vendor", "wialonVehicleId", "dateTime").join(
        chosen, ["wialonVehicleId", "dateTime"], "left"
    ).select(
        "vehicleId",
        "vendor",
        "dateTime",
        "wialonGpsLongitude",
        "wialonGpsLatitude",
        "driverId",
        "vehicleSpeed",
        "lag_seconds",
    )


def latest_vehicle_state(combined: DataFrame) -> DataFrame:
    """Each vehicle's last known time, position and key signal values."""
    rows = combined.where(F.col("dateTime").isNotNull() & F.col("vehicleId").isNotNull())
    complete = F.col("gpsLongitude").isNotNull() & F.col("gpsLatitude").isNotNull()
    us = F.unix_micros("dateTime")
    pos = F.min(
        F.when(complete, F.struct((-us).alias("k"), F.col("gpsLongitude").alias("lon"), F.col("gpsLatitude").alias("lat")))
    )

    def latest(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(us.alias("k"), F.col(c).alias("v"))))["v"].alias(c)

    g = rows.groupBy("vendor", "vehicleId").agg(
        F.max("dateTime").alias("lastSeen"),
        pos.alias("_pos"),
        latest("totalVehicleHours"),
        latest("engineSpeedRpm"),
        latest("fuelLevelPct"),
    )
    return g.select(
        "vendor",
        "vehicleId",
        "lastSeen",
        F.timestamp_micros(-F.col("_pos.k")).alias("lastPositionAt"),
        F.col("_pos.lon").alias("lastLongitude"),
        F.col("_pos.lat").alias("lastLatitude"),
        "totalVehicleHours",
        "engineSpeedRpm",
        "fuelLevelPct",
    )


# Run gap thresholds compared by the gap sensitivity report (seconds).
GAP_CHOICES = (300, 900, 1800)


def run_gap_sensitivity(combined: DataFrame, gaps: tuple[int, ...] = GAP_CHOICES) -> DataFrame:
    """Runs and kilometres per vehicle and run start date for several gap
    thresholds, to see how much the run count depends on the 15-minute rule.

    The six event columns are checkpointed once (lineage cut in the shared
    checkpoint folder), so the unified table is not rebuilt per threshold.
    """
    from furrow.operators.runs import EVENT_COLUMNS, summarize_runs
    from furrow.session import shared_root

    shared_root(combined.sparkSession)
    combined = combined.select(*EVENT_COLUMNS).checkpoint()
    parts = []
    for gap in gaps:
        runs = summarize_runs(combined, gap_s=gap)
        parts.append(
            runs.groupBy("vehicleId", "vendor", "date").agg(
                F.count(F.lit(1)).cast("long").alias("runs"), F.sum("distanceTraveledKm").alias("km")
            ).withColumn("gap_s", F.lit(gap))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("vehicleId", "vendor", "date", "gap_s", "runs", "km")


def weekly_utilization(runs: DataFrame, idle: DataFrame) -> DataFrame:
    """Per vehicle and ISO week (starting Monday): runs, kilometres, hours in
    runs and engine-on hours, for maintenance and fleet planning."""
    week = F.date_trunc("week", F.col("date")).cast("date")
    r = runs.where(F.col("date").isNotNull()).groupBy("vehicleId", "vendor", week.alias("week_start")).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum("distanceTraveledKm").alias("km"),
        (F.sum(_seconds_between(F.col("runEndDatetime"), F.col("runStartDatetime"))) / 3600.0).alias("run_hours"),
    )
    e = idle.where(F.col("date").isNotNull()).groupBy("vehicleId", "vendor", week.alias("week_start")).agg(
        (F.sum("engine_on_seconds") / 3600.0).alias("engine_on_hours")
    )
    keys = ["vehicleId", "vendor", "week_start"]
    e = e.select(*[F.col(k).alias(f"_e_{k}") for k in keys], "engine_on_hours")
    return r.join(e, [r[k].eqNullSafe(e[f"_e_{k}"]) for k in keys], "full").select(
        *[F.coalesce(r[k], e[f"_e_{k}"]).alias(k) for k in keys], "runs", "km", "run_hours", "engine_on_hours"
    )
