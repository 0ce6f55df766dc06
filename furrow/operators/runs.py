"""Runs: stretches of a vehicle's events with no gap over 15 minutes.

Events are the rows of the unified telemetry table. Per vehicle (vendor
ignored, NULL ids one group) they are ordered by timestamp, dateTime,
longitude, latitude and vendor, NULLs first; the trailing columns make ties at
the same second deterministic. An event starts a run when it has no
predecessor, when either timestamp is NULL, or when the gap is strictly over
the threshold. A segment is the great-circle distance from the predecessor in
the same run and is skipped, not bridged, when either point is incomplete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import checked_latitude, geo_point, haversine_m, metres_to_km, utc_date
from furrow.operators.sequence import KEY, day_bucket, gap_starts, sequence
from furrow.schemas import RUN_SUMMARY_COLUMNS, VENDORS

RUN_GAP_S = 900

EVENT_COLUMNS = ["vehicleId", "vendor", "timestamp", "dateTime", "gpsLongitude", "gpsLatitude"]


def event_order() -> list[Column]:
    return [
        F.col("timestamp").asc_nulls_first(),
        F.col("dateTime").asc_nulls_first(),
        F.col("gpsLongitude").asc_nulls_first(),
        F.col("gpsLatitude").asc_nulls_first(),
        F.col("vendor").asc_nulls_first(),
    ]


def event_buckets() -> list[Column]:
    """UTC day of the timestamp; events without a time (each its own run) are
    spread by longitude and then latitude, the next order columns for them
    because a missing timestamp always comes with a missing dateTime."""
    ts = F.col("timestamp")
    lon = F.col("gpsLongitude")
    return [
        day_bucket(ts),
        F.when(ts.isNull(), F.floor(lon * F.lit(1000))),
        F.when(ts.isNull() & lon.isNull(), F.floor(F.col("gpsLatitude") * F.lit(1000))),
    ]


def sequence_events(events: DataFrame, gap_s: int = RUN_GAP_S, check_latitude: bool = False) -> DataFrame:
    """Unified events with ``seq``, previous fix, ``is_start`` and run number.

    Only the six columns runs need are carried into the sort.
    """
    lat = F.col("gpsLatitude")
    ev = events.select(
        "vehicleId",
        "vendor",
        "timestamp",
        "dateTime",
        "gpsLongitude",
        (checked_latitude(lat) if check_latitude else lat).alias("gpsLatitude"),
    )
    return sequence(
        ev,
        key="vehicleId",
        order=event_order(),
        buckets=event_buckets(),
        carry=["timestamp", "gpsLongitude", "gpsLatitude"],
        starts=gap_starts("timestamp", gap_s),
    )


def previous_fix(events: DataFrame) -> DataFrame:
    """Each event with the time and position of the vehicle's previous event."""
    s = sequence(
        events.select(*EVENT_COLUMNS),
        key="vehicleId",
        order=event_order(),
        buckets=event_buckets(),
        carry=["timestamp", "gpsLongitude", "gpsLatitude"],
    )
    return s.select(
        *EVENT_COLUMNS,
        F.col("prev_timestamp").alias("prevTimestamp"),
        F.col("prev_gpsLongitude").alias("prevLongitude"),
        F.col("prev_gpsLatitude").alias("prevLatitude"),
    )


def assign_run_id(events: DataFrame, gap_s: int = RUN_GAP_S) -> DataFrame:
    """Backward run number: run starts strictly after the event, NULL for none.

    The newest run gets NULL, the one before it 1, and so on.
    """
    s = sequence_events(events, gap_s)
    after = F.col("sessions") - F.col("session")
    return s.select(
        "vehicleId",
        "vendor",
        "timestamp",
        "dateTime",
        F.col("is_start").alias("isNewRun"),
        F.when(after > 0, after).cast("long").alias("runId"),
    )


def segment_length(s: DataFrame) -> Column:
    """0 on a run's first event, else metres from the previous event (NULL if
    either point is incomplete)."""
    d = haversine_m(
        F.col("prev_gpsLongitude"),
        F.col("prev_gpsLatitude"),
        F.col("gpsLongitude"),
        F.col("gpsLatitude"),
    )
    return F.when(F.col("is_start"), F.lit(0.0)).otherwise(d)


def segment_distances(events: DataFrame, gap_s: int = RUN_GAP_S) -> DataFrame:
    s = sequence_events(events, gap_s)
    return s.select(
        "vehicleId",
        "vendor",
        "timestamp",
        "dateTime",
        F.col("is_start").alias("isNewRun"),
        segment_length(s).alias("eventDistance"),
    )


def _vendor_code(vendor: Column) -> Column:
    code = F.lit(None).cast("int")
    for i, v in reversed(list(enumerate(VENDORS))):
        code = F.when(vendor == F.lit(v), F.lit(i)).otherwise(code)
    return code


def _vendor_name(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in VENDORS]), code + 1)


def run_parts(events: DataFrame, gap_s: int = RUN_GAP_S) -> DataFrame:
    """Runs cut at midnight (UTC), in a form that can be merged: one row per
    vehicle, day and part, with the first and last event, the number of events
    and the metres between them.

    A day's parts follow from its own events alone, so a day that did not
    change need not be read again. Day, firstTimestamp and lastTimestamp are
    NULL for an event without a time, which is a run of its own. A latitude
    beyond +-90 fails the job.
    """
    named = {f"_b{i}": bucket for i, bucket in enumerate(event_buckets())}
    lat = checked_latitude(F.col("gpsLatitude")).alias("gpsLatitude")
    rows = events.select("vehicleId", "vendor", "timestamp", "dateTime", "gpsLongitude", lat).withColumns(named)
    w = Window.partitionBy("vehicleId", *named).orderBy(*event_order())
    lagged = {f"prev_{c}": F.lag(c).over(w) for c in ("timestamp", "gpsLongitude", "gpsLatitude")}
    # The first event of a day has no predecessor, and so a NULL gap.
    near = F.col("timestamp") - F.col("prev_timestamp") <= F.lit(gap_s)
    rows = rows.withColumns(lagged | {"_rn": F.row_number().over(w)}).withColumn("is_start", ~F.coalesce(near, F.lit(False)))
    part = F.sum(F.col("is_start").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns({"_part": part, "_metres": segment_length(rows), "_vcode": _vendor_code(F.col("vendor"))})
    first, last = (lambda c: F.min_by(c, "_rn")), (lambda c: F.max_by(c, "_rn"))
    return rows.groupBy("vehicleId", *named, "_part").agg(
        F.min("timestamp").alias("firstTimestamp"),
        F.max("timestamp").alias("lastTimestamp"),
        first("dateTime").alias("runStartDatetime"),
        last("dateTime").alias("runEndDatetime"),
        *[pick(c).alias(f"{name}{c[3:]}") for name, pick in (("first", first), ("last", last)) for c in ("gpsLongitude", "gpsLatitude")],
        F.coalesce(F.sum("_metres"), F.lit(0.0)).alias("metres"),
        F.count(F.lit(1)).alias("events"),
        first("_vcode").alias("vendorCode"),
    ).withColumnRenamed("_b0", "day").drop("_b1", "_b2", "_part")


def merged_runs(parts: DataFrame, gap_s: int = RUN_GAP_S) -> DataFrame:
    """Whole runs from their daily parts, with the columns of :func:`run_parts` except day.

    A part continues the vehicle's previous one unless the gap between them is
    over ``gap_s``; the way between them counts if both points are complete.
    Each vehicle brings a few rows a day here, and events without a time stay out.
    """
    timed = parts.where(F.col("firstTimestamp").isNotNull()).drop("day")
    w = Window.partitionBy("vehicleId").orderBy("firstTimestamp")
    continues = F.coalesce(F.col("firstTimestamp") - F.lag("lastTimestamp").over(w) <= F.lit(gap_s), F.lit(False))
    between = haversine_m(F.lag("lastLongitude").over(w), F.lag("lastLatitude").over(w), F.col("firstLongitude"), F.col("firstLatitude"))
    timed = timed.withColumns({"_continues": continues, "_between": between})
    run = F.sum((~F.col("_continues")).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    way = F.col("metres") + F.when(F.col("_continues"), F.coalesce("_between", F.lit(0.0))).otherwise(0.0)
    added = {"metres": F.sum(way), "events": F.sum("events")}
    ends = {"lastTimestamp", "runEndDatetime", "lastLongitude", "lastLatitude"}
    columns = [c for c in parts.columns if c not in ("vehicleId", "day")]
    aggs = [added.get(c, (F.max_by if c in ends else F.min_by)(c, "firstTimestamp")).alias(c) for c in columns]
    whole = timed.withColumn("_run", run).groupBy("vehicleId", "_run").agg(*aggs).drop("_run")
    return whole.unionByName(parts.where(F.col("firstTimestamp").isNull()).drop("day"))


def published_runs(runs: DataFrame) -> DataFrame:
    """Merged runs with the columns of the run summary."""
    return runs.select(
        utc_date(F.col("runStartDatetime")).alias("date"),
        "vehicleId",
        "runStartDatetime",
        "runEndDatetime",
        geo_point(F.col("firstLongitude"), F.col("firstLatitude")).alias("runStartPoint"),
        geo_point(F.col("lastLongitude"), F.col("lastLatitude")).alias("runEndPoint"),
        metres_to_km(F.col("metres")).alias("distanceTraveledKm"),
        _vendor_name(F.col("vendorCode")).alias("vendor"),
    ).select(*RUN_SUMMARY_COLUMNS)


def summarize_runs(events: DataFrame, gap_s: int = RUN_GAP_S) -> DataFrame:
    """One row per run: start and end time and point, kilometres, vendor.

    Events are shuffled once, by vehicle and day; only the parts of runs are
    then merged by vehicle. A run crossing midnight stays whole under its start
    date. A latitude beyond +-90 fails the job.
    """
    return published_runs(merged_runs(run_parts(events, gap_s), gap_s))


def run_tracks(events: DataFrame, gap_s: int = RUN_GAP_S) -> DataFrame:
    """One row per run with its whole path: the complete positions in event
    order, without those equal to the one kept just before."""
    s = sequence_events(events, gap_s, check_latitude=True).withColumn("_vcode", _vendor_code(F.col("vendor")))
    lon, lat = F.col("gpsLongitude"), F.col("gpsLatitude")
    # Most repeats follow each other directly and go before rows are gathered.
    repeated = ~F.col("is_start") & (lon == F.col("prev_gpsLongitude")) & (lat == F.col("prev_gpsLatitude"))
    position = F.when(
        lon.isNotNull() & lat.isNotNull() & ~F.coalesce(repeated, F.lit(False)), F.struct("seq", lon.alias("lon"), lat.alias("lat"))
    )
    runs = s.groupBy(KEY, "vehicleId", "session").agg(
        F.min_by("dateTime", "seq").alias("runStartDatetime"),
        F.min_by("_vcode", "seq").alias("_vcode"),
        F.array_sort(F.collect_list(position)).alias("_path"),
    )

    def moved(p: Column, i: Column) -> Column:
        before = F.get("_path", i - 1)
        return (i == 0) | (p["lon"] != before["lon"]) | (p["lat"] != before["lat"])

    track = F.transform(F.filter("_path", moved), lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    return runs.withColumn("track", track).select(
        "vehicleId", "runStartDatetime", _vendor_name(F.col("_vcode")).alias("vendor"), F.size("track").cast("long").alias("points"), "track"
    )
