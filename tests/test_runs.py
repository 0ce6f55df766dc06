"""Run detection, segment distances and the bucketed sequencer."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from telemetry_cases import T0
from furrow.operators import runs
from furrow.operators.sequence import day_bucket, gap_starts, sequence

EVENTS = "vehicleId string, vendor string, timestamp bigint, dateTime timestamp, gpsLongitude double, gpsLatitude double"
STEP_KM = 1.111951  # 0.01 degree of latitude on the mean-radius sphere


def ev(vehicle, t, lat, lon=15.0, vendor="claas"):
    ts = None if t is None else T0 + t
    when = None if ts is None else dt.datetime.fromtimestamp(ts, dt.timezone.utc).replace(tzinfo=None)
    return (vehicle, vendor, ts, when, None if lat is None else lon, lat)


def summary(spark, rows):
    df = spark.createDataFrame(rows, EVENTS)
    out = runs.summarize_runs(df).collect()
    return sorted(out, key=lambda r: (r.vehicleId, r.runStartDatetime or dt.datetime.min))


def test_gap_of_exactly_900_continues(spark):
    got = summary(spark, [ev("a", 0, 45.00), ev("a", 900, 45.01), ev("a", 1801, 45.02)])
    assert len(got) == 2
    assert got[0].distanceTraveledKm == pytest.approx(STEP_KM, abs=1e-6)
    assert got[1].distanceTraveledKm == 0.0
    ids = runs.assign_run_id(spark.createDataFrame(
        [ev("a", 0, 45.00), ev("a", 900, 45.01), ev("a", 1801, 45.02)], EVENTS
    )).orderBy("timestamp").collect()
    assert [r.runId for r in ids] == [1, 1, None]
    assert [r.isNewRun for r in ids] == [True, False, True]


def test_missing_fix_is_skipped_not_bridged(spark):
    got = summary(spark, [ev("b", 0, 45.00), ev("b", 10, None), ev("b", 20, 45.01), ev("b", 30, 45.02)])
    assert len(got) == 1
    assert got[0].distanceTraveledKm == pytest.approx(STEP_KM, abs=1e-6)


def test_missing_first_fix_gives_null_start_point(spark):
    got = summary(spark, [ev("c", 0, None), ev("c", 10, 45.00)])
    assert len(got) == 1
    assert got[0].runStartPoint is None
    assert got[0].runEndPoint.lat == 45.00
    assert got[0].distanceTraveledKm == 0.0


def test_run_across_midnight_stays_whole(spark):
    got = summary(spark, [ev("d", 86390, 45.00), ev("d", 86410, 45.01)])
    assert len(got) == 1
    assert got[0].date == dt.date(2024, 1, 1)


def test_ties_at_one_second_order_by_position(spark):
    got = summary(spark, [ev("e", 0, 45.01), ev("e", 0, 45.00), ev("e", 10, 45.02)])
    assert len(got) == 1
    assert got[0].runStartPoint.lat == 45.00
    assert got[0].distanceTraveledKm == pytest.approx(2 * STEP_KM, abs=1e-6)


def test_null_time_is_a_run_of_its_own(spark):
    got = summary(spark, [ev("f", None, 45.00), ev("f", 0, 45.01)])
    assert len(got) == 2
    assert sorted([r.date is None for r in got]) == [False, True]
    assert all(r.distanceTraveledKm == 0.0 for r in got)


def test_null_vehicle_ids_form_one_group(spark):
    got = summary(spark, [ev(None, 0, 45.00), ev(None, 60, 45.01)])
    assert len(got) == 1 and got[0].vehicleId is None


def test_latitude_beyond_90_fails(spark):
    with pytest.raises(Exception, match="latitude"):
        summary(spark, [ev("g", 0, 91.0)])


def test_previous_fix_takes_nulls_as_they_are(spark):
    df = spark.createDataFrame([ev("h", 0, 45.0), ev("h", 5, None), ev("h", 9, 45.2)], EVENTS)
    got = runs.previous_fix(df).orderBy("timestamp").collect()
    assert got[0].prevTimestamp is None
    assert got[1].prevLatitude == 45.0
    assert got[2].prevTimestamp == T0 + 5 and got[2].prevLatitude is None


def plain_sessions(df, gap):
    """Expected numbering from one window over each whole key."""
    w = Window.partitionBy("k").orderBy("t", "x")
    prev = F.lag("t").over(w)
    start = prev.isNull() | F.col("t").isNull() | ((F.col("t") - prev) > gap)
    flagged = df.withColumn("s", start.cast("long")).withColumn("p", prev)
    return flagged.withColumn(
        "n", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_sequence_matches_one_window_per_key(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        k = rnd.choice(["a", "b", None])
        t = None if rnd.random() < 0.03 else rnd.randrange(0, 6 * 86400, 7) + rnd.choice([0, 0, 400, 901])
        rows.append((k, t, i))
    df = spark.createDataFrame(rows, "k string, t bigint, x long")
    got = sequence(
        df,
        key="k",
        order=[F.col("t").asc_nulls_first(), F.col("x")],
        buckets=[day_bucket(F.col("t")), F.when(F.col("t").isNull(), F.col("x"))],
        carry=["t"],
        starts=gap_starts("t", 900),
    ).select("x", "session", "prev_t", "seq").collect()
    want = plain_sessions(df, 900).withColumn(
        "rn", F.row_number().over(Window.partitionBy("k").orderBy("t", "x"))
    ).select("x", "n", "p", "rn").collect()
    g = {r.x: (r.session, r.prev_t, r.seq) for r in got}
    w = {r.x: (r.n, r.p, r.rn) for r in want}
    assert g == w
