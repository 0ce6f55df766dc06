"""Run properties on generated events (hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetry_cases import T0
from furrow.operators import runs

EVENTS = "vehicleId string, vendor string, timestamp bigint, dateTime timestamp, gpsLongitude double, gpsLatitude double"

event = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=4 * 86400)),
    st.one_of(st.none(), st.floats(min_value=44.0, max_value=46.0, allow_nan=False)),
)


def frame(spark, rows):
    data = []
    for vid, t, lat in rows:
        ts = None if t is None else T0 + t
        when = None if ts is None else dt.datetime.fromtimestamp(ts, dt.timezone.utc).replace(tzinfo=None)
        data.append((vid, "claas", ts, when, None if lat is None else 15.0, lat))
    return spark.createDataFrame(data, EVENTS)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=60))
def test_runs_are_separated_complete_and_order_free(spark, rows):
    df = frame(spark, rows)
    got = runs.summarize_runs(df).collect()
    # every run has a non-negative distance
    assert all(r.distanceTraveledKm is not None and r.distanceTraveledKm >= 0 for r in got)
    # runs of one vehicle are more than 900 s apart
    by_vehicle: dict = {}
    for r in got:
        if r.runStartDatetime is not None:
            by_vehicle.setdefault(r.vehicleId, []).append((r.runStartDatetime, r.runEndDatetime))
    for spans in by_vehicle.values():
        spans.sort()
        for (s0, e0), (s1, _) in zip(spans, spans[1:]):
            assert (s1 - e0).total_seconds() > 900
    # events without a time are runs of their own
    nulls = sum(1 for _, t, _ in rows if t is None)
    assert sum(1 for r in got if r.runStartDatetime is None) == nulls
    # the input's partitioning does not matter
    again = runs.summarize_runs(df.repartition(7, F.rand(seed=1))).collect()
    key = lambda r: (str(r.vehicleId), str(r.runStartDatetime), str(r.runEndDatetime), round(r.distanceTraveledKm, 9))
    assert sorted(map(key, got)) == sorted(map(key, again))
