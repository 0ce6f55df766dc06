"""Table store, upsert, lookback and the incremental refresh pieces."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from furrow.operators import audit
from furrow.plans.store import TableStore, merge_upsert, upsert
from furrow.sources.raw import lookback_window, scan_recent_dumps


def store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="furrow-test-store-"))


def test_lookback_covers_n_plus_one_days(spark):
    assert lookback_window("2024-01-06", 3) == (dt.date(2024, 1, 3), dt.date(2024, 1, 6))
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 8)], "dump_date date")
    got = sorted(r.dump_date.day for r in scan_recent_dumps(df, "2024-01-06").collect())
    assert got == [3, 4, 5, 6]


def test_upsert_replaces_matches_and_keeps_null_keys(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 5)], "k string, v long")
    b = spark.createDataFrame([("b", 3), ("c", 4), ("c", 4), (None, 6)], "k string, v long")
    got = sorted(upsert(t, b, ["k"]).collect(), key=lambda r: (r.k or "", r.v))
    assert [(r.k, r.v) for r in got] == [(None, 5), (None, 6), ("a", 1), ("b", 3), ("c", 4), ("c", 4)]


def test_store_publishes_only_committed_segments(spark):
    s = store(spark)
    assert s.read("t") is None
    s.replace(spark.createDataFrame([(1,), (2,)], "x long"), "t")
    s.append(spark.createDataFrame([(3,)], "x long"), "t")
    # a stopped write: files without the commit marker
    spark.createDataFrame([(99,)], "x long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(s._next_path("t", "append"))
    assert sorted(r.x for r in s.read("t").collect()) == [1, 2, 3]
    s.replace(spark.createDataFrame([(7,)], "x long"), "t")
    assert [r.x for r in s.read("t").collect()] == [7]
    merge_upsert(s, "t", spark.createDataFrame([(7,), (8,)], "x long"), ["x"])
    assert sorted(r.x for r in s.read("t").collect()) == [7, 8]
    s.append(spark.createDataFrame([(9,)], "x long"), "t")
    s.compact("t")
    assert len(s.live_segments("t")) == 1
    assert sorted(r.x for r in s.read("t").collect()) == [7, 8, 9]
    assert s.column_max("t", "x", F.col("x")) == 9


def test_after_high_water_counts_strictly_after_the_mark(spark):
    day = dt.date(2024, 1, 5)
    mark = dt.datetime(2024, 1, 5, 0, 1, 40)
    recs = spark.createDataFrame(
        [("claas", day, "v", dt.datetime(2024, 1, 5, 0, 1, 39)),
         ("claas", day, "v", mark),
         ("claas", day, "v", dt.datetime(2024, 1, 5, 0, 1, 41)),
         ("claas", day, "v", None)],
        "feed string, dump_date date, vehicle string, time timestamp",
    )
    marks = spark.createDataFrame([("stg_claas", mark)], "table_name string, mark timestamp")
    got = audit.after_high_water(recs, marks, "2024-01-06").collect()
    assert [(r.passing, r.dropped) for r in got] == [(1, 3)]


def test_late_row_loss_follows_the_running_mark(spark):
    rows = [
        ("claas", dt.date(2024, 1, 1), "v", dt.datetime(2024, 1, 1, 10)),
        ("claas", dt.date(2024, 1, 2), "v", dt.datetime(2024, 1, 2, 10)),
        # dumped late: before the mark left by day 2
        ("claas", dt.date(2024, 1, 3), "w", dt.datetime(2024, 1, 2, 9)),
        ("claas", dt.date(2024, 1, 3), "w", dt.datetime(2024, 1, 2, 11)),
        ("claas", dt.date(2024, 1, 3), "w", None),
    ]
    recs = spark.createDataFrame(rows, "feed string, dump_date date, vehicle string, time timestamp")
    got = audit.late_row_loss(recs).collect()
    assert [(r.feed, r.dump_date.day, r.lost_records) for r in got] == [("claas", 3, 2)]


def test_quarantine_reasons_in_check_order(spark):
    d = dt.date(2024, 1, 2)
    rows = [
        ("  ", dt.datetime(2024, 1, 2), 1.0, 1.0),
        ("A", None, 1.0, 1.0),
        ("A", dt.datetime(2000, 1, 1), 1.0, 1.0),
        ("A", dt.datetime(2024, 1, 3), 1.0, 1.0),
        ("A", dt.datetime(2024, 1, 2), 1.0, 91.0),
        ("A", dt.datetime(2024, 1, 2), 0.0, 0.0),
        ("A", dt.datetime(2024, 1, 2, 23, 59), 1.0, None),
    ]
    df = spark.createDataFrame(
        [(s, t, lon, lat, d) for s, t, lon, lat in rows],
        "SerialNumber string, DateTime timestamp, GpsLongitude double, GpsLatitude double, dump_date date",
    )
    got = [r.reason for r in audit.validate_claas(df).collect()]
    assert got == ["null_serial", "null_time", "time_out_of_range", "time_out_of_range",
                   "bad_coordinates", "null_island", None]


def test_trim_space_removes_no_break_spaces(spark):
    df = spark.createDataFrame([("\u00a0 ab c \t\u00a0",)], "s string")
    assert df.select(audit.trim_space(F.col("s")).alias("t")).first().t == "ab c"
