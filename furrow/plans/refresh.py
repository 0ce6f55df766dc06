"""The daily refresh, the full refresh and replays over a table store.

A normal (daily) refresh as of day D reads, per feed, the dumps dated D - n
through D, keeps rows strictly after the feed's high-water mark (the largest
event time already staged), appends them to staging, then rebuilds the unified
table and the run summary in full. A missing or empty staging table takes its
whole window. Claas and tracker rows are gated on ``dateTime``; Fendt readings
and fixes share one mark, the largest ``timestamp`` of ``stg_fendt``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators import staging as st
from furrow.operators.runs import summarize_runs
from furrow.plans.store import TableStore
from furrow.plans.telemetry import Staged, build_staged
from furrow.sources.raw import RawLayer, as_date, register_raw_views

STAGING_TABLES = ("stg_claas", "stg_wialon", "stg_fendt")
OUTPUT_TABLES = ("combined", "combined_aggregated")
ALL_TABLES = STAGING_TABLES + OUTPUT_TABLES

# Staging table -> event-time column its high-water mark is taken on.
MARK_COLUMNS = {"stg_claas": "dateTime", "stg_wialon": "dateTime", "stg_fendt": "timestamp"}

# No event time lies after this one.
LATEST_MICROS = 2**63 - 1

Step = Callable[[str], None]


def _noop(_: str) -> None:
    return None


def mark_micros(store: TableStore, table: str) -> int | None:
    """The table's high-water mark in epoch microseconds (None: first build).

    Nothing is later than the mark of a table whose rows all lack a time.
    Returned as an integer so no time-zone conversion touches it on its way
    through the driver.
    """
    col = F.col(MARK_COLUMNS[table])
    micros = F.unix_micros(col) if table != "stg_fendt" else col * F.lit(1_000_000)
    mark = store.column_max(table, "mark_us", micros)
    if mark is None and (rows := store.read(table)) is not None and not rows.isEmpty():
        return LATEST_MICROS
    return mark


def high_water_marks(store: TableStore) -> DataFrame:
    """One row per staging table: the largest event time stored, as an instant."""
    spark = store.spark
    parts = []
    for table in STAGING_TABLES:
        df = store.read(table)
        if df is None:
            parts.append(
                spark.createDataFrame([(table, None)], "table_name string, mark timestamp")
            )
            continue
        col = F.col(MARK_COLUMNS[table])
        instant = F.timestamp_seconds(col) if table == "stg_fendt" else col
        parts.append(
            df.agg(F.max(instant).alias("mark")).select(F.lit(table).alias("table_name"), "mark")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _after(df: DataFrame, column: str, micros: int | None, epoch_seconds: bool = False) -> DataFrame:
    if micros is None:
        return df
    if epoch_seconds:
        return df.where(F.col(column) * F.lit(1_000_000) > F.lit(micros).cast("long"))
    return df.where(F.col(column) > F.timestamp_micros(F.lit(micros)))


def empty_staged(raw: RawLayer) -> Staged:
    """Staging frames with the right schemas and no rows (built once per raw layer)."""
    cached = raw.__dict__.get("_empty_staged")
    if cached is None:
        none = F.lit(False)
        cached = build_staged(
            raw,
            claas=raw.claas.where(none),
            wialon=raw.wialon.where(none),
            signals=raw.fendt_signals.where(none),
            gps=raw.fendt_gps.where(none),
            mapping=raw.mapping.where(none),
        )
        object.__setattr__(raw, "_empty_staged", cached)
    return cached


def stored_staging(raw: RawLayer, store: TableStore) -> Staged:
    empty = empty_staged(raw)

    def stored(name: str, fallback: DataFrame) -> DataFrame:
        df = store.read(name)
        return fallback if df is None else df

    return Staged(
        claas=stored("stg_claas", empty.claas),
        wialon=stored("stg_wialon", empty.wialon),
        fendt=stored("stg_fendt", empty.fendt),
        catalog=empty.catalog,
    )


def rebuild_outputs(
    raw: RawLayer, store: TableStore, step: Step = _noop, incremental_runs: bool = False
) -> None:
    """Rebuild ``combined`` from staging, then ``combined_aggregated`` from it.

    With ``incremental_runs`` the run summary keeps the stored runs of
    vehicles whose events did not change and recomputes only the others.
    """
    staged = stored_staging(raw, store)
    previous_combined = store.read("combined")
    previous_runs = store.read("combined_aggregated")
    step("combined")
    store.replace(staged.combined(), "combined", sort_by=["vehicleId", "timestamp"])
    step("combined_aggregated")
    combined = store.read("combined")
    if incremental_runs and previous_runs is not None:
        runs = incremental_run_summary(previous_runs, previous_combined, combined)
    else:
        runs = summarize_runs(combined)
    store.replace(runs, "combined_aggregated")


def stage_batches(
    raw: RawLayer, store: TableStore, as_of: str | dt.date, n: int = 3, step: Step = _noop
) -> None:
    """Append the lookback window's rows past each staging table's mark."""
    mapping = st.mapping_lookup(raw.mapping)
    catalog = raw.catalog()
    dumps = register_raw_views(raw, as_of, n)

    step("stg_claas")
    claas = _after(dumps["claas"], "DateTime", mark_micros(store, "stg_claas"))
    store.append(st.stage_claas(claas, mapping), "stg_claas", sort_by=["vehicleId", "dateTime"])

    step("stg_wialon")
    wialon = _after(
        dumps["wialon"], "dateTime", mark_micros(store, "stg_wialon")
    )
    store.append(st.stage_wialon(wialon), "stg_wialon", sort_by=["vehicleId", "dateTime"])

    step("stg_fendt")
    mark = mark_micros(store, "stg_fendt")
    readings = _after(
        st.unnest_signals(dumps["fendt_signals"]), "timestamp", mark, True
    )
    fixes = _after(
        st.unnest_route(dumps["fendt_gps"]), "timestamp", mark, True
    )
    store.append(
        st.stage_fendt(readings, fixes, mapping, catalog),
        "stg_fendt",
        sort_by=["vehicleId", "timestamp"],
    )


def daily_refresh(
    raw: RawLayer,
    store: TableStore,
    as_of: str | dt.date,
    n: int = 3,
    step: Step = _noop,
    incremental_runs: bool = False,
) -> None:
    """One normal run as of ``as_of``. ``step`` is called before each table is
    written, which lets an operator stop a run at a chosen point."""
    stage_batches(raw, store, as_of, n, step)
    rebuild_outputs(raw, store, step, incremental_runs)


def build_staging(
    raw: RawLayer, store: TableStore, last_dump: str | dt.date | None = None, mapping: DataFrame | None = None
) -> None:
    """Rebuild the three staging tables from every dump (up to ``last_dump``
    if given), with no lookback window and no high-water filter."""

    def upto(df: DataFrame) -> DataFrame:
        return df if last_dump is None else df.where(F.col("dump_date") <= F.lit(as_date(last_dump)))

    dumps = register_raw_views(raw)
    staged = build_staged(
        raw,
        claas=upto(dumps["claas"]),
        wialon=upto(dumps["wialon"]),
        signals=upto(dumps["fendt_signals"]),
        gps=upto(dumps["fendt_gps"]),
        mapping=mapping,
    )
    store.replace(staged.claas, "stg_claas", sort_by=["vehicleId", "dateTime"])
    store.replace(staged.wialon, "stg_wialon", sort_by=["vehicleId", "dateTime"])
    store.replace(staged.fendt, "stg_fendt", sort_by=["vehicleId", "timestamp"])


def full_refresh(
    raw: RawLayer, store: TableStore, last_dump: str | dt.date | None = None, mapping: DataFrame | None = None
) -> None:
    """Rebuild all five tables from every dump (up to ``last_dump`` if given),
    with the raw layer's id mapping or another one."""
    build_staging(raw, store, last_dump, mapping)
    rebuild_outputs(raw, store)


def dump_day_span(raw: RawLayer) -> tuple[dt.date, dt.date]:
    """First and last dump day over all feeds."""
    spans = [
        raw.feed(f).agg(F.min("dump_date").alias("lo"), F.max("dump_date").alias("hi"))
        for f in ("claas", "wialon", "fendt_signals", "fendt_gps")
    ]
    u = spans[0]
    for s in spans[1:]:
        u = u.unionByName(s)
    row = u.agg(F.min("lo"), F.max("hi")).first()
    return row[0], row[1]


def replay(
    raw: RawLayer,
    store: TableStore,
    first_day: str | dt.date | None = None,
    last_day: str | dt.date | None = None,
    n: int = 3,
    outputs_daily: bool = True,
) -> None:
    """Run the daily refresh for every day in order, as production would have.

    Defaults to the span of dump days present in the raw layer. Each day's
    rebuild of the output tables replaces them in full, so for their last state
    alone they can be built once, after the last day (``outputs_daily=False``).
    """
    if first_day is None or last_day is None:
        lo, hi = dump_day_span(raw)
        first_day = first_day or lo
        last_day = last_day or hi
    day, end = as_date(first_day), as_date(last_day)
    while day <= end:
        if outputs_daily or day == end:
            daily_refresh(raw, store, day, n)
        else:
            stage_batches(raw, store, day, n)
        day += dt.timedelta(days=1)


def table_counts(store: TableStore, tables: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Row count of each table, one row per table."""
    out = store.row_count(tables[0])
    for t in tables[1:]:
        out = out.unionByName(store.row_count(t))
    return out


def changed_vehicles(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Vehicle ids whose event rows differ between two versions of ``combined``.

    Compares per-vehicle row counts and an order-independent hash sum of the
    event columns, so only vehicles whose runs can differ are recomputed.
    """
    cols = ["vehicleId", "vendor", "timestamp", "dateTime", "gpsLongitude", "gpsLatitude"]

    def fingerprint(df: DataFrame) -> DataFrame:
        return df.groupBy("vehicleId").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")
        )

    new = fingerprint(after)
    if before is None:
        return new.select("vehicleId")
    old = fingerprint(before)
    j = new.alias("a").join(old.alias("b"), F.col("a.vehicleId").eqNullSafe(F.col("b.vehicleId")), "full")
    differs = ~(F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.h").eqNullSafe(F.col("b.h")))
    return j.where(differs).select(F.coalesce(F.col("a.vehicleId"), F.col("b.vehicleId")).alias("vehicleId"))


def incremental_run_summary(
    previous_runs: DataFrame, previous_combined: DataFrame | None, combined: DataFrame
) -> DataFrame:
    """Run summary after a refresh, recomputing only vehicles with changed rows.

    Other vehicles keep their stored runs. The changed set is one row per
    vehicle; it is broadcast after a size check, so even a vehicle holding a
    large share of rows does not become a skewed join key.
    """
    from furrow.operators.joins import lookup_side

    changed = lookup_side(changed_vehicles(previous_combined, combined).withColumnRenamed("vehicleId", "_cv"))
    is_changed = F.col("vehicleId").eqNullSafe(F.col("_cv"))
    fresh = summarize_runs(combined.join(changed, is_changed, "left_semi"))
    kept = previous_runs.join(changed, is_changed, "left_anti")
    return kept.unionByName(fresh)


def run_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Runs that one version of the run summary adds to, changes in or removes
    from another. Runs match on vehicle (null equals null) and start."""

    def runs(df: DataFrame, when: str) -> DataFrame:
        return df.where(F.col("runStartDatetime").isNotNull()).select(
            F.col("vehicleId").alias(f"vehicle_{when}"), F.col("runStartDatetime").alias(f"start_{when}"),
            F.col("runEndDatetime").alias(f"end_{when}"), F.col("distanceTraveledKm").alias(f"km_{when}"),
        )

    same = F.col("vehicle_before").eqNullSafe(F.col("vehicle_after")) & (F.col("start_before") == F.col("start_after"))
    differs = ~F.col("end_before").eqNullSafe(F.col("end_after")) | (F.abs(F.col("km_before") - F.col("km_after")) > 0.001)
    change = F.when(F.col("start_before").isNull(), "added").when(F.col("start_after").isNull(), "removed").when(differs, "changed")
    return (
        runs(before, "before").join(runs(after, "after"), same, "full")
        .select(
            F.coalesce("vehicle_before", "vehicle_after").alias("vehicleId"), F.coalesce("start_before", "start_after").alias("runStartDatetime"),
            change.alias("change"), "end_before", "end_after", "km_before", "km_after",
        )
        .where(F.col("change").isNotNull())
    )
