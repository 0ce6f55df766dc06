"""Jobs that build the staging, unified and run tables from a raw-layer root.

Each job takes a SparkSession and the raw-layer root and returns a lazy
DataFrame; nothing is collected. Full builds read every dump.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import runs as run_ops
from furrow.operators import staging as st
from furrow.operators import unify as un
from furrow.schemas import SignalCatalog
from furrow.session import use_utc
from furrow.sources.raw import RawLayer


def layer(spark: SparkSession, root: str) -> RawLayer:
    use_utc(spark)
    return RawLayer(spark, root)


@dataclass(frozen=True)
class Staged:
    """The three staging tables and the catalog they were built with."""

    claas: DataFrame
    wialon: DataFrame
    fendt: DataFrame
    catalog: SignalCatalog

    def unioned(self) -> DataFrame:
        return un.union_vendors(self.fendt, self.claas, self.catalog)

    def combined(self) -> DataFrame:
        return un.enrich_with_tracker(self.unioned(), self.wialon, self.catalog)


def build_staged(
    raw: RawLayer,
    claas: DataFrame | None = None,
    wialon: DataFrame | None = None,
    signals: DataFrame | None = None,
    gps: DataFrame | None = None,
    mapping: DataFrame | None = None,
) -> Staged:
    """Full staging build; pass filtered raw frames to build from a subset of dumps."""
    catalog = raw.catalog()
    mapping = st.mapping_lookup(raw.mapping if mapping is None else mapping)
    signals = raw.fendt_signals if signals is None else signals
    gps = raw.fendt_gps if gps is None else gps
    return Staged(
        claas=st.stage_claas(raw.claas if claas is None else claas, mapping),
        wialon=st.stage_wialon(raw.wialon if wialon is None else wialon),
        fendt=st.stage_fendt(st.unnest_signals(signals), st.unnest_route(gps), mapping, catalog),
        catalog=catalog,
    )


def normalize_claas(spark: SparkSession, root: str) -> DataFrame:
    """Raw Claas rows under staging names and types."""
    return st.normalize_claas(layer(spark, root).claas)


def normalize_wialon(spark: SparkSession, root: str) -> DataFrame:
    """Raw tracker rows reduced to the eight staging columns."""
    return st.normalize_wialon(layer(spark, root).wialon)


def unnest_signals(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null Fendt reading as one row."""
    return st.unnest_signals(layer(spark, root).fendt_signals)


def unnest_route(spark: SparkSession, root: str) -> DataFrame:
    """Every Fendt GPS fix as one row."""
    return st.unnest_route(layer(spark, root).fendt_gps)


def attach_gps(spark: SparkSession, root: str) -> DataFrame:
    """Fendt readings with the fix of the same machine and second."""
    raw = layer(spark, root)
    return st.attach_gps(st.unnest_signals(raw.fendt_signals), st.unnest_route(raw.fendt_gps)).select(
        "vehicleId", "type", "timestamp", "value", "gpsLongitude", "gpsLatitude"
    )


def pivot_signals(spark: SparkSession, root: str) -> DataFrame:
    """Fendt readings pivoted to one wide row per machine, second and position."""
    raw = layer(spark, root)
    readings = st.attach_gps(st.unnest_signals(raw.fendt_signals), st.unnest_route(raw.fendt_gps))
    return st.pivot_signals(readings, raw.catalog())


def map_vehicle_ids(spark: SparkSession, root: str) -> DataFrame:
    """Tracker of every maker vehicle id that sends data."""
    raw = layer(spark, root)
    return st.map_vehicle_ids(raw.claas, raw.fendt_signals, raw.mapping)


def stage_claas(spark: SparkSession, root: str) -> DataFrame:
    """Claas staging table after a full build from every dump."""
    return build_staged(layer(spark, root)).claas


def stage_wialon(spark: SparkSession, root: str) -> DataFrame:
    """Tracker staging table after a full build from every dump."""
    return build_staged(layer(spark, root)).wialon


def stage_fendt(spark: SparkSession, root: str) -> DataFrame:
    """Fendt staging table after a full build from every dump."""
    return build_staged(layer(spark, root)).fendt


def union_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Both makers' staged rows in the shared schema."""
    return build_staged(layer(spark, root)).unioned()


def unified_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The unified telemetry table (``combined``)."""
    return build_staged(layer(spark, root)).combined()


def previous_fix(spark: SparkSession, root: str) -> DataFrame:
    """Every unified event with its vehicle's previous event time and position."""
    return run_ops.previous_fix(unified_telemetry(spark, root))


def assign_run_id(spark: SparkSession, root: str) -> DataFrame:
    """Every unified event with its run-start flag and backward run number."""
    return run_ops.assign_run_id(unified_telemetry(spark, root))


def segment_distances(spark: SparkSession, root: str) -> DataFrame:
    """Every unified event with its segment length in metres."""
    return run_ops.segment_distances(unified_telemetry(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per vehicle run (``combined_aggregated``).

    Runs are built before tracker rows are matched: a repeated match only adds
    an event at the same place and time, which changes no run."""
    return run_ops.summarize_runs(union_vendors(spark, root))
