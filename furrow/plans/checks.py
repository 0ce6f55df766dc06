"""Data-quality jobs over the raw layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import audit
from furrow.plans.store import TableStore
from furrow.plans.telemetry import build_staged, layer
from furrow.session import fresh_folder
from furrow.sources.raw import read_table


def dump_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and dump day: records, repeats, records without key, late records."""
    return audit.dump_quality_report(layer(spark, root))


def duplicate_claas_rows(spark: SparkSession, root: str) -> DataFrame:
    """Claas rows that arrived more than once, with copy counts and dump days."""
    return audit.duplicate_claas_rows(layer(spark, root).claas)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Records per feed by lateness in days (dump date minus event date)."""
    return audit.late_arrivals(audit.records(layer(spark, root), readings_with_null_values=True))


def quarantine_claas_rows(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Split raw Claas rows into valid rows and a quarantine table with reasons.

    Both tables are written; the quarantine table is returned.
    """
    raw = layer(spark, root)
    store = TableStore(spark, store_root or fresh_folder(spark, "quarantine"))
    checked = audit.validate_claas(raw.claas)
    store.replace(checked.where(F.col("reason").isNull()).drop("reason"), "claas_valid")
    store.replace(
        checked.where(F.col("reason").isNotNull()).select("SerialNumber", "DateTime", "dump_date", "reason"),
        "claas_quarantine",
    )
    return store.read("claas_quarantine")


def gps_quality(spark: SparkSession, root: str) -> DataFrame:
    """Complete, missing, one-sided and zero-zero maker fixes per vehicle."""
    return audit.gps_quality(build_staged(layer(spark, root)).unioned())


def fendt_document_checks(spark: SparkSession, root: str) -> DataFrame:
    """Problem documents per Fendt dump day."""
    return audit.fendt_document_checks(layer(spark, root).fendt_signals)


def serial_number_variants(spark: SparkSession, root: str) -> DataFrame:
    """Claas serial numbers written in several ways."""
    raw = layer(spark, root)
    return audit.serial_number_variants(raw.claas, raw.mapping)


def status_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw values of the Claas status text columns with counts and normal form."""
    return audit.status_text_profile(layer(spark, root).claas)


def signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Readings, empty readings and time span per Fendt machine and signal type."""
    raw = layer(spark, root)
    return audit.signal_coverage(raw.fendt_signals, read_table(spark, root, "signal_catalog"))


def unknown_signal_types(spark: SparkSession, root: str) -> DataFrame:
    """Fendt signal types outside the catalog, with a case-insensitive match."""
    raw = layer(spark, root)
    return audit.unknown_signal_types(raw.fendt_signals, read_table(spark, root, "signal_catalog"))


def unmapped_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles that send data without a tracker mapping."""
    raw = layer(spark, root)
    return audit.unmapped_vehicles(raw.claas, raw.fendt_signals, raw.mapping)


def shared_trackers(spark: SparkSession, root: str) -> DataFrame:
    """Trackers listed for several vehicles and vehicles listed with several trackers."""
    return audit.shared_trackers(layer(spark, root).mapping)


def recent_dumps(spark: SparkSession, root: str, as_of: str | dt.date | None = None, n: int = 3) -> DataFrame:
    """Records per feed and dump day inside the lookback window (all days when
    ``as_of`` is None, as a full refresh reads them)."""
    return audit.recent_dump_counts(layer(spark, root), as_of, n)


def late_row_loss(spark: SparkSession, root: str) -> DataFrame:
    """Records a day-by-day replay of the daily run over the whole dump period
    never stages although a full refresh would."""
    return audit.late_row_loss(audit.records(layer(spark, root)))
