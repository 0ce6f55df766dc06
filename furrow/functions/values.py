"""Scalar conversions used across staging and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp (an absolute instant)."""
    return F.timestamp_seconds(seconds)


def timestamp_to_epoch(ts: Column) -> Column:
    """A timestamp to whole epoch seconds, rounded down."""
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant; the session zone is pinned to UTC."""
    return F.to_date(ts)


def id_to_string(value: Column) -> Column:
    """A machine id written as decimal text, for lookups keyed by text."""
    return value.cast("string")


def status_to_int(value: Column) -> Column:
    """A float status code to an integer, rounding half away from zero.

    A bare cast would truncate (2.5 -> 2); ``round`` uses HALF_UP.
    """
    return F.round(value).cast("long")


def metres_to_km(metres: Column) -> Column:
    return metres / F.lit(1000.0)
