"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped whole to every task (rows).
BROADCAST_ROW_LIMIT = 2_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check itself stays bounded.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for a lookup table whose row count was checked.

    A larger table gets no hint, so the planner falls back to a shuffle join
    (and adaptive execution may still broadcast it at runtime).
    """
    return F.broadcast(df) if small_enough(df, max_rows) else df
