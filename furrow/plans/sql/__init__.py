"""DuckDB formulations of the jobs, used to check them.

Each ``<name>.sql`` computes what the job of that name returns, from the raw
tables registered as views under their own names. Files that read the unified
table as ``combined``, the union of both makers' rows as ``unioned`` or the
run summary as ``runs`` get those placed in front of them as CTEs by
:func:`query_text`.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent

STANDALONE = (
    "normalize_claas",
    "normalize_wialon",
    "unnest_signals",
    "unnest_route",
    "attach_gps",
    "map_vehicle_ids",
    "recent_dumps",
    "duplicate_claas_rows",
    "late_arrivals",
    "status_text_profile",
    "serial_number_variants",
    "shared_trackers",
    "signal_coverage",
    "unknown_signal_types",
    "fendt_daily_fuel",
    "dump_quality_report",
    "fendt_document_checks",
    "unmapped_vehicles",
    "tracker_run_summary",
    "union_vendors",
    "driver_daily_distance",
    "quarantine_claas_rows",
)

OVER_OUTPUTS = (
    "previous_fix",
    "assign_run_id",
    "segment_distances",
    "daily_vehicle_distance",
    "fleet_daily_summary",
    "top_vehicles_by_distance",
    "hourly_signal_stats",
    "engine_hours_daily",
    "latest_vehicle_state",
    "idle_time_daily",
    "coolant_alert_episodes",
    "gps_quality",
    "tracker_match_rate",
    "vehicle_daily_report",
    "fuel_efficiency_daily",
)

NAMES = STANDALONE + OVER_OUTPUTS


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _over_outputs(body: str) -> str:
    text = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    head = (
        f"WITH combined AS (\n{_read('unified_telemetry')}\n),\n"
        f"unioned AS (\n{_read('union_vendors')}\n),\n"
        f"runs AS (\n{_read('run_summary')}\n)"
    )
    if text[:4].upper() == "WITH":
        return f"{head},\n{text[4:].lstrip()}"
    return f"{head}\n{text}"


def query_text(name: str) -> str:
    """Complete DuckDB SQL for ``name`` over the raw tables."""
    if name in OVER_OUTPUTS:
        return _over_outputs(_read(name))
    return _read(name)
