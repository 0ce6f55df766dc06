"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from furrow.functions.geo import (
    EARTH_RADIUS_M,
    checked_latitude,
    geo_point,
    haversine_m,
)
from furrow.functions.values import (
    epoch_to_timestamp,
    id_to_string,
    metres_to_km,
    status_to_int,
    timestamp_to_epoch,
    utc_date,
)

__all__ = [
    "EARTH_RADIUS_M",
    "checked_latitude",
    "epoch_to_timestamp",
    "geo_point",
    "haversine_m",
    "id_to_string",
    "metres_to_km",
    "status_to_int",
    "timestamp_to_epoch",
    "utc_date",
]
