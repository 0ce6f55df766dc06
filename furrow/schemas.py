"""Input schemas, staging renames and published column orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Declared layout of a Claas CSV dump, in file order: raw name and type.
CLAAS_RAW_COLUMNS = [
    ("DateTime", "timestamp"),
    ("SerialNumber", "string"),
    ("GpsLongitude", "double"),
    ("GpsLatitude", "double"),
    ("TotalWorkingHours", "double"),
    ("Engine_rpm", "double"),
    ("EngineLoad", "double"),
    ("FuelConsumption_l_h", "double"),
    ("SpeedGearbox_km_h", "double"),
    ("SpeedRadar_km_h", "double"),
    ("TempCoolant_C", "double"),
    ("PtoFront_rpm", "double"),
    ("PtoRear_rpm", "double"),
    ("GearShift", "double"),
    ("TempAmbient_C", "double"),
    ("ParkingBreakStatus", "double"),
    ("DifferentialLockStatus", "double"),
    ("AllWheelDriveStatus", "string"),
    ("CreeperStatus", "string"),
]
CLAAS_CSV_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in CLAAS_RAW_COLUMNS)

# Claas staging columns in published order: staged name, raw name.
# The two status codes are rounded to integers; everything else keeps its value.
CLAAS_STAGING = [
    ("vehicleId", "SerialNumber"),
    ("dateTime", "DateTime"),
    ("vehicleGearShift", "GearShift"),
    ("vehicleAllWheelDriveStatus", "AllWheelDriveStatus"),
    ("vehicleCreeperStatus", "CreeperStatus"),
    ("parkingBreakStatus", "ParkingBreakStatus"),
    ("differentialLockStatus", "DifferentialLockStatus"),
    ("gpsLongitude", "GpsLongitude"),
    ("gpsLatitude", "GpsLatitude"),
    ("workingHours", "TotalWorkingHours"),
    ("engineRpm", "Engine_rpm"),
    ("engineLoad", "EngineLoad"),
    ("fuelConsumptionLph", "FuelConsumption_l_h"),
    ("speedGearboxKph", "SpeedGearbox_km_h"),
    ("speedRadarKph", "SpeedRadar_km_h"),
    ("tempCoolantC", "TempCoolant_C"),
    ("ptoFrontRpm", "PtoFront_rpm"),
    ("proRearRpm", "PtoRear_rpm"),
    ("tempAmbientC", "TempAmbient_C"),
]
CLAAS_STATUS_COLUMNS = ("parkingBreakStatus", "differentialLockStatus")

# Tracker dump: data columns and their types, bound by header name.
WIALON_RAW_COLUMNS = [
    ("unit_id", "bigint"),
    ("dateTime", "timestamp"),
    ("driverId", "bigint"),
    ("gpsLongitude", "double"),
    ("gpsLatitude", "double"),
    ("speed", "double"),
    ("altitude", "double"),
    ("course", "double"),
    ("satellites", "bigint"),
]

# Tracker staging columns in published order: staged name, raw name.
WIALON_STAGING = [
    ("vehicleId", "unit_id"),
    ("dateTime", "dateTime"),
    ("driverId", "driverId"),
    ("gpsLongitude", "gpsLongitude"),
    ("gpsLatitude", "gpsLatitude"),
    ("vehicleSpeed", "speed"),
    ("vehicleAltitude", "altitude"),
    ("vehicleCourse", "course"),
]

FENDT_SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("machineId", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField(
            "datas",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("signalGroup", T.StringType()),
                        T.StructField("unit", T.StringType()),
                        T.StructField(
                            "values",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("timestamp", T.LongType()),
                                        T.StructField("value", T.DoubleType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

FENDT_GPS_SCHEMA = T.StructType(
    [
        T.StructField("machineId", T.LongType()),
        T.StructField(
            "route",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("t", T.LongType()),
                        T.StructField("lng", T.DoubleType()),
                        T.StructField("lat", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

MAPPING_SCHEMA = "telemetryId string, wialonVehicleId bigint"

# Vendor tags of the unified table, with a small integer code each so that
# "first event's vendor" can be picked by a hash aggregate.
VENDORS = ("fendt", "claas")

# Tracker columns added to the unified table: published name, staged name.
TRACKER_ENRICHMENT = [
    ("wialonGpsLongitude", "gpsLongitude"),
    ("wialonGpsLatitude", "gpsLatitude"),
    ("driverId", "driverId"),
    ("vehicleSpeed", "vehicleSpeed"),
    ("vehicleAltitude", "vehicleAltitude"),
    ("vehicleCourse", "vehicleCourse"),
]


@dataclass(frozen=True)
class Signal:
    """One catalog entry: maker signal type, unified column, Claas source."""

    type: str
    column: str
    claas_column: str | None
    position: int


@dataclass(frozen=True)
class SignalCatalog:
    """The shared signal schema, in output order."""

    signals: tuple[Signal, ...]

    @property
    def columns(self) -> list[str]:
        return [s.column for s in self.signals]

    @property
    def types(self) -> list[str]:
        return [s.type for s in self.signals]

    @classmethod
    def from_frame(cls, catalog: DataFrame, max_entries: int = 1000) -> "SignalCatalog":
        """Read the catalog table; it defines output columns, so it is small.

        The number of rows is checked before anything is collected.
        """
        bounded = catalog.select("type", "column_name", "claas_column", "position").limit(
            max_entries + 1
        )
        rows = bounded.collect()
        if len(rows) > max_entries:
            raise ValueError(f"signal catalog has more than {max_entries} entries")
        ordered = sorted(rows, key=lambda r: r["position"])
        return cls(
            tuple(
                Signal(r["type"], r["column_name"], r["claas_column"], int(r["position"]))
                for r in ordered
            )
        )


def stg_claas_columns() -> list[str]:
    names = [n for n, _ in CLAAS_STAGING]
    return names[:1] + ["wialonVehicleId"] + names[1:]


def stg_fendt_columns(catalog: SignalCatalog) -> list[str]:
    return [
        "vehicleId",
        "wialonVehicleId",
        "timestamp",
        "dateTime",
        "gpsLongitude",
        "gpsLatitude",
        *catalog.columns,
    ]


def union_columns(catalog: SignalCatalog) -> list[str]:
    return [
        "vehicleId",
        "wialonVehicleId",
        "timestamp",
        "dateTime",
        "gpsLongitude",
        "gpsLatitude",
        *catalog.columns,
        "vendor",
    ]


def combined_columns(catalog: SignalCatalog) -> list[str]:
    return [
        "vehicleId",
        "timestamp",
        "dateTime",
        "gpsLongitude",
        "gpsLatitude",
        "wialonGpsLongitude",
        "wialonGpsLatitude",
        *catalog.columns,
        "driverId",
        "vehicleSpeed",
        "vehicleAltitude",
        "vehicleCourse",
        "vendor",
    ]


RUN_SUMMARY_COLUMNS = [
    "date",
    "vehicleId",
    "runStartDatetime",
    "runEndDatetime",
    "runStartPoint",
    "runEndPoint",
    "distanceTraveledKm",
    "vendor",
]
