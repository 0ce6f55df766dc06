"""Day files replace exactly their own days."""

from __future__ import annotations

from furrow.sources.loaders import load_dumps
from furrow.sources.raw import table_path

HEADER = (
    "DateTime,SerialNumber,GpsLongitude,GpsLatitude,TotalWorkingHours,Engine_rpm,EngineLoad,FuelConsumption_l_h,SpeedGearbox_km_h,"
    "SpeedRadar_km_h,TempCoolant_C,PtoFront_rpm,PtoRear_rpm,GearShift,TempAmbient_C,ParkingBreakStatus,DifferentialLockStatus,"
    "AllWheelDriveStatus,CreeperStatus\n"
)


def test_a_day_whose_new_file_has_no_rows_becomes_empty(spark, tmp_path):
    from furrow.sources.loaders import FEEDS

    spec = FEEDS["claas"]
    row = "2024-01-01 10:00:00,A1," + ",".join(["1.0"] * 15) + ",on,off\n"
    for round_, second in enumerate((HEADER + row, HEADER)):
        landing = tmp_path / f"landing{round_}"
        landing.mkdir()
        (landing / f"{spec.prefix}_2024-01-01.{spec.extension}").write_text(HEADER + row)
        (landing / f"{spec.prefix}_2024-01-02.{spec.extension}").write_text(second)
        load_dumps(spark, str(landing), str(tmp_path / "raw"), "claas")
    days = spark.read.parquet(table_path(str(tmp_path / "raw"), spec.table)).select("dump_date").collect()
    assert [str(r["dump_date"]) for r in days] == ["2024-01-01"]
