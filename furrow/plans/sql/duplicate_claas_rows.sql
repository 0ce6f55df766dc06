-- Claas rows equal in all 19 raw columns that arrived two or more times.
SELECT SerialNumber, DateTime, count(*) AS copies, count(DISTINCT dump_date) AS dump_days,
       min(dump_date) AS first_dump, max(dump_date) AS last_dump
FROM claas_dump
GROUP BY DateTime, SerialNumber, GpsLongitude, GpsLatitude, TotalWorkingHours, Engine_rpm, EngineLoad,
         FuelConsumption_l_h, SpeedGearbox_km_h, SpeedRadar_km_h, TempCoolant_C, PtoFront_rpm, PtoRear_rpm,
         GearShift, TempAmbient_C, ParkingBreakStatus, DifferentialLockStatus, AllWheelDriveStatus, CreeperStatus
HAVING count(*) >= 2
