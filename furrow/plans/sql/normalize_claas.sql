-- Raw Claas rows under staging names; status codes rounded half away from zero.
SELECT SerialNumber AS vehicleId,
       DateTime AS dateTime,
       GearShift AS vehicleGearShift,
       AllWheelDriveStatus AS vehicleAllWheelDriveStatus,
       CreeperStatus AS vehicleCreeperStatus,
       CAST(sign(ParkingBreakStatus) * floor(abs(ParkingBreakStatus) + 0.5) AS BIGINT) AS parkingBreakStatus,
       CAST(sign(DifferentialLockStatus) * floor(abs(DifferentialLockStatus) + 0.5) AS BIGINT) AS differentialLockStatus,
       GpsLongitude AS gpsLongitude,
       GpsLatitude AS gpsLatitude,
       TotalWorkingHours AS workingHours,
       Engine_rpm AS engineRpm,
       EngineLoad AS engineLoad,
       FuelConsumption_l_h AS fuelConsumptionLph,
       SpeedGearbox_km_h AS speedGearboxKph,
       SpeedRadar_km_h AS speedRadarKph,
       TempCoolant_C AS tempCoolantC,
       PtoFront_rpm AS ptoFrontRpm,
       PtoRear_rpm AS proRearRpm,
       TempAmbient_C AS tempAmbientC
FROM claas_dump
