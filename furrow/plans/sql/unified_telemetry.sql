-- The unified telemetry table computed straight from the raw tables, for
-- comparison with the Spark job. Readings are matched to catalog columns by
-- joining the signal_catalog table, then pivoted with PIVOT; Claas rows take
-- their six signals from the catalog's Claas column names.
WITH series AS (
    SELECT machineId, unnest(datas) AS d FROM fendt_signals
),
readings AS (
    SELECT machineId AS vehicleId, d."type" AS type, v."timestamp" AS ts, v."value" AS value
    FROM (SELECT machineId, d, unnest(d."values") AS v FROM series)
    WHERE v."value" IS NOT NULL
),
fixes AS (
    SELECT DISTINCT machineId AS vehicleId, f.t AS ts, f.lng AS lon, f.lat AS lat
    FROM (SELECT machineId, unnest(route) AS f FROM fendt_gps)
    WHERE f.lng IS NOT NULL
),
located AS (
    SELECT r.vehicleId, r.ts, f.lon, f.lat, c.column_name, r.value
    FROM readings r
    LEFT JOIN fixes f ON f.vehicleId = r.vehicleId AND f.ts = r.ts
    LEFT JOIN signal_catalog c ON c."type" = r."type"
),
instants AS (
    SELECT DISTINCT vehicleId, ts, lon, lat FROM located
),
known AS (
    SELECT * FROM located WHERE column_name IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
),
wide AS (
    PIVOT known ON column_name IN (
        'transOilTempC', 'totalVehicleHours', 'oilPressureLpa', 'hydrOilLevel', 'hrsEngineHours',
        'fuelLevelPct', 'batteryPotentialSwitchedV', 'engineSpeedRpm', 'coolantTemperatureC',
        'catalystTankLevelPct', 'engineTripFuelL', 'totalDEFConsumptionL', 'wheelBasedVehicleSpeedKph',
        'loadAtCurrSpeedPct', 'fuelRateLph', 'rearDraftKn', 'outdoorTempC', 'hitchPositionFrontPct',
        'hitchPositionRearPct', 'PclRMeasuredPositionPct', 'PclRDraftKn', 'totalFuelUsedL',
        'wheelSlipPct', 'workOn', 'diffLockState', 'airFilter', 'gearOilFilter'
    )
    USING max(value)
    GROUP BY vehicleId, ts, lon, lat
),
fendt_rows AS (
    SELECT CAST(i.vehicleId AS VARCHAR) AS vehicleId,
           m.wialonVehicleId,
           i.ts AS "timestamp",
           to_timestamp(i.ts) AS dateTime,
           i.lon AS gpsLongitude,
           i.lat AS gpsLatitude,
           w.transOilTempC, w.totalVehicleHours, w.oilPressureLpa, w.hydrOilLevel, w.hrsEngineHours,
           w.fuelLevelPct, w.batteryPotentialSwitchedV, w.engineSpeedRpm, w.coolantTemperatureC,
           w.catalystTankLevelPct, w.engineTripFuelL, w.totalDEFConsumptionL, w.wheelBasedVehicleSpeedKph,
           w.loadAtCurrSpeedPct, w.fuelRateLph, w.rearDraftKn, w.outdoorTempC, w.hitchPositionFrontPct,
           w.hitchPositionRearPct, w.PclRMeasuredPositionPct, w.PclRDraftKn, w.totalFuelUsedL,
           w.wheelSlipPct, w.workOn, w.diffLockState, w.airFilter, w.gearOilFilter,
           'fendt' AS vendor
    FROM instants i
    LEFT JOIN wide w
      ON w.vehicleId IS NOT DISTINCT FROM i.vehicleId AND w.ts IS NOT DISTINCT FROM i.ts
     AND w.lon IS NOT DISTINCT FROM i.lon AND w.lat IS NOT DISTINCT FROM i.lat
    LEFT JOIN wialon_mapping m ON m.telemetryId = CAST(i.vehicleId AS VARCHAR)
),
claas_rows AS (
    SELECT c.SerialNumber AS vehicleId,
           m.wialonVehicleId,
           CAST(floor(epoch(c.DateTime)) AS BIGINT) AS "timestamp",
           c.DateTime AS dateTime,
           c.GpsLongitude AS gpsLongitude,
           c.GpsLatitude AS gpsLatitude,
           CAST(NULL AS DOUBLE) AS transOilTempC, c.TotalWorkingHours AS totalVehicleHours,
           CAST(NULL AS DOUBLE) AS oilPressureLpa, CAST(NULL AS DOUBLE) AS hydrOilLevel,
           CAST(NULL AS DOUBLE) AS hrsEngineHours, CAST(NULL AS DOUBLE) AS fuelLevelPct,
           CAST(NULL AS DOUBLE) AS batteryPotentialSwitchedV, c.Engine_rpm AS engineSpeedRpm,
           c.TempCoolant_C AS coolantTemperatureC, CAST(NULL AS DOUBLE) AS catalystTankLevelPct,
           CAST(NULL AS DOUBLE) AS engineTripFuelL, CAST(NULL AS DOUBLE) AS totalDEFConsumptionL,
           c.SpeedGearbox_km_h AS wheelBasedVehicleSpeedKph, CAST(NULL AS DOUBLE) AS loadAtCurrSpeedPct,
           CAST(NULL AS DOUBLE) AS fuelRateLph, CAST(NULL AS DOUBLE) AS rearDraftKn,
           c.TempAmbient_C AS outdoorTempC, CAST(NULL AS DOUBLE) AS hitchPositionFrontPct,
           CAST(NULL AS DOUBLE) AS hitchPositionRearPct, CAST(NULL AS DOUBLE) AS PclRMeasuredPositionPct,
           CAST(NULL AS DOUBLE) AS PclRDraftKn, c.FuelConsumption_l_h AS totalFuelUsedL,
           CAST(NULL AS DOUBLE) AS wheelSlipPct, CAST(NULL AS DOUBLE) AS workOn,
           CAST(NULL AS DOUBLE) AS diffLockState, CAST(NULL AS DOUBLE) AS airFilter,
           CAST(NULL AS DOUBLE) AS gearOilFilter,
           'claas' AS vendor
    FROM claas_dump c
    LEFT JOIN wialon_mapping m ON m.telemetryId = c.SerialNumber
),
maker_rows AS (
    SELECT * FROM fendt_rows
    UNION ALL
    SELECT * FROM claas_rows
)
SELECT u.vehicleId, u."timestamp", u.dateTime, u.gpsLongitude, u.gpsLatitude,
       t.gpsLongitude AS wialonGpsLongitude, t.gpsLatitude AS wialonGpsLatitude,
       u.transOilTempC, u.totalVehicleHours, u.oilPressureLpa, u.hydrOilLevel, u.hrsEngineHours,
       u.fuelLevelPct, u.batteryPotentialSwitchedV, u.engineSpeedRpm, u.coolantTemperatureC,
       u.catalystTankLevelPct, u.engineTripFuelL, u.totalDEFConsumptionL, u.wheelBasedVehicleSpeedKph,
       u.loadAtCurrSpeedPct, u.fuelRateLph, u.rearDraftKn, u.outdoorTempC, u.hitchPositionFrontPct,
       u.hitchPositionRearPct, u.PclRMeasuredPositionPct, u.PclRDraftKn, u.totalFuelUsedL,
       u.wheelSlipPct, u.workOn, u.diffLockState, u.airFilter, u.gearOilFilter,
       t.driverId, t.speed AS vehicleSpeed, t.altitude AS vehicleAltitude, t.course AS vehicleCourse,
       u.vendor
FROM maker_rows u
LEFT JOIN wialon_dump t ON t.unit_id = u.wialonVehicleId AND t.dateTime = u.dateTime
