-- Count, min, max and mean of every catalog signal per vehicle, vendor and UTC hour.
WITH base AS (
    SELECT vehicleId, vendor, timezone('UTC', date_trunc('hour', timezone('UTC', dateTime))) AS hour,
           transOilTempC, totalVehicleHours, oilPressureLpa, hydrOilLevel, hrsEngineHours, fuelLevelPct,
           batteryPotentialSwitchedV, engineSpeedRpm, coolantTemperatureC, catalystTankLevelPct, engineTripFuelL,
           totalDEFConsumptionL, wheelBasedVehicleSpeedKph, loadAtCurrSpeedPct, fuelRateLph, rearDraftKn,
           outdoorTempC, hitchPositionFrontPct, hitchPositionRearPct, PclRMeasuredPositionPct, PclRDraftKn,
           totalFuelUsedL, wheelSlipPct, workOn, diffLockState, airFilter, gearOilFilter
    FROM combined WHERE dateTime IS NOT NULL
),
long AS (
    UNPIVOT base ON COLUMNS(* EXCLUDE (vehicleId, vendor, hour)) INTO NAME signal VALUE value
)
SELECT vehicleId, vendor, hour, signal, count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM long WHERE value IS NOT NULL GROUP BY vehicleId, vendor, hour, signal
