-- Every maker vehicle id that sends data (nulls once per vendor) with its trackers.
WITH ids AS (
    SELECT DISTINCT 'claas' AS vendor, SerialNumber AS vehicleId FROM claas_dump
    UNION ALL
    SELECT DISTINCT 'fendt' AS vendor, CAST(machineId AS VARCHAR) AS vehicleId FROM fendt_signals
)
SELECT i.vendor, i.vehicleId, m.wialonVehicleId
FROM ids i LEFT JOIN wialon_mapping m ON m.telemetryId = i.vehicleId
