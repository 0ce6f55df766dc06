-- Vehicles sending data whose id matches no mapping row exactly.
WITH claas AS (
    SELECT 'claas' AS vendor, SerialNumber AS vehicleId, count(*) AS records,
           min(DateTime) AS first_seen, max(DateTime) AS last_seen
    FROM claas_dump WHERE SerialNumber IS NOT NULL GROUP BY SerialNumber
),
machines AS (SELECT DISTINCT CAST(machineId AS VARCHAR) AS vehicleId FROM fendt_signals WHERE machineId IS NOT NULL),
readings AS (
    SELECT CAST(machineId AS VARCHAR) AS vehicleId, count(*) AS records,
           to_timestamp(min(v."timestamp")) AS first_seen, to_timestamp(max(v."timestamp")) AS last_seen
    FROM (SELECT machineId, unnest(d."values") AS v FROM (SELECT machineId, unnest(datas) AS d FROM fendt_signals))
    WHERE v."value" IS NOT NULL AND machineId IS NOT NULL GROUP BY 1
),
fendt AS (
    SELECT 'fendt' AS vendor, m.vehicleId, coalesce(r.records, 0) AS records, r.first_seen, r.last_seen
    FROM machines m LEFT JOIN readings r USING (vehicleId)
),
ids AS (SELECT * FROM claas UNION ALL SELECT * FROM fendt)
SELECT vendor, vehicleId, records, first_seen, last_seen
FROM ids WHERE vehicleId NOT IN (SELECT telemetryId FROM wialon_mapping WHERE telemetryId IS NOT NULL)
