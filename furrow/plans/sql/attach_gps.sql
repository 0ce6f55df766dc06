-- Each Fendt reading with every distinct fix (longitude present) of its machine and second.
WITH readings AS (
    SELECT machineId AS vehicleId, d."type" AS type, v."timestamp" AS ts, v."value" AS value
    FROM (SELECT machineId, d, unnest(d."values") AS v
          FROM (SELECT machineId, unnest(datas) AS d FROM fendt_signals))
    WHERE v."value" IS NOT NULL
),
fixes AS (
    SELECT DISTINCT machineId AS vehicleId, f.t AS ts, f.lng AS lon, f.lat AS lat
    FROM (SELECT machineId, unnest(route) AS f FROM fendt_gps)
    WHERE f.lng IS NOT NULL
)
SELECT r.vehicleId, r.type, r.ts AS "timestamp", r.value, f.lon AS gpsLongitude, f.lat AS gpsLatitude
FROM readings r LEFT JOIN fixes f ON f.vehicleId = r.vehicleId AND f.ts = r.ts
