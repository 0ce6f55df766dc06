-- One row per Fendt GPS fix.
SELECT machineId AS vehicleId, f.t AS "timestamp", f.lng AS gpsLongitude, f.lat AS gpsLatitude
FROM (SELECT machineId, unnest(route) AS f FROM fendt_gps)
