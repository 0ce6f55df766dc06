-- Complete, missing, one-sided and zero-zero maker fixes per vendor and vehicle.
SELECT vendor, vehicleId, count(*) AS records,
       count(*) FILTER (WHERE gpsLongitude IS NULL AND gpsLatitude IS NULL) AS no_fix,
       count(*) FILTER (WHERE (gpsLongitude IS NULL) <> (gpsLatitude IS NULL)) AS partial_fix,
       count(*) FILTER (WHERE gpsLongitude = 0 AND gpsLatitude = 0) AS null_island,
       count(*) FILTER (WHERE gpsLongitude IS NOT NULL AND gpsLatitude IS NOT NULL
                          AND NOT (gpsLongitude = 0 AND gpsLatitude = 0)) AS complete,
       count(*) FILTER (WHERE gpsLongitude IS NOT NULL AND gpsLatitude IS NOT NULL
                          AND NOT (gpsLongitude = 0 AND gpsLatitude = 0)) / count(*) AS complete_share
FROM unioned GROUP BY vendor, vehicleId
