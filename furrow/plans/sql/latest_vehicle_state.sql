-- Each vehicle's last time seen, last complete position and latest key signals.
WITH r AS (SELECT * FROM combined WHERE dateTime IS NOT NULL AND vehicleId IS NOT NULL)
SELECT vendor, vehicleId, max(dateTime) AS lastSeen,
       max(dateTime) FILTER (WHERE gpsLongitude IS NOT NULL AND gpsLatitude IS NOT NULL) AS lastPositionAt,
       first(gpsLongitude ORDER BY dateTime DESC, gpsLongitude, gpsLatitude)
           FILTER (WHERE gpsLongitude IS NOT NULL AND gpsLatitude IS NOT NULL) AS lastLongitude,
       first(gpsLatitude ORDER BY dateTime DESC, gpsLongitude, gpsLatitude)
           FILTER (WHERE gpsLongitude IS NOT NULL AND gpsLatitude IS NOT NULL) AS lastLatitude,
       first(totalVehicleHours ORDER BY dateTime DESC, totalVehicleHours DESC)
           FILTER (WHERE totalVehicleHours IS NOT NULL) AS totalVehicleHours,
       first(engineSpeedRpm ORDER BY dateTime DESC, engineSpeedRpm DESC)
           FILTER (WHERE engineSpeedRpm IS NOT NULL) AS engineSpeedRpm,
       first(fuelLevelPct ORDER BY dateTime DESC, fuelLevelPct DESC)
           FILTER (WHERE fuelLevelPct IS NOT NULL) AS fuelLevelPct
FROM r GROUP BY vendor, vehicleId
