-- Every unified event with its vehicle's previous event time and position.
SELECT vehicleId, vendor, "timestamp", dateTime, gpsLongitude, gpsLatitude,
       lag("timestamp") OVER w AS prevTimestamp,
       lag(gpsLongitude) OVER w AS prevLongitude,
       lag(gpsLatitude) OVER w AS prevLatitude
FROM combined
WINDOW w AS (PARTITION BY vehicleId ORDER BY "timestamp" NULLS FIRST, dateTime NULLS FIRST, gpsLongitude NULLS FIRST, gpsLatitude NULLS FIRST, vendor NULLS FIRST)
