-- Run distance, engine-on and idle time and hour-meter progress per vehicle day.
WITH d AS (
    SELECT vehicleId, vendor, date, count(*) AS runs, sum(distanceTraveledKm) AS km
    FROM runs WHERE date IS NOT NULL AND vehicleId IS NOT NULL GROUP BY ALL
),
o AS (
    SELECT vehicleId, vendor, "timestamp", dateTime, engineSpeedRpm, wheelBasedVehicleSpeedKph,
           lead("timestamp") OVER w AS nts
    FROM combined WHERE "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY vehicleId ORDER BY "timestamp" NULLS FIRST, dateTime NULLS FIRST, gpsLongitude NULLS FIRST,
                 gpsLatitude NULLS FIRST, vendor NULLS FIRST, engineSpeedRpm NULLS FIRST, wheelBasedVehicleSpeedKph NULLS FIRST)
),
i AS (
    SELECT vehicleId, vendor, CAST(timezone('UTC', dateTime) AS DATE) AS date,
           CAST(sum(CASE WHEN engineSpeedRpm > 0 THEN nts - "timestamp" ELSE 0 END) AS BIGINT) AS engine_on_seconds,
           CAST(sum(CASE WHEN engineSpeedRpm > 0 AND wheelBasedVehicleSpeedKph = 0 THEN nts - "timestamp" ELSE 0 END) AS BIGINT) AS idle_seconds
    FROM o WHERE nts IS NOT NULL AND nts - "timestamp" <= 900 AND vehicleId IS NOT NULL GROUP BY ALL
),
h AS (
    SELECT vehicleId, vendor, CAST(timezone('UTC', dateTime) AS DATE) AS date,
           max(totalVehicleHours) - min(totalVehicleHours) AS hours_delta
    FROM combined WHERE dateTime IS NOT NULL AND vehicleId IS NOT NULL AND totalVehicleHours IS NOT NULL GROUP BY ALL
),
k AS (SELECT vehicleId, vendor, date FROM d UNION SELECT vehicleId, vendor, date FROM i
      UNION SELECT vehicleId, vendor, date FROM h)
SELECT k.vehicleId, k.vendor, k.date, d.runs, d.km, i.engine_on_seconds, i.idle_seconds, h.hours_delta,
       CASE WHEN i.engine_on_seconds > 0 THEN i.idle_seconds / i.engine_on_seconds END AS idle_share
FROM k
LEFT JOIN d ON d.vehicleId = k.vehicleId AND d.vendor = k.vendor AND d.date = k.date
LEFT JOIN i ON i.vehicleId = k.vehicleId AND i.vendor = k.vendor AND i.date = k.date
LEFT JOIN h ON h.vehicleId = k.vehicleId AND h.vendor = k.vendor AND h.date = k.date
WHERE k.date IS NOT NULL
