-- Engine-on and standing seconds per vehicle, vendor and UTC day; each event
-- owns the interval to the vehicle's next event when that is at most 900 s later.
WITH o AS (
    SELECT vehicleId, vendor, "timestamp", dateTime, engineSpeedRpm, wheelBasedVehicleSpeedKph,
           lead("timestamp") OVER w AS nts
    FROM combined WHERE "timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY vehicleId ORDER BY "timestamp" NULLS FIRST, dateTime NULLS FIRST, gpsLongitude NULLS FIRST, gpsLatitude NULLS FIRST, vendor NULLS FIRST, engineSpeedRpm NULLS FIRST, wheelBasedVehicleSpeedKph NULLS FIRST)
),
owned AS (SELECT *, nts - "timestamp" AS len FROM o WHERE nts IS NOT NULL AND nts - "timestamp" <= 900)
SELECT vehicleId, vendor, CAST(timezone('UTC', dateTime) AS DATE) AS date,
       CAST(sum(CASE WHEN engineSpeedRpm > 0 THEN len ELSE 0 END) AS BIGINT) AS engine_on_seconds,
       CAST(sum(CASE WHEN engineSpeedRpm > 0 AND wheelBasedVehicleSpeedKph = 0 THEN len ELSE 0 END) AS BIGINT) AS idle_seconds
FROM owned GROUP BY 1, 2, 3
