-- Every unified event with its segment length from the previous event of its run.
WITH o AS (
    SELECT *, lag("timestamp") OVER w AS pts, lag(gpsLongitude) OVER w AS plon, lag(gpsLatitude) OVER w AS plat,
           row_number() OVER w AS rn
    FROM combined WINDOW w AS (PARTITION BY vehicleId ORDER BY "timestamp" NULLS FIRST, dateTime NULLS FIRST, gpsLongitude NULLS FIRST, gpsLatitude NULLS FIRST, vendor NULLS FIRST)
),
f AS (
    SELECT *, (rn = 1 OR "timestamp" IS NULL OR pts IS NULL OR "timestamp" - pts > 900) AS isNewRun,
           sin(radians(gpsLatitude - plat) / 2) ^ 2
             + cos(radians(plat)) * cos(radians(gpsLatitude)) * sin(radians(gpsLongitude - plon) / 2) ^ 2 AS h
    FROM o
)
SELECT vehicleId, vendor, "timestamp", dateTime, isNewRun,
       CASE WHEN isNewRun THEN 0.0 ELSE 2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) END AS eventDistance
FROM f
