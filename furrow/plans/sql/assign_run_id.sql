-- Every unified event with its run-start flag and the number of run starts after it.
WITH o AS (
    SELECT *, lag("timestamp") OVER w AS pts, row_number() OVER w AS rn
    FROM combined WINDOW w AS (PARTITION BY vehicleId ORDER BY "timestamp" NULLS FIRST, dateTime NULLS FIRST, gpsLongitude NULLS FIRST, gpsLatitude NULLS FIRST, vendor NULLS FIRST)
),
f AS (
    SELECT *, (rn = 1 OR "timestamp" IS NULL OR pts IS NULL OR "timestamp" - pts > 900) AS isNewRun FROM o
)
SELECT vehicleId, vendor, "timestamp", dateTime, isNewRun,
       CAST(nullif(coalesce(sum(CASE WHEN isNewRun THEN 1 ELSE 0 END) OVER (
           PARTITION BY vehicleId ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0), 0) AS BIGINT) AS runId
FROM f
