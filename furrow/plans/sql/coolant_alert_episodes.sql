-- Episodes of coolant above 95 degrees C: consecutive alert readings at most 900 s apart.
WITH o AS (
    SELECT vehicleId, vendor, "timestamp", dateTime, coolantTemperatureC,
           coolantTemperatureC > 95.0 AS alert,
           lag(coolantTemperatureC > 95.0) OVER w AS palert, lag("timestamp") OVER w AS pts,
           row_number() OVER w AS rn
    FROM combined WHERE "timestamp" IS NOT NULL AND coolantTemperatureC IS NOT NULL
    WINDOW w AS (PARTITION BY vehicleId ORDER BY "timestamp" NULLS FIRST, dateTime NULLS FIRST, gpsLongitude NULLS FIRST, gpsLatitude NULLS FIRST, vendor NULLS FIRST, coolantTemperatureC NULLS FIRST)
),
f AS (
    SELECT *, sum(CASE WHEN alert AND NOT coalesce(palert AND "timestamp" - pts <= 900, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicleId ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
    FROM o
)
SELECT vehicleId, first(vendor ORDER BY rn) AS vendor, first(dateTime ORDER BY rn) AS episodeStart,
       last(dateTime ORDER BY rn) AS episodeEnd, count(*) AS readings, max(coolantTemperatureC) AS peakC
FROM f WHERE alert GROUP BY vehicleId, ep
