-- Kilometres per driver and UTC day between consecutive distinct tracker rows
-- at most 900 s apart under the same driver, both with complete points.
WITH d AS (SELECT DISTINCT * FROM (
    SELECT unit_id AS vehicleId, dateTime, driverId, gpsLongitude, gpsLatitude,
           speed AS vehicleSpeed, altitude AS vehicleAltitude, course AS vehicleCourse
    FROM wialon_dump WHERE dateTime IS NOT NULL)),
o AS (
    SELECT *, lag(dateTime) OVER w AS pdt, lag(driverId) OVER w AS pdrv,
           lag(gpsLongitude) OVER w AS plon, lag(gpsLatitude) OVER w AS plat
    FROM d
    WINDOW w AS (PARTITION BY vehicleId ORDER BY dateTime NULLS FIRST, gpsLongitude NULLS FIRST,
                 gpsLatitude NULLS FIRST, driverId NULLS FIRST, vehicleSpeed NULLS FIRST,
                 vehicleAltitude NULLS FIRST, vehicleCourse NULLS FIRST)
),
seg AS (
    SELECT driverId, CAST(timezone('UTC', dateTime) AS DATE) AS date, vehicleId,
           epoch(dateTime) - epoch(pdt) AS sec,
           2 * 6371.0088 * asin(sqrt(least(1.0,
               sin(radians(gpsLatitude - plat) / 2) ^ 2
               + cos(radians(plat)) * cos(radians(gpsLatitude)) * sin(radians(gpsLongitude - plon) / 2) ^ 2))) AS km
    FROM o
    WHERE pdt IS NOT NULL AND epoch(dateTime) - epoch(pdt) <= 900 AND driverId IS NOT NULL AND driverId = pdrv
      AND gpsLongitude IS NOT NULL AND gpsLatitude IS NOT NULL AND plon IS NOT NULL AND plat IS NOT NULL
)
SELECT driverId, date, sum(km) AS km, count(DISTINCT vehicleId) AS units, CAST(sum(sec) AS BIGINT) AS seconds
FROM seg GROUP BY driverId, date
